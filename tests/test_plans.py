"""Plan properties: no Python in the data path, period filters reach the scan,
no unpartitioned window over raw rows; and answers that do not depend on how
the input is partitioned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.decoding import batch_of, decode_envelopes
from roadpulse.operators.link_stats import batch_link_stats
from roadpulse.operators.replay import replay_rule
from roadpulse.operators.spans import route_lengths, vehicle_spans
from roadpulse.plans import message_jobs, store_jobs, trajectory_jobs
from roadpulse.sources.tables import read_table
from tests.helpers import same_rows, spark_rows

PLANNED = {
    "link_stats": message_jobs.link_stats,
    "decode_observations": message_jobs.decode_observations,
    "fastest_link": store_jobs.fastest_link,
    "vehicle_span": store_jobs.vehicle_span,
    "route_length": store_jobs.route_length,
    "traffic_report": store_jobs.traffic_report,
    "link_vehicles_period": store_jobs.link_vehicles_period,
    "replay_link_stats": trajectory_jobs.replay_link_stats,
    "link_travel_time": store_jobs.link_travel_time,
    "trajectory_index": trajectory_jobs.trajectory_index,
}
PERIOD_JOBS = {
    "fastest_link",
    "vehicle_span",
    "route_length",
    "traffic_report",
    "link_vehicles_period",
    "link_travel_time",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_has_no_python(spark, data_root, name):
    plan = plan_text(PLANNED[name](spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", sorted(PERIOD_JOBS))
def test_period_filter_reaches_the_scan(spark, data_root, name):
    plan = plan_text(PLANNED[name](spark, f"{data_root}/sf0.01"))
    assert re.search(r"PushedFilters: \[[^\]]*(GreaterThanOrEqual|LessThanOrEqual)\(time", plan), plan


def physical_nodes(plan):
    """Every node of a physical plan (the adaptive wrapper's input plan included)."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.inputPlan()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_unpartitioned_window_over_rows(spark, data_root, name):
    plan = PLANNED[name](spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan()
    windows = [n for n in physical_nodes(plan) if n.nodeName() == "Window"]
    if name in ("fastest_link", "replay_link_stats", "route_length"):
        assert windows, name
    for node in physical_nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            # Only the rank of a top-k result, numbered after the limit, may be
            # unpartitioned -- and the running start of each partition in row
            # numbering, which sees one aggregated row per partition.
            allowed = {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"}
            if name == "trajectory_index":
                allowed.add("HashAggregate")
            child = node.children().apply(0)
            while child.nodeName() in ("Sort", "Exchange", "ShuffleExchange", "Project"):
                child = child.children().apply(0)
            assert child.nodeName() in allowed, name


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_answers_do_not_depend_on_partitioning(spark, data_root, parts):
    tables = f"{data_root}/odd"
    env = read_table(spark, tables, "envelopes").withColumn("batch_id", batch_of(F.col("timestamp")))
    decoded = decode_envelopes(env, keep=("batch_id", "partition", "offset"))
    obs = read_table(spark, tables, "observations")
    traj = read_table(spark, tables, "trajectories")
    links = read_table(spark, tables, "links")
    baseline = (
        spark_rows(batch_link_stats(decoded)),
        spark_rows(vehicle_spans(obs)),
        spark_rows(route_lengths(obs, links)),
        spark_rows(replay_rule(traj)),
    )
    shuffled = (
        spark_rows(batch_link_stats(decoded.repartition(parts))),
        spark_rows(vehicle_spans(obs.repartition(parts))),
        spark_rows(route_lengths(obs.repartition(parts), links)),
        spark_rows(replay_rule(traj.repartition(parts))),
    )
    for a, b in zip(baseline, shuffled):
        assert same_rows(a, b)


def test_replay_shuffles_its_samples_once(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = replay_rule(read_table(spark, f"{data_root}/sf0.001", "trajectories"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Exchanges directly above a projection of whole samples, not of per-pass maxima.
    lines = plan.splitlines()
    full = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "dest" in lines[i + 1]]
    assert len(full) == 1, plan
