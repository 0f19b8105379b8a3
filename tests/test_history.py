"""The report history against one traffic report per batch, computed one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.decoding import batch_of, decode_envelopes
from roadpulse.operators.link_stats import batch_link_stats
from roadpulse.plans import reports
from roadpulse.plans.history import report_history
from roadpulse.sources.tables import read_table
from tests.helpers import diff, same_rows, spark_rows


@pytest.mark.parametrize("scale,batches", [("odd", 25), ("sf0.01", 12)])
def test_history_equals_a_report_per_batch(spark, data_root, scale, batches):
    env = read_table(spark, f"{data_root}/{scale}", "envelopes").withColumn(
        "batch_id", batch_of(F.col("timestamp"))
    )
    first = [r["batch_id"] for r in env.select("batch_id").distinct().orderBy("batch_id").limit(batches).collect()]
    env = env.filter(F.col("batch_id").isin(first))
    decoded = decode_envelopes(env, keep=("batch_id", "partition", "offset")).cache()
    obs = decoded.drop("partition", "offset")
    stats = batch_link_stats(decoded).cache()
    got = spark_rows(report_history(obs, stats))

    want_rows = []
    for b in first:
        obs_b = obs.filter(F.col("batch_id") <= b)
        as_of = obs_b.agg(F.max("time")).first()[0]
        if obs.filter((F.col("batch_id") == b) & F.col("time").isNotNull()).count() == 0:
            continue
        rep = reports.traffic_report(obs_b, stats.filter(F.col("batch_id") <= b), as_of)
        want_rows += [(b, as_of, *tuple(r)) for r in rep.collect()]
    from tests.helpers import rows_of

    want = rows_of(want_rows)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("split_at", [3, 10])
def test_history_continues_from_a_summary(spark, data_root, split_at):
    from roadpulse.plans.history import summarize_prior

    env = read_table(spark, f"{data_root}/odd", "envelopes").withColumn("batch_id", batch_of(F.col("timestamp")))
    first = [r["batch_id"] for r in env.select("batch_id").distinct().orderBy("batch_id").limit(20).collect()]
    env = env.filter(F.col("batch_id").isin(first))
    decoded = decode_envelopes(env, keep=("batch_id", "partition", "offset")).cache()
    obs = decoded.drop("partition", "offset")
    stats = batch_link_stats(decoded).cache()
    whole = report_history(obs, stats)
    cut = first[split_at]
    half = summarize_prior(obs, stats, first[split_at // 2])
    prior = summarize_prior(obs.filter(F.col("batch_id") >= half.first_batch),
                            stats.filter(F.col("batch_id") >= half.first_batch), cut, base=half)
    later = report_history(
        obs.filter(F.col("batch_id") >= cut), stats.filter(F.col("batch_id") >= cut),
        prior=prior, recent_observations=obs, recent_link_stats=stats,
    )
    want = spark_rows(whole.filter(F.col("batch_id") >= cut))
    got = spark_rows(later)
    assert same_rows(got, want), diff(got, want)


def test_history_with_few_levels_matches(spark, data_root):
    env = read_table(spark, f"{data_root}/odd", "envelopes").withColumn("batch_id", batch_of(F.col("timestamp")))
    first = [r["batch_id"] for r in env.select("batch_id").distinct().orderBy("batch_id").limit(9).collect()]
    decoded = decode_envelopes(env.filter(F.col("batch_id").isin(first)), keep=("batch_id", "partition", "offset"))
    obs = decoded.drop("partition", "offset")
    stats = batch_link_stats(decoded)
    want = spark_rows(report_history(obs, stats))
    got = spark_rows(report_history(obs, stats, max_batches=9))
    assert same_rows(got, want), diff(got, want)
