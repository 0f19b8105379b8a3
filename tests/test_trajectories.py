"""Trajectory export, renumbering and the replay rule."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.operators.replay import replay_rule
from roadpulse.plans import trajectory_jobs
from roadpulse.schemas import TRAJECTORY
from roadpulse.sources import trajectory_csv
from roadpulse.sources.trajectory_csv import read_trajectory_csv, write_trajectory_csv
from tests.helpers import diff, rows_of, same_rows, spark_rows


def test_csv_round_trip_keeps_awkward_text_and_numbers(spark, work_dir):
    # Made-up rows with text and numbers that a careless CSV export would change.
    rows = [
        (0, "a,b", ' "quoted" ', "back\\slash\\", 0.1, "tab\there", float("nan"), -0.0, 1e-300),
        (1, "line\nbreak", "Ünïcødé ✓", "", 2.5, None, float("inf"), 123456789.123456789, -1.0),
        (2, None, "  spaces  ", "\\\"", None, "trip_end", None, 5e300, 0.30000000000000004),
        (2, None, "  spaces  ", "\\\"", None, "trip_end", None, 5e300, 0.30000000000000004),
    ]
    df = spark.createDataFrame(rows, TRAJECTORY)
    target = f"{work_dir}/export/vehicle_data.csv"
    write_trajectory_csv(df, target)
    back = read_trajectory_csv(spark, [f"{work_dir}/vehicle_data.csv", target])
    got = [tuple(r) for r in back.collect()]
    want = [tuple(r) for r in rows]

    def key(r):
        return tuple(repr(v) for v in r)

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float) and math.isnan(b):
                assert isinstance(a, float) and math.isnan(a)
            elif b == "":
                assert a in ("", None)
            else:
                assert a == b, (g, w)


def test_csv_files_have_a_bounded_number_of_rows(spark, work_dir, monkeypatch):
    monkeypatch.setattr(trajectory_csv, "ROWS_PER_FILE", 100)
    # Made-up rows from one task, with line ends in their text.
    rows = spark.range(0, 950, numPartitions=1).select(
        *[F.col("id").cast(f.dataType).alias(f.name) if f.name != "name" else F.lit("a\nb").alias("name") for f in TRAJECTORY]
    )
    target = f"{work_dir}/vehicle_data.csv"
    write_trajectory_csv(rows, target)
    back = read_trajectory_csv(spark, [target])
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 950 and max(per_file) == 100
    assert same_rows(spark_rows(back), spark_rows(rows))


def test_csv_reader_needs_one_existing_path(spark, work_dir):
    with pytest.raises(FileNotFoundError):
        read_trajectory_csv(spark, [f"{work_dir}/nope1", f"{work_dir}/nope2"])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_csv_round_trip_of_the_table(spark, data_root, scale, work_dir):
    tables = f"{data_root}/{scale}"
    got = spark_rows(trajectory_jobs.trajectory_csv_roundtrip(spark, tables, work_dir=work_dir))
    want = rows_of([tuple(r.values()) for r in pq.read_table(f"{tables}/trajectories.parquet").to_pylist()])
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("scale", ["odd"])
def test_index_matches_a_python_sort(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = pq.read_table(f"{tables}/trajectories.parquet").to_pylist()

    def key(r):
        return tuple((1, 0) if r[c] is None else (0, r[c]) for c in ("name", "t", "index"))

    ordered = sorted(rows, key=key)
    want = rows_of([(i, *list(r.values())[1:]) for i, r in enumerate(ordered)])
    got_df = trajectory_jobs.trajectory_index(spark, tables)
    got = spark_rows(got_df)
    assert same_rows(got, want), diff(got, want)
    idx = sorted(r["index"] for r in got_df.select("index").collect())
    assert idx == list(range(len(rows)))


def test_replay_rule_edge_case(spark):
    # One made-up vehicle: (index, t) = (0,0) (1,20) (2,10) (2,10) (3,30), tick 10 s.
    rows = [(i, "v", "O", "D", float(t), "L", 1.0, 1.0, 1.0) for i, t in [(0, 0), (1, 20), (2, 10), (2, 10), (3, 30)]]
    kept = replay_rule(spark.createDataFrame(rows, TRAJECTORY), 10)
    assert sorted(r["index"] for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_replay_rule_is_idempotent(spark, data_root, scale):
    kept = trajectory_jobs.replay_dedup(spark, f"{data_root}/{scale}")
    again = replay_rule(kept.drop("batch_id"))
    assert same_rows(spark_rows(again), spark_rows(kept))


def test_replay_schedule_decodes_to_the_replayed_rows(spark, data_root, work_dir):
    from roadpulse.operators.decoding import decode_envelopes
    from roadpulse.operators.replay import as_observations
    from roadpulse.functions.timecols import DEFAULT_ANCHOR

    tables = f"{data_root}/odd"
    log = trajectory_jobs.replay_schedule(spark, tables, publish_to=f"{work_dir}/topic")
    decoded = decode_envelopes(log, keep=("batch_id", "offset"))
    kept = trajectory_jobs.replay_dedup(spark, tables)
    obs = as_observations(kept, DEFAULT_ANCHOR, nan_as_null=True)
    assert decoded.count() == kept.count()
    assert log.filter(F.col("partition") != 0).count() == 0
    assert log.filter(F.col("key").isNotNull()).count() == 0
    got = spark_rows(decoded.drop("batch_id", "offset"))
    expect = spark_rows(obs)
    assert same_rows(got, expect), diff(got, expect)
