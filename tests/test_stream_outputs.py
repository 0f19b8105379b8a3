"""Streaming outputs other than the store: windowed statistics, the raw tail,
and the message round trip; plus the approximate distinct count's error bound."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.operators.decoding import decode_envelopes
from roadpulse.operators.link_stats import windowed_link_stats
from roadpulse.plans import message_jobs, store_jobs
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs as stream_jobs
from tests.helpers import diff, rows_of, same_rows, spark_rows

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_windowed_stream_equals_batch_windows(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = spark_rows(stream_jobs.link_stats_windowed(spark, tables))
    decoded = decode_envelopes(read_table(spark, tables, "envelopes"))
    want = spark_rows(windowed_link_stats(decoded, 300))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_tail_shows_every_payload_as_text(spark, data_root, scale):
    rows = pq.read_table(f"{data_root}/{scale}/envelopes.parquet").to_pylist()
    want = rows_of(
        [
            (r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace"))
            for r in rows
        ]
    )
    got = spark_rows(stream_jobs.stream_tail(spark, f"{data_root}/{scale}"))
    assert same_rows(got, want), diff(got, want)


def test_tail_replaces_invalid_bytes(spark, work_dir):
    # Made-up payload bytes: not valid UTF-8.
    df = spark.createDataFrame([(0, 0, bytearray(b"ab\xff\xfecd"))], "partition int, offset long, value binary")
    df.coalesce(1).write.parquet(f"{work_dir}/landed")
    from roadpulse.schemas import ENVELOPE

    env = spark.read.parquet(f"{work_dir}/landed").select(
        F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), "value",
    )
    env.write.parquet(f"{work_dir}/tables/envelopes.parquet")
    text = stream_jobs.stream_tail(spark, f"{work_dir}/tables").collect()[0]["text"]
    assert text == "ab��cd"
    assert ENVELOPE.fieldNames()[0] == "topic"


@pytest.mark.parametrize("scale", SCALES)
def test_message_round_trip_is_byte_exact(spark, data_root, scale):
    rows = pq.read_table(f"{data_root}/{scale}/envelopes.parquet").to_pylist()
    want = rows_of([(r["key"], r["value"]) for r in rows])
    got = spark_rows(message_jobs.message_roundtrip(spark, f"{data_root}/{scale}"))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_vehicles_stay_within_bounds(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = {r["link"]: (r["vehicles"], r["samples"]) for r in store_jobs.link_vehicles_period(spark, tables).collect()}
    approx = {r["link"]: (r["vehicles"], r["samples"]) for r in store_jobs.link_vehicles_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    for link, (n, samples) in exact.items():
        a, s = approx[link]
        assert s == samples
        assert abs(a - n) <= (1 if n < 20 else 0.05 * n), (link, n, a)
