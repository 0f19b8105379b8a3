"""The live map against a walk over all messages, with stops between parts of the stream."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadpulse.sources.messages import landed_stream
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs
from roadpulse.streaming.positions import start_positions
from tests.helpers import diff, rows_of, spark_rows
from tests.plain_decoder import decode


def walked(envelopes: list) -> Counter:
    latest: dict = {}
    for row in envelopes:
        fields = decode(row["value"])
        if fields[0] is not None and fields[3] is not None:
            key = fields[3], row["timestamp"], row["partition"], row["offset"]
            if fields[0] not in latest or latest[fields[0]][0] < key:
                latest[fields[0]] = key, fields
    return rows_of(fields for _, fields in latest.values())


def test_positions_of_all_vehicles(spark, data_root):
    for scale in ("odd", "sf0.001"):
        want = walked(read_table(spark, f"{data_root}/{scale}", "envelopes").collect())
        got = spark_rows(jobs.live_positions(spark, f"{data_root}/{scale}"))
        assert got == want and want, diff(got, want)


def test_late_parts_and_restarts(spark, data_root, work_dir):
    messages = read_table(spark, f"{data_root}/odd", "envelopes")
    for part in (2, 0, 1):
        messages.where(F.pmod("offset", F.lit(3)) == part).write.mode("append").parquet(f"{work_dir}/topic")
        stream = landed_stream(spark, f"{work_dir}/topic")
        start_positions(stream, f"{work_dir}/map", f"{work_dir}/checkpoint", {"availableNow": True}).awaitTermination()
    got, want = spark_rows(spark.read.parquet(f"{work_dir}/map")), walked(messages.collect())
    assert got == want, diff(got, want)
