"""Batch jobs over the landed message envelopes.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
DataFrame; ``tables_dir`` holds one Parquet file per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.payload import encode_rows
from roadpulse.operators.decoding import DEFAULT_BATCH_SECONDS, batch_of, decode_envelopes, is_malformed
from roadpulse.operators.feed_audit import DEFAULT_LATENESS_SECONDS, audit_feed
from roadpulse.operators.link_stats import batch_link_stats
from roadpulse.schemas import BATCH_LINK_STATS_COLUMNS, OBSERVATION_FIELDS
from roadpulse.sources.messages import MessageBus
from roadpulse.sources.tables import new_work_dir, read_table

DECODED_COLUMNS = ["partition", "offset", *OBSERVATION_FIELDS]


def decode_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope decoded leniently into one observation row, malformed ones as nulls."""
    return decode_envelopes(read_table(spark, tables_dir, "envelopes"))


def decode_observations_strict(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Well-formed decoded messages; malformed ones are quarantined with their raw bytes.

    A message is malformed when all eight fields decode to null.  The
    envelopes are decoded once and written to one table partitioned by
    ``quarantined``: the ``quarantined=true`` partition is the quarantine
    (``partition, offset, value, timestamp``), the other holds the decoded
    rows, which are returned.  Together they hold each input row exactly once.
    Each run writes a new folder under ``quarantine_path`` (by default under
    the shared checkpoint folder) and never touches earlier runs.
    """
    envelopes = read_table(spark, tables_dir, "envelopes")
    decoded = decode_envelopes(envelopes, keep=("partition", "offset", "value", "timestamp"))
    bad = is_malformed()
    split = decoded.select(
        *DECODED_COLUMNS,
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, F.col("timestamp")).alias("timestamp"),
        bad.alias("quarantined"),
    )
    if quarantine_path:
        target = f"{quarantine_path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    else:
        target = new_work_dir(spark, "quarantine")
    split.write.partitionBy("quarantined").parquet(target)
    return _split_side(spark.read.parquet(target), quarantined=False)


def read_quarantine_split(spark: SparkSession, path: str, quarantined: bool) -> DataFrame:
    """One side of the split written by :func:`decode_observations_strict`.

    ``path`` is the ``quarantine_path`` given to it; every run under it is read.
    """
    return _split_side(spark.read.parquet(f"{path.rstrip('/')}/run-*"), quarantined)


def _split_side(split: DataFrame, quarantined: bool) -> DataFrame:
    rows = split.filter(F.col("quarantined") == F.lit(quarantined))
    if quarantined:
        return rows.select("partition", "offset", "value", "timestamp")
    return rows.select(*DECODED_COLUMNS)


def decoded_batches(spark: SparkSession, tables_dir: str, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Decoded envelopes with the micro-batch id of their broker timestamp."""
    envelopes = read_table(spark, tables_dir, "envelopes").withColumn(
        "batch_id", batch_of(F.col("timestamp"), batch_seconds)
    )
    return decode_envelopes(envelopes, keep=("batch_id", "partition", "offset"))


def link_stats(spark: SparkSession, tables_dir: str, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """The processed table in batch form: per micro-batch and link, count and mean speed."""
    rows = decoded_batches(spark, tables_dir, batch_seconds)
    return batch_link_stats(rows).select(*BATCH_LINK_STATS_COLUMNS)


def link_stats_clamped(spark: SparkSession, tables_dir: str, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """As :func:`link_stats`, with negative speeds counted as 0 in the mean."""
    rows = decoded_batches(spark, tables_dir, batch_seconds)
    return batch_link_stats(rows, clamp_speed=True).select(*BATCH_LINK_STATS_COLUMNS)


def link_stats_distinct(spark: SparkSession, tables_dir: str, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """As :func:`link_stats`, counting distinct vehicle names instead of samples."""
    rows = decoded_batches(spark, tables_dir, batch_seconds)
    return batch_link_stats(rows, distinct_vehicles=True).select(*BATCH_LINK_STATS_COLUMNS)


def encode_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations as the producer's UTF-8 JSON payloads (``value``)."""
    return encode_rows(read_table(spark, tables_dir, "observations"))


def message_roundtrip(spark: SparkSession, tables_dir: str, bus: MessageBus | None = None) -> DataFrame:
    """Publish every envelope's key and value to a topic, then read it all back."""
    bus = bus or MessageBus(spark, new_work_dir(spark, "topic"))
    envelopes = read_table(spark, tables_dir, "envelopes")
    bus.publish(envelopes.select("key", "value"))
    return bus.read().select("key", "value")


def feed_audit(spark: SparkSession, tables_dir: str, lateness_seconds: float = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Per topic partition and day: messages lost, landed twice, resent, malformed and late."""
    return audit_feed(read_table(spark, tables_dir, "envelopes"), lateness_seconds)
