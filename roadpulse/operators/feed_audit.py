"""The health of a message feed: lost, repeated, malformed and late messages.

A topic partition is never sorted as a whole.  Gaps between offsets are found
within blocks of offsets, and between blocks from one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import floor_div, utc_date
from roadpulse.operators.decoding import decode_envelopes, is_malformed

DEFAULT_LATENESS_SECONDS = 120
OFFSETS_PER_BLOCK = 1 << 20


def audit_feed(
    envelopes: DataFrame,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    offsets_per_block: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Per topic, partition and UTC date of the broker's time stamp: how the feed did.

    ``messages`` are distinct offsets and ``copies`` their further rows.
    ``missing`` offsets are counted at the next message after the gap;
    ``malformed`` messages decode to nothing; ``resent`` ones are others whose
    value an earlier message of the topic has; ``late`` ones were on the way
    for more than ``lateness_seconds``.
    """
    partition = ["topic", "partition"]
    read = decode_envelopes(envelopes, keep=("topic", "partition", "offset", "timestamp", "value"))
    delay = F.unix_micros("timestamp") - F.unix_micros("time")
    rows = read.select(
        *partition,
        "offset",
        "timestamp",
        is_malformed().alias("malformed"),
        F.coalesce(delay > F.lit(int(lateness_seconds * 1_000_000)), F.lit(False)).alias("late"),
        F.sha2("value", 256).alias("digest"),
    )
    # Rows of one offset are alike, so any of them stands for the message.
    messages = rows.groupBy(*partition, "offset").agg(
        F.count("*").alias("n"),
        *[F.max(name).alias(name) for name in ("timestamp", "malformed", "late", "digest")],
    )
    messages = messages.withColumn("block", floor_div(F.col("offset"), offsets_per_block))

    last = messages.groupBy(*partition, "block").agg(F.max("offset").alias("last"))
    in_order = Window.partitionBy(*partition).orderBy("block")
    before_block = last.select(*partition, "block", F.lag("last").over(in_order).alias("before_block"))
    in_block = Window.partitionBy(*partition, "block").orderBy("offset")
    before = F.coalesce(F.lag("offset").over(in_block), F.col("before_block"))
    placed = messages.join(before_block, [*partition, "block"])
    counted = (
        placed.withColumn("missing", F.coalesce(F.col("offset") - before - 1, F.lit(0)))
        .groupBy(*partition, utc_date(F.col("timestamp")).alias("date"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("n") - 1).alias("copies"),
            F.sum("missing").alias("missing"),
            F.count_if("malformed").alias("malformed"),
            F.count_if("late").alias("late"),
        )
    )
    # A value's first message is not resent; all its others are.
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    originals = (
        messages.where(~F.col("malformed"))
        .groupBy("topic", "digest")
        .agg(first)
        .groupBy("topic", F.col("first.partition").alias("partition"), utc_date(F.col("first.timestamp")).alias("date"))
        .agg(F.count("*").alias("originals"))
    )
    resent = F.col("messages") - F.col("malformed") - F.coalesce("originals", F.lit(0))
    return counted.join(originals, [*partition, "date"], "left").select(
        *partition, "date", "messages", "copies", "missing", "malformed", resent.alias("resent"), "late"
    )
