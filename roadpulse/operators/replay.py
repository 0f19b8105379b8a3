"""Replaying a trajectory table as a stream of timestamped messages.

A producer walks the table in passes of ``tick`` simulated seconds.  In each
pass it sends the on-road samples that have fallen due, and it keeps a
per-vehicle high-water mark of the row index already sent: a row is sent only
if its index is above that mark.  That drops exact repeats and a lower-index
row that falls due in a later pass.

Here the replay is one deterministic job instead of a wall-clock loop: the
pass of a row is ``floor(t / tick)``, and the high-water mark is a prefix
maximum in (pass, index) order.  The prefix maximum is computed without ever
sorting a whole vehicle in one task: inside a pass it is a window partitioned
by (vehicle, pass); across passes it comes from the per-(vehicle, pass)
maxima, a table with one row per vehicle and pass, joined back on the same
keys.  A null name is replaced by two columns without nulls, so that the window
and the join share one shuffle of the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.payload import encode_rows, nan_to_null
from roadpulse.functions.timecols import seconds_after
from roadpulse.operators.filters import is_on_road
from roadpulse.schemas import TRAJECTORY_COLUMNS

# Seconds of simulated time released per replay pass.
DEFAULT_TICK_SECONDS = 120
# Passes whose messages are published together: six hours of the default ticks.
DEFAULT_TICKS_PER_RELEASE = 180


def replay_pass(t_col: str, tick_seconds: float) -> F.Column:
    return F.floor(F.col(t_col) / F.lit(float(tick_seconds))).cast("long")


def replay_rule(trajectory: DataFrame, tick_seconds: float = DEFAULT_TICK_SECONDS) -> DataFrame:
    """The rows the replay sends, with their pass as ``batch_id``.

    Rows must be on the road and have a time.  A null vehicle name is one
    vehicle.  Applying the rule to its own output removes nothing.
    """
    vehicle = ["_named", "_vehicle"]
    rows = trajectory.filter(is_on_road(F.col("link")) & F.col("t").isNotNull()).select(
        *TRAJECTORY_COLUMNS,
        replay_pass("t", tick_seconds).alias("batch_id"),
        F.col("name").isNotNull().alias("_named"),
        F.coalesce("name", F.lit("")).alias("_vehicle"),
    )
    per_pass = rows.groupBy(*vehicle, "batch_id").agg(F.max("index").alias("_pass_max"))
    earlier_in_pass = (
        Window.partitionBy(*vehicle, "batch_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_mark_in_pass", F.max("index").over(earlier_in_pass))

    earlier_passes = (
        Window.partitionBy(*vehicle).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_pass.select(*vehicle, "batch_id", F.max("_pass_max").over(earlier_passes).alias("_mark_before"))
    joined = rows.join(carry, [*vehicle, "batch_id"], "left")
    mark = F.greatest(F.col("_mark_in_pass"), F.col("_mark_before"))
    kept = joined.filter(mark.isNull() | (F.col("index") > mark))
    return kept.select(*TRAJECTORY_COLUMNS, "batch_id")


def as_observations(trajectory: DataFrame, anchor, nan_as_null: bool = False) -> DataFrame:
    """The message fields of trajectory rows: renamed, with ``time = anchor + t``."""
    num = (lambda c: nan_to_null(F.col(c))) if nan_as_null else F.col
    return trajectory.select(
        F.col("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        seconds_after(anchor, F.col("t")).alias("time"),
        F.col("link"),
        num("x").alias("position"),
        num("s").alias("spacing"),
        num("v").alias("speed"),
    )


def replay_messages(kept: DataFrame, anchor) -> DataFrame:
    """Keyless messages for replayed rows: ``batch_id, partition, offset, key, value``.

    All messages go to partition 0 with the row index as offset, so the
    offset order is the order the producer sends in.
    """
    staged = kept.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.lit(0).cast("int").alias("partition"),
        F.col("index").cast("long").alias("offset"),
        F.col("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        seconds_after(anchor, F.col("t")).alias("time"),
        F.col("link"),
        F.col("x").alias("position"),
        F.col("s").alias("spacing"),
        F.col("v").alias("speed"),
    )
    encoded = encode_rows(staged, keep=("batch_id", "partition", "offset"))
    return encoded.select(
        "batch_id", "partition", "offset", F.lit(None).cast("binary").alias("key"), "value"
    )
