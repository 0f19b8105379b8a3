"""Jobs over the simulator's trajectory table: export, profile, and replay.

The replay jobs turn the table into what a producer would send (see
:mod:`roadpulse.operators.replay`) and build the stored tables from it
without any broker in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.payload import nan_to_null
from roadpulse.functions.timecols import DEFAULT_ANCHOR, as_utc, seconds_after
from roadpulse.operators import rankings
from roadpulse.operators.filters import due_samples, on_road_samples as keep_on_road
from roadpulse.operators.link_stats import batch_link_stats
from roadpulse.operators.movements import trip_times
from roadpulse.operators.numbering import global_row_number
from roadpulse.operators.replay import DEFAULT_TICK_SECONDS, DEFAULT_TICKS_PER_RELEASE, as_observations, replay_messages, replay_rule
from roadpulse.plans import reports
from roadpulse.schemas import BATCH_LINK_STATS_COLUMNS, TRAJECTORY_COLUMNS
from roadpulse.sources.messages import MessageBus
from roadpulse.sources.tables import new_work_dir, read_table
from roadpulse.sources.trajectory_csv import read_trajectory_csv, write_trajectory_csv

# Name of the export file the producer looks for, in its folder or the parent.
EXPORT_NAME = "vehicle_data.csv"


def _trajectories(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "trajectories")


def trajectory_csv_roundtrip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export the trajectories as a headered CSV folder and read them back.

    The export lands in ``<work>/export/vehicle_data.csv``; the reader looks
    for ``<work>/vehicle_data.csv`` first and falls back to the export's path.
    """
    work = work_dir or new_work_dir(spark, "trajectory-csv")
    target = f"{work}/export/{EXPORT_NAME}"
    write_trajectory_csv(_trajectories(spark, tables_dir), target, replace=True)
    return read_trajectory_csv(spark, [f"{work}/{EXPORT_NAME}", target])


def trajectory_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber rows 0..n-1 by name (as text), then t, then the old index; nulls last."""
    order = [F.col(c).asc_nulls_last() for c in ("name", "t", "index")]
    return global_row_number(_trajectories(spark, tables_dir), order, "index").select(*TRAJECTORY_COLUMNS)


def on_road_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trajectory rows of vehicles on the road (waiting and trip-end rows dropped)."""
    return keep_on_road(_trajectories(spark, tables_dir))


def position_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest ``x`` over all rows, NaN and null ignored."""
    x = nan_to_null(F.col("x"))
    return _trajectories(spark, tables_dir).agg(F.min(x).alias("min_x"), F.max(x).alias("max_x"))


def od_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by origin and destination: made, completed, mean travel time and mean delay against free flow."""
    return trip_times(_trajectories(spark, tables_dir), read_table(spark, tables_dir, "links"))


def replay_as_of(spark: SparkSession, tables_dir: str, anchor=DEFAULT_ANCHOR, elapsed: float = 43_200) -> DataFrame:
    """The observations due ``elapsed`` seconds into the replay, time-stamped from ``anchor``."""
    return as_observations(due_samples(_trajectories(spark, tables_dir), elapsed), anchor)


def replay_dedup(spark: SparkSession, tables_dir: str, tick: float = DEFAULT_TICK_SECONDS) -> DataFrame:
    """The rows the replay sends (per-vehicle index high-water mark), with their pass."""
    return replay_rule(_trajectories(spark, tables_dir), tick)


def replay_schedule(
    spark: SparkSession,
    tables_dir: str,
    anchor=DEFAULT_ANCHOR,
    tick: float = DEFAULT_TICK_SECONDS,
    publish_to: str | None = None,
    ticks_per_release: int = DEFAULT_TICKS_PER_RELEASE,
) -> DataFrame:
    """The replay's message log: ``batch_id, partition, offset, key, value``.

    The log is also published to a message folder (``publish_to``, or a
    fresh folder under the shared checkpoint folder), in batch order with
    ``ticks_per_release`` batches at a time; the messages keep the
    producer's partition 0 and offsets in send order, and the returned frame
    is read back from the folder.
    """
    messages = replay_messages(replay_rule(_trajectories(spark, tables_dir), tick), anchor)
    folder = MessageBus(spark, publish_to or new_work_dir(spark, "replay-topic"))
    for _ in folder.release(messages, ticks_per_release):
        pass
    return folder.read().select("batch_id", "partition", "offset", "key", "value")


def replay_link_stats(
    spark: SparkSession, tables_dir: str, anchor=DEFAULT_ANCHOR, tick: float = DEFAULT_TICK_SECONDS
) -> DataFrame:
    """Per replay batch and link, straight from the trajectories: count, mean speed, first time."""
    kept = replay_rule(_trajectories(spark, tables_dir), tick).withColumn(
        "time", seconds_after(anchor, F.col("t"))
    )
    stats = batch_link_stats(kept, order=("index",), speed_col="v")
    return stats.select(*BATCH_LINK_STATS_COLUMNS)


def replay_fastest_link(
    spark: SparkSession,
    tables_dir: str,
    anchor=DEFAULT_ANCHOR,
    tick: float = DEFAULT_TICK_SECONDS,
    k: int = 1,
) -> DataFrame:
    """The replay batch and link with the highest positive mean speed."""
    stats = rankings.moving(replay_link_stats(spark, tables_dir, anchor, tick))
    return rankings.most(stats, "vspeed", k, ["link", "vspeed", "time"], then=[F.col("time").asc()])


def replay_traffic_report(
    spark: SparkSession,
    tables_dir: str,
    anchor=DEFAULT_ANCHOR,
    tick: float = DEFAULT_TICK_SECONDS,
    as_of=None,
    lookback: dt.timedelta = reports.DEFAULT_LOOKBACK,
) -> DataFrame:
    """Replay, build both stored tables in memory of the plan, and report on them."""
    as_of = as_of if as_of is not None else as_utc(anchor) + dt.timedelta(seconds=86_400)
    kept = replay_rule(_trajectories(spark, tables_dir), tick)
    observations = as_observations(kept, anchor, nan_as_null=True)
    stats = batch_link_stats(
        kept.withColumn("time", seconds_after(anchor, F.col("t"))), order=("index",), speed_col="v"
    )
    return reports.traffic_report(observations, stats, as_of, lookback)
