"""When links are congested: runs of adjacent slow windows.

Runs are found day by day, so a link's windows are never sorted beyond one
day, and the runs of adjacent days are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import tick_of, utc_date

# A window is congested below this share of the link's free-flow speed.
DEFAULT_SHARE = 0.5


def congested_windows(window_stats: DataFrame, links: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """The windows in which a link of the network was slower than ``share`` of its free-flow speed."""
    speeds = links.select("link", "free_flow_speed")
    slow = F.col("vspeed") < F.lit(share) * F.col("free_flow_speed")
    return window_stats.join(speeds, "link").where(slow & ~F.isnan("vspeed")).drop("free_flow_speed")


def _runs(rows: DataFrame, keys: list[str], run: Column) -> DataFrame:
    return (
        rows.groupBy(*keys, run.alias("_run"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("samples").alias("samples"),
            F.min("lowest_vspeed").alias("lowest_vspeed"),
        )
        .drop("_run")
    )


def daily_episodes(congested: DataFrame, width_seconds: int) -> DataFrame:
    """Runs of adjacent congested windows within a UTC day: ``day, link, start_time, end_time, samples, lowest_vspeed``."""
    in_order = Window.partitionBy("link", "day").orderBy("window_start")
    rows = congested.select(
        "link",
        utc_date(F.col("window_start")).alias("day"),
        F.col("window_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        F.col("vcount").alias("samples"),
        F.col("vspeed").alias("lowest_vspeed"),
        "window_start",
    )
    # Adjacent windows count up like their row numbers, so the difference names the run.
    rows = rows.withColumn("_gap", tick_of(F.col("window_start"), width_seconds) - F.row_number().over(in_order))
    return _runs(rows, ["link", "day"], F.col("_gap"))


def joined_episodes(daily: DataFrame) -> DataFrame:
    """Whole episodes: a run that ends at midnight goes on in one that starts then."""
    in_order = Window.partitionBy("link").orderBy("start_time")
    begins = F.coalesce(F.col("start_time") != F.lag("end_time").over(in_order), F.lit(True))
    rows = daily.withColumn("_begins", begins.cast("int"))
    rows = rows.withColumn("_number", F.sum("_begins").over(in_order))
    return _runs(rows, ["link"], F.col("_number")).select("link", "start_time", "end_time", "samples", "lowest_vspeed")
