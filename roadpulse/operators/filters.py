"""Row filters shared by the jobs.  All are plain predicates, so Catalyst can push
them into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timecols import in_period

# Link labels the simulator gives a vehicle that is not on the road: before
# departure and the single row after arrival.
OFF_ROAD_LINKS = ("waiting_at_origin_node", "trip_end")


def is_on_road(link: Column) -> Column:
    """True for a missing link or any link other than the two off-road labels (exact match)."""
    return link.isNull() | ~link.isin(*OFF_ROAD_LINKS)


def is_positive(x: Column) -> Column:
    """``x > 0`` for a real number; false for null and NaN (Spark ranks NaN above all numbers)."""
    return (x > 0) & ~F.isnan(x)


def on_road_samples(trajectory: DataFrame) -> DataFrame:
    """Trajectory rows of vehicles on the road; waiting and trip-end rows dropped."""
    return trajectory.filter(is_on_road(F.col("link")))


def due_samples(trajectory: DataFrame, elapsed_seconds: float) -> DataFrame:
    """On-road samples whose simulation time ``t`` is at most ``elapsed_seconds``."""
    return on_road_samples(trajectory).filter(F.col("t") <= F.lit(float(elapsed_seconds)))


def rows_in_period(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Rows whose ``time_col`` lies in ``[start, end]``; null times are in no period."""
    return df.filter(in_period(F.col(time_col), start, end))
