"""Per-link counts and mean speeds.

Every statistic here is a grouped aggregate, so Spark combines map-side before
the shuffle: a link that carries a third of all samples still reaches the
reducer as one partial row per input partition.

The per-batch form stamps every row of a micro-batch with the time of that
batch's first message.  "First" is the smallest ordering key (for messages,
``(partition, offset)``).  The aggregate over raw rows keeps only primitive
buffers (``min`` of the offset and ``min_by`` of the time per source
partition), so it stays a hash aggregate; the struct minimum over
(partition, offset, time) runs on those partials, and a window over the
aggregated rows spreads it over the batch.  No raw sample is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.payload import nan_to_null
from roadpulse.functions.timecols import MICROS_PER_SECOND, tick_start


def _speed(col: str, clamp: bool) -> Column:
    speed = nan_to_null(F.col(col))
    if clamp:
        speed = F.when(speed < 0, F.lit(0.0)).otherwise(speed)
    return speed


def _per_partition(
    rows: DataFrame,
    batch_col: str,
    order: Sequence[str],
    time_col: str,
    speed: Column,
    name: Column,
    by_name: bool = False,
) -> DataFrame:
    """First aggregation over raw rows, keyed by batch, link and source partition.

    Every buffer is a primitive (counts, sums, and ``min_by`` of a timestamp
    over a long offset), so Spark runs a hash aggregate with map-side
    combining and never sorts the raw rows.  ``order`` is ``(partition,
    offset)`` or just ``(offset,)`` for a single ordered source.  With
    ``by_name`` the vehicle name is a key too, for distinct counts later.
    """
    partition = F.col(order[0]) if len(order) == 2 else F.lit(0)
    offset = F.col(order[-1])
    keyed = rows.select(
        F.col(batch_col).alias("batch_id"),
        "link",
        partition.cast("int").alias("_partition"),
        offset.cast("long").alias("_offset"),
        F.col(time_col).alias("_time"),
        speed.alias("_speed"),
        name.alias("_name"),
    )
    keys = ["batch_id", "link", "_partition"] + (["_name"] if by_name else [])
    return keyed.groupBy(*keys).agg(
        F.count("_name").alias("vcount"),
        F.sum("_speed").alias("speed_sum"),
        F.count("_speed").alias("speed_n"),
        F.min("_offset").alias("_offset"),
        F.min_by("_time", "_offset").alias("_time"),
    )


def _combine(parts: DataFrame) -> DataFrame:
    """Per batch and link: summed partials and the first message key (a struct)."""
    first = F.struct(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"), F.col("_time").alias("time")
    )
    return parts.groupBy("batch_id", "link").agg(
        F.sum("vcount").alias("vcount"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.min(first).alias("first"),
    )


def _finish(per_link: DataFrame) -> DataFrame:
    """Stamp every row of a batch with the batch's first time; final column types."""
    batch_first = F.min("first").over(Window.partitionBy("batch_id"))
    return per_link.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        batch_first.getField("time").alias("time"),
        "link",
        F.col("vcount").cast("int").alias("vcount"),
        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("vspeed"),
    )


def batch_link_stats(
    rows: DataFrame,
    *,
    batch_col: str = "batch_id",
    order: Sequence[str] = ("partition", "offset"),
    time_col: str = "time",
    speed_col: str = "speed",
    name_col: str = "name",
    clamp_speed: bool = False,
    distinct_vehicles: bool = False,
) -> DataFrame:
    """Per batch and link: ``vcount``, ``vspeed`` and the batch's first-message time.

    ``vcount`` counts rows with a vehicle name (repeats count again), or the
    distinct names with ``distinct_vehicles``.  ``vspeed`` is the mean of the
    non-null, non-NaN speeds, negatives included unless ``clamp_speed`` turns
    them into 0.  A null link is a group of its own.  The first message is
    the one with the smallest ``order`` key.
    """
    speed = _speed(speed_col, clamp_speed)
    if not distinct_vehicles:
        parts = _per_partition(rows, batch_col, order, time_col, speed, F.col(name_col))
        return _finish(_combine(parts))
    # Distinct names do not add up over source partitions: keep the name as a
    # key through the per-partition and per-name levels, then count names.
    parts = _per_partition(rows, batch_col, order, time_col, speed, F.col(name_col), by_name=True)
    first = F.struct(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"), F.col("_time").alias("time")
    )
    per_name = parts.groupBy("batch_id", "link", "_name").agg(
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.min(first).alias("first"),
    )
    per_link = per_name.groupBy("batch_id", "link").agg(
        F.count("_name").alias("vcount"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.min("first").alias("first"),
    )
    return _finish(per_link)


def link_stat_parts(
    rows: DataFrame,
    *,
    batch_col: str = "batch_id",
    order: Sequence[str] = ("partition", "offset"),
    time_col: str = "time",
    speed_col: str = "speed",
    name_col: str = "name",
) -> DataFrame:
    """Mergeable partial statistics of some rows: per batch and link, sums and the first key.

    Partials of disjoint row sets merge with :func:`merge_link_stat_parts` into
    exactly what :func:`batch_link_stats` gives for their union, so a batch that
    arrives split over several micro-batches still ends as one correct row.
    """
    parts = _per_partition(rows, batch_col, order, time_col, _speed(speed_col, False), F.col(name_col))
    return _combine(parts)


def merge_link_stat_parts(parts: DataFrame) -> DataFrame:
    """Final per-batch link statistics from partials (see :func:`link_stat_parts`)."""
    merged = parts.groupBy("batch_id", "link").agg(
        F.sum("vcount").alias("vcount"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.min("first").alias("first"),
    )
    return _finish(merged)


def period_link_stats(observations: DataFrame) -> DataFrame:
    """Per link over all given rows: ``vcount`` (named samples) and mean ``vspeed``."""
    return observations.groupBy("link").agg(
        F.count("name").alias("vcount"),
        F.avg(_speed("speed", False)).alias("vspeed"),
    )


def windowed_link_stats(observations: DataFrame, width_seconds: int) -> DataFrame:
    """Per event-time window of ``width_seconds`` (aligned to the epoch) and link.

    Rows without a time belong to no window.  Returns ``window_start``,
    ``window_end``, ``link``, ``vcount`` and ``vspeed``.
    """
    start = tick_start(F.col("time"), width_seconds)
    stats = (
        observations.filter(F.col("time").isNotNull())
        .groupBy(start.alias("window_start"), "link")
        .agg(F.count("name").alias("vcount"), F.avg(_speed("speed", False)).alias("vspeed"))
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * MICROS_PER_SECOND))
    return stats.select("window_start", end.alias("window_end"), "link", "vcount", "vspeed")


def window_stat_parts(observations: DataFrame, width_seconds: int) -> DataFrame:
    """Mergeable partial window statistics (sums), for incremental streaming upkeep."""
    start = tick_start(F.col("time"), width_seconds)
    speed = _speed("speed", False)
    return (
        observations.filter(F.col("time").isNotNull())
        .groupBy(start.alias("window_start"), "link")
        .agg(
            F.count("name").alias("vcount"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speed_n"),
        )
    )


def merge_window_stat_parts(parts: DataFrame, width_seconds: int) -> DataFrame:
    """Final window statistics from partials of :func:`window_stat_parts`."""
    merged = parts.groupBy("window_start", "link").agg(
        F.sum("vcount").alias("vcount"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * MICROS_PER_SECOND))
    return merged.select(
        "window_start",
        end.alias("window_end"),
        "link",
        F.col("vcount").cast("long").alias("vcount"),
        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("vspeed"),
    )


def link_vehicle_counts(observations: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per link: distinct non-null vehicle names and the number of samples.

    The exact count is a two-level aggregate (link and name first), so a hot
    link is spread over the name shuffle.  The approximate count keeps one
    HyperLogLog++ sketch per link and needs no name shuffle at all.
    """
    vehicles = (
        F.approx_count_distinct("name", rsd) if approximate else F.count_distinct(F.col("name"))
    )
    return observations.groupBy("link").agg(
        vehicles.cast("long").alias("vehicles"), F.count(F.lit(1)).alias("samples")
    )
