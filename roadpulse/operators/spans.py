"""Per-vehicle distances: the position spread and the driven route length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import tick_of
from roadpulse.operators.filters import is_positive

# Width of the time slices a vehicle's samples are cut into before ordering,
# so that no single vehicle is ever sorted by one task as a whole.
DEFAULT_SLICE_SECONDS = 3600


def _usable(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def vehicle_spans(observations: DataFrame, positive_only: bool = False) -> DataFrame:
    """Per vehicle name (null names form one group): ``distance``.

    ``distance`` is the largest position minus a lower bound.  By default the
    bound is the minimum of the floored positions, where anything not
    positive (zero, negative, null, NaN) counts as 0, so a single such
    sample makes the bound 0.  With ``positive_only`` it is the smallest
    positive position, or 0 when there is none.  NaN positions never count
    towards the maximum; a vehicle with no usable position has a null
    distance.
    """
    position = F.col("position")
    if positive_only:
        lower = F.coalesce(F.min(F.when(is_positive(position), position)), F.lit(0.0))
    else:
        lower = F.min(F.when(is_positive(position), position).otherwise(F.lit(0.0)))
    return observations.groupBy("name").agg(
        (F.max(_usable(position)) - lower).alias("distance")
    )


def _step(prev_link: Column, prev_pos: Column, prev_len: Column, link: Column, pos: Column) -> Column:
    """Distance from one sample to the next: along a link, or across a change of link."""
    return (
        F.when(prev_link.isNull(), F.lit(0.0))
        .when(link == prev_link, pos - prev_pos)
        .when(prev_len.isNotNull(), prev_len - prev_pos + pos)
        .otherwise(F.lit(0.0))
    )


def route_lengths(
    observations: DataFrame,
    links: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Per vehicle name: the distance driven, summed over consecutive samples.

    Samples are ordered by time, link, position.  A step along one link adds
    ``position - previous position``; a change of link adds the previous
    link's length minus the previous position plus the new position, or
    nothing when the previous link is not in ``links``.  Samples without a
    name, link, time or usable position are left out; a single sample gives 0.

    Each vehicle's samples are cut into time slices: steps inside a slice come
    from a window partitioned by (vehicle, slice), and the step that crosses
    into a slice comes from the previous slice's last sample, found on the
    much smaller per-slice table.  The link lengths join is left to the
    planner, which broadcasts the road network only when its measured size is
    under the broadcast threshold.
    """
    order = ["time", "link", "position"]
    pts = observations.filter(
        F.col("name").isNotNull()
        & F.col("link").isNotNull()
        & F.col("time").isNotNull()
        & F.col("position").isNotNull()
        & ~F.isnan("position")
    ).select("name", "time", "link", "position", tick_of(F.col("time"), slice_seconds).alias("_slice"))

    lengths = links.select(F.col("link").alias("_len_link"), F.col("length").alias("_prev_len"))

    in_slice = Window.partitionBy("name", "_slice").orderBy(*order)
    stepped = pts.select(
        "name",
        "_slice",
        "time",
        "link",
        "position",
        F.lag("link").over(in_slice).alias("_prev_link"),
        F.lag("position").over(in_slice).alias("_prev_pos"),
    )
    stepped = stepped.join(lengths, stepped["_prev_link"] == lengths["_len_link"], "left")
    step = _step(
        F.col("_prev_link"), F.col("_prev_pos"), F.col("_prev_len"), F.col("link"), F.col("position")
    )
    key = F.struct(*[F.col(c) for c in order])
    slices = stepped.groupBy("name", "_slice").agg(
        F.sum(step).alias("_inner"),
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
    )

    across = Window.partitionBy("name").orderBy("_slice")
    slices = slices.withColumn("_prev_last", F.lag("_last").over(across))
    slices = slices.join(
        lengths, slices["_prev_last"].getField("link") == lengths["_len_link"], "left"
    )
    boundary = _step(
        F.col("_prev_last").getField("link"),
        F.col("_prev_last").getField("position"),
        F.col("_prev_len"),
        F.col("_first").getField("link"),
        F.col("_first").getField("position"),
    )
    return slices.groupBy("name").agg(F.sum(F.col("_inner") + boundary).alias("distance"))


def link_visits(observations: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per visit of a vehicle to a link: ``name, link, entry, exit, samples``.

    A visit is a maximal run of a vehicle's consecutive samples (ordered by
    time, link, position) on one link; ``entry`` and ``exit`` are the times
    of its first and last sample.  Samples without a name, link or time are
    left out.  As in :func:`route_lengths`, each vehicle's samples are cut
    into time slices: a sample that starts a visit is found with a window
    inside its slice, and samples continuing a visit from an earlier slice
    take its start from the per-slice table of last visit starts.
    """
    order = ["time", "link", "position"]
    pts = observations.filter(
        F.col("name").isNotNull() & F.col("link").isNotNull() & F.col("time").isNotNull()
    ).select("name", "time", "link", "position", tick_of(F.col("time"), slice_seconds).alias("_slice"))
    # Identical (time, link, position) samples are one step of the sequence:
    # collapsing them gives the windows below a total order, so every window
    # pass sees the samples in the same order.
    keys = (
        pts.repartition("name", "_slice")
        .groupBy("name", "_slice", *order)
        .agg(F.count(F.lit(1)).alias("_n"))
    )

    in_slice = Window.partitionBy("name", "_slice").orderBy(*order)
    marked = keys.select(
        "name", "_slice", "time", "link", "position", "_n", F.lag("link").over(in_slice).alias("_prev_link")
    )
    key = F.struct(*[F.col(c) for c in order])
    changes_inside = F.col("_prev_link").isNotNull() & (F.col("_prev_link") != F.col("link"))
    slices = marked.groupBy("name", "_slice").agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        F.max(F.when(changes_inside, key)).alias("_inner_start"),
    )
    across = Window.partitionBy("name").orderBy("_slice")
    before_link = F.lag("_last").over(across).getField("link")
    slices = slices.withColumn("_before_link", before_link)
    first_starts = F.col("_before_link").isNull() | (F.col("_before_link") != F.col("_first").getField("link"))
    slices = slices.withColumn(
        "_slice_start", F.coalesce(F.col("_inner_start"), F.when(first_starts, F.col("_first")))
    ).select(
        "name",
        "_slice",
        "_before_link",
        F.last("_slice_start", ignorenulls=True)
        .over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_start"),
    )
    joined = marked.join(slices, ["name", "_slice"])
    # The first sample of a slice starts a visit unless the previous slice ended on its link.
    prev_link = F.coalesce(F.col("_prev_link"), F.col("_before_link"))
    starts = prev_link.isNull() | (prev_link != F.col("link"))
    start_key = F.when(starts, key)
    visit_start = F.coalesce(
        F.last(start_key, ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)),
        F.col("_carry_start"),
    )
    rows = joined.select("name", "link", "time", "_n", visit_start.getField("time").alias("entry"))
    return rows.groupBy("name", "link", "entry").agg(
        F.max("time").alias("exit"), F.sum("_n").alias("samples")
    )


def link_travel_times(observations: DataFrame) -> DataFrame:
    """Per link: visits, and mean, approximate median and longest visit duration in seconds."""
    visits = link_visits(observations)
    seconds = (F.unix_micros("exit") - F.unix_micros("entry")) / F.lit(1_000_000.0)
    return visits.groupBy("link").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(seconds).alias("mean_seconds"),
        F.percentile_approx(seconds, 0.5, 10_000).alias("median_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
