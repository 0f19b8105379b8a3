"""How vehicles move from link to link: turns at intersections and time spent on links.

A vehicle's samples are its distinct (time, link) pairs, in that order.  Each
sample is paired with the one before it.  As in :mod:`roadpulse.operators.spans`
a vehicle is cut into time slices, so none is ever sorted by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import MICROS_PER_SECOND, tick_of, tick_start
from roadpulse.operators.spans import DEFAULT_SLICE_SECONDS


def with_previous(samples: DataFrame) -> DataFrame:
    """``samples`` (name, time, link; distinct) with ``previous``, the vehicle's sample before (time, link)."""
    sample = F.struct("time", "link")
    in_slice = Window.partitionBy("name", "_slice").orderBy("time", "link")
    across = Window.partitionBy("name").orderBy("_slice")
    sliced = samples.withColumn("_slice", tick_of(F.col("time"), DEFAULT_SLICE_SECONDS))
    carried = (
        sliced.groupBy("name", "_slice")
        .agg(F.max(sample).alias("_last"))
        .select("name", "_slice", F.lag("_last").over(across).alias("_carried"))
    )
    return (
        sliced.withColumn("_inside", F.lag(sample).over(in_slice))
        .join(carried, ["name", "_slice"])
        .select("name", "time", "link", F.coalesce("_inside", "_carried").alias("previous"))
    )


def link_samples(observations: DataFrame) -> DataFrame:
    """Every vehicle's distinct samples on a link, each with the one before."""
    known = F.col("name").isNotNull() & F.col("link").isNotNull() & F.col("time").isNotNull()
    return with_previous(observations.where(known).select("name", "time", "link").distinct())


def turn_counts(observations: DataFrame, links: DataFrame) -> DataFrame:
    """Per UTC hour, incoming and outgoing link: ``turns`` and their ``share`` of the incoming link's turns.

    A turn is two samples in a row on links that meet: the first one's
    ``to_node`` is the second one's ``from_node``.
    """
    came = links.select(F.col("link").alias("from_link"), F.col("to_node").alias("node")).distinct()
    went = links.select(F.col("link").alias("to_link"), F.col("from_node").alias("node")).distinct()
    changes = (
        link_samples(observations)
        .where(F.col("previous.link") != F.col("link"))
        .groupBy(
            tick_start(F.col("time"), 3600).alias("window_start"),
            F.col("previous.link").alias("from_link"),
            F.col("link").alias("to_link"),
        )
        .agg(F.count(F.lit(1)).alias("turns"))
    )
    turns = changes.join(came, "from_link").join(went, ["to_link", "node"])
    of_link = Window.partitionBy("window_start", "from_link")
    return turns.withColumn("share", F.col("turns") / F.sum("turns").over(of_link)).select(
        "window_start", "node", "from_link", "to_link", "turns", "share"
    )


def visit_durations(observations: DataFrame) -> DataFrame:
    """``link`` and ``seconds`` of every visit, up to the start of the vehicle's next one.

    A vehicle's last visit has no known end and is left out.
    """
    starts = link_samples(observations).where(
        F.col("previous").isNull() | (F.col("previous.link") != F.col("link"))
    )
    followed = with_previous(starts.drop("previous")).where(F.col("previous").isNotNull())
    micros = F.unix_micros("time") - F.unix_micros("previous.time")
    return followed.select(F.col("previous.link").alias("link"), (micros / MICROS_PER_SECOND).alias("seconds"))


def median_durations(visits: DataFrame) -> DataFrame:
    """Per link: ``visits`` and the exact ``median_seconds``.

    Equal durations are counted first, so a busy link is ordered by its
    distinct durations and not by its visits.
    """
    counted = visits.groupBy("link", "seconds").agg(F.count(F.lit(1)).alias("n"))
    of_link = Window.partitionBy("link")
    placed = counted.select(
        "link",
        "seconds",
        "n",
        F.sum("n").over(of_link).alias("total"),
        F.sum("n").over(of_link.orderBy("seconds")).alias("upto"),
    )

    def value_at(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("upto") - F.col("n") < place) & (place <= F.col("upto")), F.col("seconds")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return placed.groupBy("link").agg(
        F.sum("n").alias("visits"), ((value_at(lower) + value_at(upper)) / 2).alias("median_seconds")
    )


def trip_times(trajectory: DataFrame, links: DataFrame) -> DataFrame:
    """Per origin and destination: trips, completed ones, their mean travel time and delay in seconds.

    A trip is all rows of one vehicle name.  It is completed once the vehicle
    has left the road (``trip_end``); the delay is its travel time less the
    free-flow time of the links it was seen on.  Origin and destination are
    the smallest of the trip's values, since cells may be blank.
    """
    known = F.col("name").isNotNull() & F.col("t").isNotNull() & ~F.isnan("t")
    free_flow = links.select("link", F.try_divide("length", "free_flow_speed").alias("free_seconds")).distinct()
    # Few rows a vehicle are left before anything compares texts.
    seen = trajectory.where(known).groupBy("name", "link", "orig", "dest").agg(F.min("t").alias("t"))
    on_links = seen.groupBy("name", "link").agg(
        F.min("orig").alias("orig"), F.min("dest").alias("dest"), F.min("t").alias("t")
    )
    trips = (
        on_links.join(free_flow, "link", "left")
        .groupBy("name")
        .agg(
            F.min("orig").alias("orig"),
            F.min("dest").alias("dest"),
            (F.min(F.when(F.col("link") == "trip_end", F.col("t"))) - F.min("t")).alias("travel"),
            F.coalesce(F.sum("free_seconds"), F.lit(0.0)).alias("free"),
        )
    )
    return trips.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("travel").alias("completed"),
        F.avg("travel").alias("travel_seconds"),
        F.avg(F.col("travel") - F.col("free")).alias("delay_seconds"),
    )
