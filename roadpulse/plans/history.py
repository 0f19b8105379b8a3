"""Report history: the recent and overall report as it stood after every batch.

For every stored batch ``b`` that holds at least one event time, the report
is computed over the store as it was after ``b`` (all batches up to ``b``),
with ``as_of_b`` = the latest event time stored so far.  Instead of running
one report per batch, each answer is expressed over all batches at once:

* Overall link answers and the overall longest route only ever improve as
  batches arrive (a vehicle's span never shrinks), so they are running
  minima of per-batch winners over the batch order.
* The recent period ``[as_of_b - lookback, as_of_b]`` is a sliding window:
  each row joins the report batches whose ``as_of`` lies within ``lookback``
  after its time, through an equi-join on ``lookback``-wide buckets.
* The overall shortest route is the smallest *current* span of any vehicle.
  Each vehicle's span is constant between its updates, so it is an interval
  over the batch sequence; intervals are cut into aligned power-of-two
  blocks (at most two per level), the minimum is taken per block, and each
  report batch looks up one block per level.

The per-batch tables (one row per batch) are ordered with unpartitioned
windows: their size is the number of batches, not the number of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import (
    DEFAULT_START,
    MICROS_PER_SECOND,
    as_utc,
    latest_instant,
    timestamp_lit,
)
from roadpulse.operators.filters import is_positive
from roadpulse.plans.reports import DEFAULT_LOOKBACK

_LEVELS = 40  # aligned block sizes 1 .. 2**39 batches, enough for any store


def _key(*parts: Column, subject: Column, value: Column) -> Column:
    fields = [p.alias(f"k{i}") for i, p in enumerate(parts)]
    return F.struct(*fields, subject.alias("subject"), value.alias("value"))


def _link_keys(stats: DataFrame) -> DataFrame:
    """Ranking keys of each link_stats row for the four link questions (null when not a candidate)."""
    link, time = F.col("link"), F.col("time")
    vcount, vspeed = F.col("vcount").cast("long"), F.col("vspeed")
    tail = [link.isNull(), link, time]
    moving = is_positive(vspeed)
    return stats.select(
        "batch_id",
        "time",
        _key(vcount, *tail, subject=link, value=vcount.cast("double")).alias("emptiest_link"),
        _key(-vcount, *tail, subject=link, value=vcount.cast("double")).alias("busiest_link"),
        F.when(moving, _key(-vspeed + F.lit(0.0), *tail, subject=link, value=vspeed)).alias("fastest_link"),
        F.when(moving, _key(vspeed, *tail, subject=link, value=vspeed)).alias("slowest_link"),
    )


LINK_QUESTIONS = ("emptiest_link", "busiest_link", "fastest_link", "slowest_link")


def _longest_key(dist: Column, name: Column) -> Column:
    return _key(dist.isNull(), -dist + F.lit(0.0), name.isNull(), name, subject=name, value=dist)


def _shortest_key(dist: Column, name: Column) -> Column:
    return _key(dist.isNull(), dist + F.lit(0.0), name.isNull(), name, subject=name, value=dist)


def _floored(position: Column) -> Column:
    return F.when(is_positive(position), position).otherwise(F.lit(0.0))


@dataclass
class HistoryPrior:
    """The batches before ``first_batch``, summarized for a history of the later ones.

    ``vehicles`` has ``name, max_position, min_floored`` per vehicle and
    ``link_bests`` one row with the winner struct of each link question, both
    over rows with an event time since 2000-01-01; ``as_of`` is the latest
    event time among those batches.  The summary enters the computation as
    one virtual batch placed just before ``first_batch``.
    """

    first_batch: int
    as_of: dt.datetime | None
    vehicles: DataFrame
    link_bests: DataFrame

    @property
    def virtual_batch(self) -> int:
        return self.first_batch - 1


def _batches(observations: DataFrame, prior: HistoryPrior | None = None) -> DataFrame:
    """One row per stored batch: its sequence number and ``as_of`` after it."""
    per_batch = observations.groupBy("batch_id").agg(F.max("time").alias("_latest")).withColumn(
        "_real", F.lit(True)
    )
    if prior is not None:
        virtual = observations.sparkSession.createDataFrame(
            [(prior.virtual_batch, prior.as_of, False)], "batch_id long, _latest timestamp, _real boolean"
        )
        per_batch = per_batch.unionByName(virtual)
    order = Window.orderBy("batch_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_id",
        (F.row_number().over(order) - 1).cast("long").alias("seq"),
        F.max("_latest").over(so_far).alias("as_of"),
        (F.col("_real") & F.col("_latest").isNotNull()).alias("is_report"),
    )


def _running_best(per_batch: DataFrame, batches: DataFrame, columns) -> DataFrame:
    """Running minimum of each column over the batch order, at every report batch."""
    joined = batches.join(per_batch, "batch_id", "left")
    so_far = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "batch_id", "is_report", *[F.min(c).over(so_far).alias(c) for c in columns]
    ).filter("is_report").drop("is_report")


def _recent_pairs(rows: DataFrame, reports: DataFrame, lookback_us: int) -> DataFrame:
    """Rows paired with each report batch whose recent period holds them.

    A row of batch ``rb`` at time ``t`` is in the recent period of report
    batch ``b`` when ``b >= rb`` and ``t <= as_of_b <= t + lookback`` (the
    lower bound always holds for ``b >= rb``).  ``as_of`` falls in the row's
    own lookback-wide bucket or the next one.
    """
    t_us = F.unix_micros("time")
    bucket = (t_us - F.pmod(t_us, F.lit(lookback_us))) / F.lit(lookback_us)
    keyed = rows.withColumn(
        "_bucket", F.explode(F.array(bucket.cast("long"), bucket.cast("long") + 1))
    ).withColumnRenamed("batch_id", "_row_batch")
    r_us = F.unix_micros("as_of")
    targets = reports.select(
        F.col("batch_id").alias("_report_batch"),
        "as_of",
        ((r_us - F.pmod(r_us, F.lit(lookback_us))) / F.lit(lookback_us)).cast("long").alias("_bucket"),
    )
    paired = keyed.join(targets, "_bucket")
    as_of_us = F.unix_micros("as_of")
    return paired.filter(
        (F.col("_report_batch") >= F.col("_row_batch"))
        & (as_of_us >= t_us)
        & (as_of_us <= t_us + F.lit(lookback_us))
    ).drop("_bucket")


def _interval_min(events: DataFrame, reports: DataFrame, level_count: int) -> DataFrame:
    """For each report batch, the minimum key over the intervals ``[lo, hi)`` that contain its ``seq``.

    Sequence numbers and interval ends must stay below ``2 ** (level_count - 1)``.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(level_count - 1))).alias("k")
    ev = events.select("lo", "hi", "key", levels)
    # Level-k blocks fully inside [lo, hi) are j in [first, end); those inside
    # a level-(k+1) block that is itself inside are [parent_first, parent_end).
    first = F.expr("shiftright(lo + shiftleft(1L, k) - 1, k)")
    end = F.expr("shiftright(hi, k)")
    parent_first = F.expr("shiftleft(shiftright(lo + shiftleft(1L, k + 1) - 1, k + 1), 1)")
    parent_end = F.expr("shiftleft(shiftright(hi, k + 1), 1)")
    left_edge = F.when(
        (first < end) & ((first < parent_first) | (first >= parent_end)), first
    )
    right_edge = F.when(
        (end - 1 >= first) & ((end - 1 < parent_first) | (end - 1 >= parent_end)), end - 1
    )
    blocks = (
        ev.select("k", "key", F.explode(F.array(left_edge, right_edge)).alias("j"))
        .filter(F.col("j").isNotNull())
        .groupBy("k", "j")
        .agg(F.min("key").alias("key"))
    )
    probes = reports.select("batch_id", "seq", levels).select(
        "batch_id", "k", F.expr("shiftright(CAST(seq AS BIGINT), k)").alias("j")
    )
    return probes.join(blocks, ["k", "j"]).groupBy("batch_id").agg(F.min("key").alias("shortest_route"))


def vehicle_partials(observations: DataFrame) -> DataFrame:
    """Per vehicle and batch: largest usable position and smallest floored position."""
    position = F.col("position")
    return observations.filter(F.col("time") >= timestamp_lit(DEFAULT_START)).groupBy("name", "batch_id").agg(
        F.max(F.when(~F.isnan(position), position)).alias("_mx"),
        F.min(_floored(position)).alias("_fl"),
    )


def link_partials(link_stats: DataFrame) -> DataFrame:
    """Per batch: the winner of each link question among its rows."""
    keys = _link_keys(link_stats.filter(F.col("time") >= timestamp_lit(DEFAULT_START)))
    return keys.groupBy("batch_id").agg(*[F.min(q).alias(q) for q in LINK_QUESTIONS])


def report_history(
    observations: DataFrame,
    link_stats: DataFrame,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    prior: HistoryPrior | None = None,
    recent_observations: DataFrame | None = None,
    recent_link_stats: DataFrame | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """``batch_id, as_of, period, question, subject, value`` after every batch with an event time.

    Without ``prior`` the inputs are whole tables.  With ``prior`` they hold
    the batches from ``prior.first_batch`` on, and only those batches get
    history rows; ``recent_observations`` and ``recent_link_stats`` then
    must hold every row whose time may fall in a recent period (any batch).
    ``max_batches``, an upper bound on the number of distinct batches in the
    inputs, lets the interval step use only as many block levels as needed.
    """
    lookback_us = int(lookback.total_seconds() * MICROS_PER_SECOND)
    level_count = _LEVELS if max_batches is None else min(_LEVELS, (max_batches + 1).bit_length() + 1)
    open_end = 1 << (level_count - 1)  # end of the interval of a vehicle's last update
    recent_observations = observations if recent_observations is None else recent_observations
    recent_link_stats = link_stats if recent_link_stats is None else recent_link_stats
    batches = _batches(observations, prior)
    reports = batches.filter("is_report")

    # Link questions.
    per_batch = link_partials(link_stats)
    if prior is not None:
        per_batch = per_batch.unionByName(
            prior.link_bests.select(F.lit(prior.virtual_batch).cast("long").alias("batch_id"), *LINK_QUESTIONS)
        )
    link_overall = _running_best(per_batch, batches, LINK_QUESTIONS)
    recent_keys = _link_keys(recent_link_stats.filter(F.col("time") >= timestamp_lit(DEFAULT_START)))
    link_recent = (
        _recent_pairs(recent_keys, reports, lookback_us)
        .groupBy(F.col("_report_batch").alias("batch_id"))
        .agg(*[F.min(q).alias(q) for q in LINK_QUESTIONS])
    )

    # Route questions, overall: cumulative spans per vehicle and batch.
    position = F.col("position")
    per_vehicle = vehicle_partials(observations)
    if prior is not None:
        per_vehicle = per_vehicle.unionByName(
            prior.vehicles.select(
                "name",
                F.lit(prior.virtual_batch).cast("long").alias("batch_id"),
                F.col("max_position").alias("_mx"),
                F.col("min_floored").alias("_fl"),
            )
        )
    by_vehicle = Window.partitionBy("name").orderBy("batch_id")
    cumulative = per_vehicle.select(
        "name",
        "batch_id",
        (
            F.max("_mx").over(by_vehicle.rowsBetween(Window.unboundedPreceding, 0))
            - F.min("_fl").over(by_vehicle.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("_dist"),
        F.lead("batch_id").over(by_vehicle).alias("_next_batch"),
    )
    longest_per_batch = cumulative.groupBy("batch_id").agg(
        F.min(_longest_key(F.col("_dist"), F.col("name"))).alias("longest_route")
    )
    route_overall_long = _running_best(longest_per_batch, batches, ["longest_route"])

    seqs = batches.select("batch_id", "seq")
    events = (
        cumulative.join(seqs, "batch_id")
        .join(
            seqs.select(F.col("batch_id").alias("_next_batch"), F.col("seq").alias("_next_seq")),
            "_next_batch",
            "left",
        )
        .select(
            F.col("seq").cast("long").alias("lo"),
            F.coalesce(F.col("_next_seq"), F.lit(open_end)).cast("long").alias("hi"),
            _shortest_key(F.col("_dist"), F.col("name")).alias("key"),
        )
    )
    route_overall_short = _interval_min(events, reports, level_count)

    # Route questions, recent: spans over the rows paired with each report batch.
    recent_obs = recent_observations.filter(F.col("time") >= timestamp_lit(DEFAULT_START))
    pairs = _recent_pairs(recent_obs.select("batch_id", "time", "name", "position"), reports, lookback_us)
    recent_spans = pairs.groupBy("_report_batch", "name").agg(
        (F.max(F.when(~F.isnan(position), position)) - F.min(_floored(position))).alias("_dist")
    )
    route_recent = recent_spans.groupBy(F.col("_report_batch").alias("batch_id")).agg(
        F.min(_longest_key(F.col("_dist"), F.col("name"))).alias("longest_route"),
        F.min(_shortest_key(F.col("_dist"), F.col("name"))).alias("shortest_route"),
    )

    overall = (
        reports.select("batch_id", "as_of")
        .join(link_overall, "batch_id", "left")
        .join(route_overall_long, "batch_id", "left")
        .join(route_overall_short, "batch_id", "left")
        .withColumn("period", F.lit("overall"))
    )
    recent = (
        reports.select("batch_id", "as_of")
        .join(link_recent, "batch_id", "left")
        .join(route_recent, "batch_id", "left")
        .withColumn("period", F.lit("recent"))
    )
    both = overall.unionByName(recent)
    return _answers(both, ["batch_id", "as_of", "period"], [*LINK_QUESTIONS, "longest_route", "shortest_route"])


def _answers(rows: DataFrame, keep: list[str], questions: Sequence[str]) -> DataFrame:
    """One row for each question that has a winner: the ``keep`` columns, ``question``, ``subject`` and ``value``."""
    items = F.array(
        *[
            F.struct(
                F.lit(q).alias("question"),
                F.col(q).isNotNull().alias("answered"),
                F.col(q).getField("subject").cast("string").alias("subject"),
                F.col(q).getField("value").cast("double").alias("value"),
            )
            for q in questions
        ]
    )
    answers = rows.select(*keep, F.explode(items).alias("a")).where("a.answered")
    return answers.select(*keep, "a.question", "a.subject", "a.value")


def overall_answers(past: HistoryPrior) -> DataFrame:
    """The six questions over all summarized batches: ``question, subject, value``."""
    name, distance = F.col("name"), F.col("max_position") - F.col("min_floored")
    routes = past.vehicles.agg(
        F.min(_longest_key(distance, name)).alias("longest_route"),
        F.min(_shortest_key(distance, name)).alias("shortest_route"),
    )
    return _answers(past.link_bests, [], LINK_QUESTIONS).unionByName(
        _answers(routes, [], ["longest_route", "shortest_route"])
    )


def summarize_prior(
    observations: DataFrame,
    link_stats: DataFrame,
    first_batch: int,
    base: HistoryPrior | None = None,
) -> HistoryPrior:
    """The summary of all batches before ``first_batch``.

    ``observations`` and ``link_stats`` hold the batches not yet summarized
    (from ``base.first_batch`` on, or all batches without ``base``); rows of
    ``first_batch`` and later are ignored.  The result's tables are lazy;
    ``as_of`` is computed now (one small aggregate).
    """
    obs = observations.filter(F.col("batch_id") < F.lit(first_batch))
    stats = link_stats.filter(F.col("batch_id") < F.lit(first_batch))
    vehicles = vehicle_partials(obs).select(
        "name", F.col("_mx").alias("max_position"), F.col("_fl").alias("min_floored")
    )
    bests = link_partials(stats).select(*LINK_QUESTIONS)
    as_of = latest_instant(obs)
    if base is not None:
        vehicles = vehicles.unionByName(base.vehicles.select("name", "max_position", "min_floored"))
        bests = bests.unionByName(base.link_bests.select(*LINK_QUESTIONS))
        if base.as_of is not None and (as_of is None or as_utc(base.as_of) > as_of):
            as_of = as_utc(base.as_of)
    vehicles = vehicles.groupBy("name").agg(
        F.max("max_position").alias("max_position"), F.min("min_floored").alias("min_floored")
    )
    bests = bests.agg(*[F.min(q).alias(q) for q in LINK_QUESTIONS])
    return HistoryPrior(first_batch=first_batch, as_of=as_of, vehicles=vehicles, link_bests=bests)
