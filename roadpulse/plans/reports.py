"""Traffic reports: six questions for one or more periods, in one pass per table.

Instead of twelve ranked queries (six questions, two periods), each table is
scanned once.  Every winner is the minimum of a struct whose leading fields
are the ranking keys, taken only over the rows of its period; the minimum of
a struct is an ordinary partial aggregate, so it needs no sort and no
single-task step.  Vehicle spans are one grouped aggregate by name with one
set of conditional columns per period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DEFAULT_END, DEFAULT_START, as_utc, in_period, utc_date
from roadpulse.operators.filters import is_positive

DEFAULT_LOOKBACK = dt.timedelta(minutes=2)

Period = tuple[str, object, object]


def _best(cond: Column, keys: Sequence[Column], subject: Column, value: Column) -> Column:
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    return F.min(F.when(cond, F.struct(*fields, subject.alias("subject"), value.alias("value"))))


def _unsigned_zero(x: Column) -> Column:
    """``x`` with -0.0 turned into 0.0, so that negated keys still tie at zero."""
    return x + F.lit(0.0)


def _cover(periods: Sequence[Period]) -> tuple:
    starts = [as_utc(p[1]) for p in periods]
    ends = [as_utc(p[2]) for p in periods]
    return min(starts), max(ends)


def _unpivot(row: DataFrame, labels: list[tuple[str, str, str]], keep: Sequence[str] = ()) -> DataFrame:
    items = F.array(
        *[
            F.struct(F.lit(period).alias("period"), F.lit(question).alias("question"), F.col(col).alias("w"))
            for period, question, col in labels
        ]
    )
    return (
        row.select(*keep, F.explode(items).alias("a"))
        .filter(F.col("a.w").isNotNull())
        .select(
            *keep,
            F.col("a.period").alias("period"),
            F.col("a.question").alias("question"),
            F.col("a.w.subject").cast("string").alias("subject"),
            F.col("a.w.value").cast("double").alias("value"),
        )
    )


def _link_winners(inside: Column) -> dict[str, Column]:
    """The best (batch, link) row of each link question among the rows inside a period."""
    link, time, vspeed = F.col("link"), F.col("time"), F.col("vspeed")
    vcount = F.col("vcount").cast("long")
    moving = inside & is_positive(vspeed)
    tail = [link.isNull(), link, time]
    return {
        "emptiest_link": _best(inside, [vcount, *tail], link, vcount),
        "busiest_link": _best(inside, [-vcount, *tail], link, vcount),
        "fastest_link": _best(moving, [_unsigned_zero(-vspeed), *tail], link, vspeed),
        "slowest_link": _best(moving, [vspeed, *tail], link, vspeed),
    }


def _route_winners(seen: Column, distance: Column) -> dict[str, Column]:
    """The vehicles with the longest and shortest spread of positions among those seen in a period."""
    name = F.col("name")
    tail = [name.isNull(), name]
    return {
        "longest_route": _best(seen, [distance.isNull(), _unsigned_zero(-distance), *tail], name, distance),
        "shortest_route": _best(seen, [distance.isNull(), distance, *tail], name, distance),
    }


def link_answers(link_stats: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Winners of the four link questions per period, ranking single (batch, link) rows."""
    lo, hi = _cover(periods)
    rows = link_stats.filter(in_period(F.col("time"), lo, hi))
    aggs, labels = [], []
    for i, (label, start, end) in enumerate(periods):
        for question, winner in _link_winners(in_period(F.col("time"), start, end)).items():
            aggs.append(winner.alias(f"p{i}_{question}"))
            labels.append((label, question, f"p{i}_{question}"))
    return _unpivot(rows.agg(*aggs), labels)


def route_answers(observations: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Winners of the two route questions per period, by vehicle position spread."""
    lo, hi = _cover(periods)
    rows = observations.filter(in_period(F.col("time"), lo, hi))
    position = F.col("position")
    usable = ~F.isnan(position)
    floored = F.when(is_positive(position), position).otherwise(F.lit(0.0))
    per_vehicle = []
    for i, (_, start, end) in enumerate(periods):
        inside = in_period(F.col("time"), start, end)
        per_vehicle += [
            F.max(F.when(inside, F.lit(1))).alias(f"p{i}_seen"),
            (F.max(F.when(inside & usable, position)) - F.min(F.when(inside, floored))).alias(f"p{i}_dist"),
        ]
    spans = rows.groupBy("name").agg(*per_vehicle)
    aggs, labels = [], []
    for i, (label, _, _) in enumerate(periods):
        for question, winner in _route_winners(F.col(f"p{i}_seen").isNotNull(), F.col(f"p{i}_dist")).items():
            aggs.append(winner.alias(f"p{i}_{question}"))
            labels.append((label, question, f"p{i}_{question}"))
    return _unpivot(spans.agg(*aggs), labels)


def multi_period_report(observations: DataFrame, link_stats: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """``period, question, subject, value`` for every question with an answer in each period."""
    return link_answers(link_stats, periods).unionByName(route_answers(observations, periods))


def period_report(observations: DataFrame, link_stats: DataFrame, start, end) -> DataFrame:
    """The six questions for one period: zero to six rows of ``question, subject, value``."""
    report = multi_period_report(observations, link_stats, [("period", start, end)])
    return report.select("question", "subject", "value")


def daily_report(observations: DataFrame, link_stats: DataFrame) -> DataFrame:
    """The six questions for every UTC date: ``date, question, subject, value``, in one pass over each table.

    Each date has the rows of :func:`period_report` for that day; rows without
    a time belong to none.
    """
    date, every = utc_date(F.col("time")).alias("date"), F.lit(True)
    labels = [("day", question, question) for question in _link_winners(every)]
    winners = [winner.alias(question) for question, winner in _link_winners(every).items()]
    links = _unpivot(link_stats.where("time is not null").groupBy(date).agg(*winners), labels, keep=["date"])

    position = F.col("position")
    floored = F.when(is_positive(position), position).otherwise(F.lit(0.0))
    distance = F.max(F.when(~F.isnan(position), position)) - F.min(floored)
    spans = observations.where("time is not null").groupBy(date, "name").agg(distance.alias("distance"))
    found = _route_winners(every, F.col("distance"))
    labels = [("day", question, question) for question in found]
    routes = spans.groupBy("date").agg(*[winner.alias(question) for question, winner in found.items()])
    return links.unionByName(_unpivot(routes, labels, keep=["date"])).drop("period")


def report_periods(as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> list[Period]:
    """The recent period ``[as_of - lookback, as_of]`` and the overall one up to ``as_of``."""
    end = as_utc(as_of)
    return [("recent", end - lookback, end), ("overall", DEFAULT_START, end)]


def traffic_report(
    observations: DataFrame,
    link_stats: DataFrame,
    as_of=DEFAULT_END,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """The recent and overall report: up to twelve rows of ``period, question, subject, value``."""
    return multi_period_report(observations, link_stats, report_periods(as_of, lookback))


_PERIOD_WORDS = {"recent": "In the last two minutes", "overall": "Overall"}
_QUESTION_WORDS = {
    "emptiest_link": ("the link with the fewest samples was", "with", "samples", True),
    "busiest_link": ("the link with the most samples was", "with", "samples", True),
    "fastest_link": ("the link with the highest mean speed was", "at a mean speed of", "", False),
    "slowest_link": ("the moving link with the lowest mean speed was", "at a mean speed of", "", False),
    "longest_route": ("the vehicle with the longest route was", "covering a distance of", "", False),
    "shortest_route": ("the vehicle with the shortest route was", "covering a distance of", "", False),
}


def report_lines(report: DataFrame) -> DataFrame:
    """One sentence per report row: ``period, question, line``.

    A vehicle is called a vehicle, distances carry no unit, and the recent
    period is called the last two minutes.
    """
    period_text = F.coalesce(
        *[F.when(F.col("period") == k, F.lit(v)) for k, v in _PERIOD_WORDS.items()],
        F.concat(F.lit("In period "), F.col("period")),
    )
    pieces = []
    for question, (lead, joiner, unit, whole) in _QUESTION_WORDS.items():
        shown = F.col("value").cast("long") if whole else F.col("value")
        value = F.coalesce(shown.cast("string"), F.lit("unknown"))
        sentence = F.concat_ws(
            " ",
            F.concat(period_text, F.lit(",")),
            F.lit(lead),
            F.coalesce(F.col("subject"), F.lit("(unnamed)")),
            F.lit(joiner),
            F.concat(value, F.lit(f" {unit}" if unit else ""), F.lit(".")),
        )
        pieces.append(F.when(F.col("question") == question, sentence))
    return report.select("period", "question", F.coalesce(*pieces).alias("line"))
