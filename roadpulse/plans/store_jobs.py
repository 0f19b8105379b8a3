"""Questions over the stored tables: ``observations`` and ``link_stats``.

Periods are ``[start, end]`` with both ends inclusive; a row without a time
is in no period.  The defaults cover everything stored up to midnight of
2024-03-04 UTC.  Every ranking returns ``rank`` 1..k and has a total order,
so its answer never depends on how the data happens to be partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DEFAULT_END, DEFAULT_START, seconds_after, tick_of, timestamp_lit, utc_date
from roadpulse.operators import forecast, paths, rankings
from roadpulse.operators.filters import is_positive, rows_in_period
from roadpulse.operators.link_stats import link_vehicle_counts, period_link_stats, windowed_link_stats
from roadpulse.operators.movements import median_durations, turn_counts, visit_durations
from roadpulse.operators.spans import link_travel_times, route_lengths, vehicle_spans
from roadpulse.plans import reports
from roadpulse.schemas import LINK_STATS_COLUMNS, STORED_OBSERVATION_COLUMNS
from roadpulse.sources.tables import read_table

# Two greens of 20 seconds.
DEFAULT_CYCLE_SECONDS = 40
# The last moment of the day before the default period ends.
LAST_WHOLE_DAY_END = DEFAULT_END - dt.timedelta(microseconds=1)


def _observations(spark, tables_dir, start, end) -> DataFrame:
    return rows_in_period(read_table(spark, tables_dir, "observations"), start, end)


def _link_stats(spark, tables_dir, start, end) -> DataFrame:
    return rows_in_period(read_table(spark, tables_dir, "link_stats"), start, end)


# -- period filters ----------------------------------------------------------


def observations_in_period(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored observations with ``start <= time <= end``, all nine columns, repeats kept."""
    return _observations(spark, tables_dir, start, end).select(*STORED_OBSERVATION_COLUMNS)


def link_stats_in_period(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored link statistics with ``start <= time <= end``, all five columns, repeats kept."""
    return _link_stats(spark, tables_dir, start, end).select(*LINK_STATS_COLUMNS)


# -- rankings of single (batch, link) rows -----------------------------------

def _by_time() -> list:
    return [F.col("time").asc()]


def emptiest_link(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The (batch, link) rows with the fewest named samples in the period."""
    rows = _link_stats(spark, tables_dir, start, end)
    return rankings.fewest(rows, "vcount", k, ["link", "vcount", "time"], then=_by_time())


def busiest_link(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The (batch, link) rows with the most named samples in the period."""
    rows = _link_stats(spark, tables_dir, start, end)
    return rankings.most(rows, "vcount", k, ["link", "vcount", "time"], then=_by_time())


def fastest_link(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The moving (batch, link) rows with the highest mean speed in the period."""
    rows = rankings.moving(_link_stats(spark, tables_dir, start, end))
    return rankings.most(rows, "vspeed", k, ["link", "vspeed", "time"], then=_by_time())


def slowest_link(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The moving (batch, link) rows with the lowest positive mean speed in the period."""
    rows = rankings.moving(_link_stats(spark, tables_dir, start, end))
    return rankings.fewest(rows, "vspeed", k, ["link", "vspeed", "time"], then=_by_time())


# -- vehicle distances -------------------------------------------------------


def vehicle_span(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per vehicle: largest position minus the floored smallest one, over the period."""
    return vehicle_spans(_observations(spark, tables_dir, start, end))


def vehicle_span_positive(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per vehicle: largest position minus the smallest positive one, over the period."""
    return vehicle_spans(_observations(spark, tables_dir, start, end), positive_only=True)


def route_length(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per vehicle: distance driven along and across links, over the period."""
    links = read_table(spark, tables_dir, "links")
    return route_lengths(_observations(spark, tables_dir, start, end), links)


def longest_route(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The vehicles with the largest position spread in the period."""
    return rankings.vehicles_ranked(vehicle_span(spark, tables_dir, start, end), k, longest=True)


def shortest_route(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The vehicles with the smallest position spread in the period."""
    return rankings.vehicles_ranked(vehicle_span(spark, tables_dir, start, end), k, longest=False)


def longest_route_length(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The vehicles that drove the farthest in the period."""
    return rankings.vehicles_ranked(route_length(spark, tables_dir, start, end), k, longest=True)


def shortest_route_length(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The vehicles that drove the least in the period."""
    return rankings.vehicles_ranked(route_length(spark, tables_dir, start, end), k, longest=False)


# -- statistics over a whole period ------------------------------------------


def link_stats_period(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per link over the whole period: named samples and mean speed, batch boundaries ignored."""
    return period_link_stats(_observations(spark, tables_dir, start, end)).select("link", "vcount", "vspeed")


def emptiest_link_total(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links with the fewest samples summed over the period."""
    return rankings.fewest(link_stats_period(spark, tables_dir, start, end), "vcount", k, ["link", "vcount"])


def busiest_link_total(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links with the most samples summed over the period."""
    return rankings.most(link_stats_period(spark, tables_dir, start, end), "vcount", k, ["link", "vcount"])


def fastest_link_total(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links with the highest positive mean speed over the period."""
    rows = rankings.moving(link_stats_period(spark, tables_dir, start, end))
    return rankings.most(rows, "vspeed", k, ["link", "vspeed"])


def slowest_link_total(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links with the lowest positive mean speed over the period."""
    rows = rankings.moving(link_stats_period(spark, tables_dir, start, end))
    return rankings.fewest(rows, "vspeed", k, ["link", "vspeed"])


def link_stats_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of event time and link: named samples and mean speed."""
    obs = read_table(spark, tables_dir, "observations")
    return windowed_link_stats(obs, 3600).select("window_start", "link", "vcount", "vspeed")


def link_vehicles_period(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per link over the period: exact distinct vehicles and samples."""
    return link_vehicle_counts(_observations(spark, tables_dir, start, end)).select("link", "vehicles", "samples")


def link_vehicles_approx(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per link over the period: approximate distinct vehicles (HyperLogLog++) and exact samples."""
    obs = _observations(spark, tables_dir, start, end)
    return link_vehicle_counts(obs, approximate=True).select("link", "vehicles", "samples")


def emptiest_link_vehicles(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links used by the fewest distinct vehicles over the period."""
    return rankings.fewest(link_vehicles_period(spark, tables_dir, start, end), "vehicles", k, ["link", "vehicles"])


def busiest_link_vehicles(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 1) -> DataFrame:
    """The links used by the most distinct vehicles over the period."""
    return rankings.most(link_vehicles_period(spark, tables_dir, start, end), "vehicles", k, ["link", "vehicles"])


# -- reports -----------------------------------------------------------------


def period_report(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The six traffic questions for one period, one row per answered question."""
    obs = read_table(spark, tables_dir, "observations")
    stats = read_table(spark, tables_dir, "link_stats")
    return reports.period_report(obs, stats, start, end)


def traffic_report(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_END,
    lookback: dt.timedelta = reports.DEFAULT_LOOKBACK,
) -> DataFrame:
    """The recent (last two minutes) and overall report, up to twelve rows."""
    obs = read_table(spark, tables_dir, "observations")
    stats = read_table(spark, tables_dir, "link_stats")
    return reports.traffic_report(obs, stats, as_of, lookback)


def report_lines(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_END,
    lookback: dt.timedelta = reports.DEFAULT_LOOKBACK,
) -> DataFrame:
    """The traffic report as one readable sentence per answer."""
    return reports.report_lines(traffic_report(spark, tables_dir, as_of, lookback))


# -- further questions over the store ------------------------------------------


def link_congestion(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per road link over the period: how far traffic runs below free flow.

    ``mean_speed`` is the mean of the non-null, non-NaN speeds with
    negatives counted as 0; ``speed_ratio`` divides it by the link's
    free-flow speed (1 means free flow, near 0 a standstill); ``stopped_share``
    is the share of speed samples at or below 0.  Only links of the road
    network are reported, and only those with at least one speed sample.
    """
    from roadpulse.functions.payload import nan_to_null

    obs = _observations(spark, tables_dir, start, end)
    speed = nan_to_null(F.col("speed"))
    clamped = F.when(speed < 0, F.lit(0.0)).otherwise(speed)
    per_link = obs.filter(speed.isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(clamped).alias("mean_speed"),
        F.avg(F.when(speed <= 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("stopped_share"),
    )
    links = read_table(spark, tables_dir, "links").select("link", "free_flow_speed")
    joined = per_link.join(links, "link")
    return joined.select(
        "link",
        "samples",
        "mean_speed",
        "free_flow_speed",
        (F.col("mean_speed") / F.col("free_flow_speed")).alias("speed_ratio"),
        "stopped_share",
    )


def vehicle_trips(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per vehicle over the period: when it was first and last seen, where from and to,
    how many samples and distinct links, and its mean speed (negatives as 0).

    Of several first samples at one time the smallest origin counts, of several
    last ones the largest destination.  Samples are summed per vehicle and link
    before any texts are compared, so raw rows are never sorted.
    """
    from roadpulse.functions.payload import nan_to_null

    obs = _observations(spark, tables_dir, start, end)
    speed = nan_to_null(F.col("speed"))
    clamped = F.when(speed < 0, F.lit(0.0)).otherwise(speed)
    parts = obs.groupBy("name", "origin", "destination", "link").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum(clamped).alias("speed_sum"),
        F.count(clamped).alias("speed_n"),
    )
    start = F.min(F.struct("first", F.col("origin").isNull(), "origin"))
    stop = F.max(F.struct("last", F.col("destination").isNotNull(), "destination"))
    return parts.groupBy("name").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        start.getField("origin").alias("origin"),
        stop.getField("destination").alias("destination"),
        F.sum("n").alias("samples"),
        F.count_distinct("link").alias("links"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("mean_speed"),
    )


def link_travel_time(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per link over the period: how long vehicles stay on it.

    A visit is a run of one vehicle's consecutive samples on the link; its
    duration is the time from its first to its last sample.  Returns the
    number of visits and the mean, approximate median and longest duration
    in seconds — a delay ranking that does not depend on how speeds are
    averaged.
    """
    return link_travel_times(_observations(spark, tables_dir, start, end)).select(
        "link", "visits", "mean_seconds", "median_seconds", "max_seconds"
    )


def turning_movements(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Turning counts for signal timing: per hour and intersection, how many vehicles
    went from each incoming link to each outgoing one, and that turn's share."""
    return turn_counts(_observations(spark, tables_dir, start, end), read_table(spark, tables_dir, "links"))


def link_delay_ranking(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Links by delay: the median time vehicles spend on a link against the time at free-flow speed.

    Unlike a ranking by mean speed it accounts for the links' lengths.  Only
    links of the road network with a length and a speed take part.
    """
    network = read_table(spark, tables_dir, "links").where("length > 0 and free_flow_speed > 0")
    free_flow = network.select("link", (F.col("length") / F.col("free_flow_speed")).alias("free_flow_seconds"))
    medians = median_durations(visit_durations(_observations(spark, tables_dir, start, end)))
    ratio = F.round(F.col("median_seconds") / F.col("free_flow_seconds"), 6)
    # One row per link of the network, so a single window over all of them is small.
    order = Window.orderBy(F.desc("delay_ratio"), "link")
    ranked = medians.join(free_flow.distinct(), "link").withColumn("delay_ratio", ratio)
    return ranked.select(
        F.row_number().over(order).alias("rank"),
        "link",
        "visits",
        "median_seconds",
        "free_flow_seconds",
        "delay_ratio",
    )


def fastest_paths(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The fastest way between every two nodes at the speeds of a period, beside the time at free flow.

    A link takes its length over its mean speed, or over its free-flow speed
    where it has no speed above 0.  Links without length or free-flow speed are closed.
    """
    times = paths.fastest_paths(driving_times(spark, tables_dir, start, end))
    ends = ["origin", "destination"]
    observed = times.where("measure = 'observed'").select(*ends, "seconds", "path")
    free = times.where("measure = 'free flow'").select(*ends, F.col("seconds").alias("free_flow_seconds"))
    return observed.join(free, ends).select(*ends, "seconds", "free_flow_seconds", "path")


def driving_times(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Each open link twice, with its seconds at observed speed and at free flow (``measure``)."""
    speeds = link_stats_period(spark, tables_dir, start, end).select("link", "vspeed")
    links = read_table(spark, tables_dir, "links").where(is_positive(F.col("length")) & is_positive(F.col("free_flow_speed")))
    speed = F.when(is_positive(F.col("vspeed")), F.col("vspeed")).otherwise(F.col("free_flow_speed"))
    measures = F.array(
        F.struct(F.lit("observed").alias("measure"), (F.col("length") / speed).alias("seconds")),
        F.struct(F.lit("free flow").alias("measure"), (F.col("length") / F.col("free_flow_speed")).alias("seconds")),
    )
    return links.join(speeds, "link", "left").select(
        F.col("from_node").alias("origin"), F.col("to_node").alias("destination"), "link", F.inline(measures)
    )


def signal_plan(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, cycle: float = DEFAULT_CYCLE_SECONDS
) -> DataFrame:
    """How to share each signal cycle: per hour of the day and intersection, the green seconds of every signal group.

    A group's need is the most turns per lane of any link it lets in.
    Intersections count as signalised if links of several groups lead to them.
    """
    links = read_table(spark, tables_dir, "links").where("lanes > 0")
    turns = turn_counts(_observations(spark, tables_dir, start, end), links)
    hour = F.pmod(tick_of(F.col("window_start"), 3600), F.lit(24)).cast("int").alias("hour")
    per_link = turns.groupBy(hour, F.col("from_link").alias("link")).agg(F.sum("turns").alias("turns"))

    incoming = links.select(F.col("to_node").alias("node"), "signal_group", "link", "lanes")
    signalised = incoming.groupBy("node").agg(F.count_distinct("signal_group").alias("groups")).where("groups > 1")
    incoming = incoming.join(signalised.select("node"), "node")
    hours = per_link.join(incoming, "link").select("hour", "node").distinct()
    groups = (
        hours.join(incoming, "node")
        .join(per_link, ["hour", "link"], "left")
        .groupBy("hour", "node", "signal_group")
        .agg(
            F.coalesce(F.sum("turns"), F.lit(0)).alias("turns"),
            F.coalesce(F.max(F.col("turns") / F.col("lanes")), F.lit(0.0)).alias("lane_turns"),
        )
    )
    node = Window.partitionBy("hour", "node")  # a row per signal group
    green = F.lit(float(cycle)) * F.col("lane_turns") / F.sum("lane_turns").over(node)
    return groups.withColumn("green_seconds", green)


def simulation_validation(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=LAST_WHOLE_DAY_END
) -> DataFrame:
    """Simulated against observed traffic per road link and hour of the day, in vehicles and mean speed.

    Observed vehicles are those of an average day.  ``geh`` is the usual
    measure of how far two hourly volumes are apart.
    """

    def per_hour(rows: DataFrame, speed: str, side: str) -> DataFrame:
        value = F.when(F.col(speed).isNotNull() & ~F.isnan(speed), F.greatest(F.col(speed), F.lit(0.0)))
        # Vehicles are counted in two steps, so that a busy link is spread over them.
        vehicles = rows.groupBy("link", "hour", "day", "name").agg(F.sum(value).alias("total"), F.count(value).alias("n"))
        return vehicles.groupBy("link", "hour").agg(
            F.count("*").alias(side), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias(f"{side}_speed")
        )

    simulated = read_table(spark, tables_dir, "trajectories").where("name is not null and t >= 0 and t < 86400").distinct()
    simulated = simulated.withColumns({"hour": F.floor(F.col("t") / 3600).cast("int"), "day": F.lit(0)})
    observed = _observations(spark, tables_dir, start, end).where("name is not null").distinct()
    hour = F.pmod(tick_of(F.col("time"), 3600), F.lit(24)).cast("int")
    observed = observed.withColumns({"hour": hour, "day": utc_date(F.col("time"))})
    days = observed.agg(F.count_distinct("day").alias("days"))

    both = per_hour(simulated, "v", "simulated").join(per_hour(observed, "speed", "observed"), ["link", "hour"], "full")
    a = F.coalesce("simulated", F.lit(0))
    b = F.coalesce(F.col("observed") / F.col("days"), F.lit(0.0))
    # One row holds the number of days.
    return both.join(read_table(spark, tables_dir, "links").select("link"), "link").join(days).select(
        "link",
        "hour",
        a.alias("simulated"),
        b.alias("observed"),
        "simulated_speed",
        "observed_speed",
        F.sqrt(2 * (a - b) * (a - b) / (a + b)).alias("geh"),
    )


def link_speed_forecast(spark: SparkSession, tables_dir: str, day=LAST_WHOLE_DAY_END.date()) -> DataFrame:
    """The mean speed to expect on every road link in each hour of ``day`` (UTC), from earlier observations alone."""
    midnight = dt.datetime.combine(day, dt.time(), dt.UTC)
    earlier = read_table(spark, tables_dir, "observations").where(F.col("time") < timestamp_lit(midnight))
    speeds = forecast.expected_speeds(earlier, read_table(spark, tables_dir, "links"))
    return speeds.select("link", seconds_after(midnight, F.col("hour") * 3600).alias("window_start"), "speed")
