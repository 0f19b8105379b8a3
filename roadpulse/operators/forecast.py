"""Expected speeds on road links by hour of the day, learned from stored samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import tick_of

# Samples that the general expectation counts for, beside a link's own and those of one of its hours.
LINK_WEIGHT = 10
HOUR_WEIGHT = 50


def expected_speeds(observations: DataFrame, links: DataFrame) -> DataFrame:
    """``link``, ``hour`` (0 to 23) and ``speed`` for each of ``links``, sampled or not.

    A link's level starts from its free-flow speed times the ratio of observed
    to free-flow speed on the whole network.  Each hour has a factor of its own
    for the whole network.  The more samples a link has, in all and in an hour,
    the more they count.  Negative speeds are 0; samples without a time or a
    finite speed do not count.  Without any samples, the free-flow speed is expected.
    """
    hour = F.pmod(tick_of(F.col("time"), 3600), F.lit(24)).cast("int")
    speed = F.when(~F.isnan("speed") & (F.abs("speed") < float("inf")), F.greatest("speed", F.lit(0.0)))
    seen = (
        observations.select("link", hour.alias("hour"), speed.alias("speed"))
        .where("hour is not null and speed is not null")
        .groupBy("link", "hour")
        .agg(F.count("*").alias("n"), F.sum("speed").alias("total"))
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    known = links.select("link", "free_flow_speed", hours).join(seen, ["link", "hour"], "left").fillna(0, ["n", "total"])

    network = known.agg((F.sum("total") / F.nullif(F.sum(F.col("n") * F.col("free_flow_speed")), F.lit(0.0))).alias("ratio"))
    of_link = Window.partitionBy("link")
    usual = F.coalesce("ratio", F.lit(1.0)) * F.col("free_flow_speed")
    level = (F.sum("total").over(of_link) + LINK_WEIGHT * usual) / (F.sum("n").over(of_link) + LINK_WEIGHT)
    # One row holds the ratio, and 24 rows the factors.
    levels = known.join(F.broadcast(network)).withColumn("level", level)
    factors = levels.groupBy("hour").agg(
        (F.sum("total") / F.nullif(F.sum(F.col("n") * F.col("level")), F.lit(0.0))).alias("factor")
    )
    expected = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return levels.join(F.broadcast(factors), "hour").select(
        "link", "hour", ((F.col("total") + HOUR_WEIGHT * expected) / (F.col("n") + HOUR_WEIGHT)).alias("speed")
    )
