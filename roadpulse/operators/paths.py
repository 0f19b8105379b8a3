"""Fastest paths between all nodes of a road network.

Known paths are joined end to end, so their length in links doubles each round
and a path over ``n`` links is found after about ``log2(n)`` rounds.  A round
only joins where one of the two parts is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.tables import shared_dir

# A path must be faster by this share to replace another: sums differ in their last digits with their order.
_CLEARLY = 1 - 1e-12


def fastest_paths(roads: DataFrame) -> DataFrame:
    """The fastest way between every two different nodes that are connected.

    ``roads`` has ``measure`` (times of different measures are not mixed),
    ``origin``, ``destination``, ``link`` and ``seconds``, above 0.  Returns
    ``measure, origin, destination, seconds`` and ``path``, the links in
    driving order.  Every round's table is a checkpoint in the shared folder.
    """
    shared_dir(roads.sparkSession)
    ends = ["measure", "origin", "destination"]
    best = (
        roads.where("origin <> destination")
        .groupBy(*ends)
        .agg(F.min(F.struct("seconds", "link")).alias("road"))
        .select(*ends, "road.seconds", F.array("road.link").alias("path"), F.lit(True).alias("new"))
        .checkpoint()
    )
    while not best.where("new").isEmpty():
        first = best.select("measure", "origin", F.col("destination").alias("via"), F.col("seconds").alias("s1"), F.col("new").alias("n1"))
        second = best.select("measure", F.col("origin").alias("via"), "destination", F.col("seconds").alias("s2"), F.col("new").alias("n2"))
        joined = (
            first.join(second, ["measure", "via"])
            .where("origin <> destination and (n1 or n2)")
            .groupBy(*ends)
            .agg(F.min(F.struct((F.col("s1") + F.col("s2")).alias("seconds"), "via")).alias("found"))
        )
        faster = (
            joined.join(best.select(*ends, F.col("seconds").alias("known")), ends, "left")
            .where(F.col("known").isNull() | (F.col("found.seconds") < F.col("known") * _CLEARLY))
            .select(*ends, "found.seconds", "found.via")
        )
        start = best.select("measure", "origin", F.col("destination").alias("via"), F.col("path").alias("start"))
        end = best.select("measure", F.col("origin").alias("via"), "destination", F.col("path").alias("end"))
        found = (
            faster.join(start, ["measure", "origin", "via"])
            .join(end, ["measure", "via", "destination"])
            .select(*ends, "seconds", F.concat("start", "end").alias("path"), F.lit(True).alias("new"))
        )
        kept = best.join(found.select(*ends), ends, "left_anti").withColumn("new", F.lit(False))
        best = kept.unionByName(found).checkpoint()
    return best.drop("new")
