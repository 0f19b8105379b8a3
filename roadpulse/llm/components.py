"""Connected components of a table of links, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, of each node in ``links`` (a, b).

    Every round takes the smallest label among the neighbours and then the
    label of that label, so the number of rounds grows with the logarithm of a
    component's width.  Rounds are tables in the shared folder.
    """
    both = staged(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    labels = staged(labels, "labels")
    while True:
        seen = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = staged(
            labels.join(seen, "node").select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        if lower.where("component <> before").isEmpty():
            return labels
        roots = lower.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = staged(lower.join(roots, "component").select("node", F.col("root").alias("component")), "labels")
