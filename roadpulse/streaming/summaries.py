"""What reports need of past batches, kept per slice of a few hours of batches.

Each micro-batch adds its vehicles' extremes in a folder of its own, which a
retry replaces; the summaries of the slices it touched are then computed anew
from all such parts.  Nothing depends on an earlier version of a summary, so
late, repeated and restarted micro-batches end in the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DEFAULT_START, floor_div, latest_instant, timestamp_lit
from roadpulse.operators.filters import is_positive
from roadpulse.plans.history import LINK_QUESTIONS, HistoryPrior, link_partials
from roadpulse.sources import files
from roadpulse.sources.store import Store

# Four hours of 120-second batches.
BATCHES_PER_SUMMARY = 120

_VEHICLES = "name string, counts boolean, max_position double, min_floored double, latest timestamp, slice long"


def slice_of(batch: Column) -> Column:
    return floor_div(batch, BATCHES_PER_SUMMARY)


class Summaries:
    """The summaries under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _replace(self, name: str, rows: DataFrame, *partitions: str) -> None:
        rows = rows.hint("rebalance", partitions[0])
        writer = rows.write.partitionBy(*partitions).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.root}/{name}")

    def _table(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def update(self, store: Store, decoded: DataFrame, epoch_id: int) -> list[int]:
        """Take in a stored micro-batch; return the slices of batches that it touched."""
        touched = sorted(row[0] for row in decoded.select(slice_of(F.col("batch_id"))).distinct().collect())
        position = F.col("position")
        parts = decoded.groupBy(
            "name",
            F.coalesce(F.col("time") >= timestamp_lit(DEFAULT_START), F.lit(False)).alias("counts"),
            slice_of(F.col("batch_id")).alias("slice"),
        ).agg(
            F.max(F.when(~F.isnan(position), position)).alias("max_position"),
            F.min(F.when(is_positive(position), position).otherwise(F.lit(0.0))).alias("min_floored"),
            F.max("time").alias("latest"),
        )
        self._replace("vehicle_parts", parts.withColumn("epoch", F.lit(epoch_id).cast("long")), "slice", "epoch")
        parts = self._table("vehicle_parts", f"{_VEHICLES}, epoch long").where(F.col("slice").isin(*touched))
        self._replace("vehicles", self._merged(parts, "name", "counts", "slice"), "slice")

        stats = store.link_stats().withColumn("slice", slice_of(F.col("batch_id"))).where(F.col("slice").isin(*touched))
        best = link_partials(stats).groupBy(slice_of(F.col("batch_id")).alias("slice"))
        self._replace("link_bests", best.agg(*[F.min(q).alias(q) for q in LINK_QUESTIONS]), "slice")
        return touched

    @staticmethod
    def _merged(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.max("max_position").alias("max_position"), F.min("min_floored").alias("min_floored"), F.max("latest").alias("latest")
        )

    def last_slice(self) -> int | None:
        return self._table("vehicles", _VEHICLES).agg(F.max("slice")).first()[0]

    def before(self, first_slice: int) -> HistoryPrior:
        """All batches before a slice: every vehicle's extremes, the best links and the latest event time."""
        vehicles = self._table("vehicles", _VEHICLES).where(F.col("slice") < first_slice)
        schema = link_partials(Store(self.spark, f"{self.root}/none").link_stats()).drop("batch_id").schema.add("slice", "long")
        bests = self._table("link_bests", schema).where(F.col("slice") < first_slice)
        return HistoryPrior(
            first_batch=first_slice * BATCHES_PER_SUMMARY,
            as_of=latest_instant(vehicles, "latest"),
            vehicles=self._merged(vehicles.where("counts"), "name"),
            link_bests=bests.agg(*[F.min(q).alias(q) for q in LINK_QUESTIONS]),
        )

    def everything(self) -> HistoryPrior:
        last = self.last_slice()
        return self.before(0 if last is None else last + 1)


def recent_rows(store: Store, start: dt.datetime, end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The stored rows of both tables with a time from ``start`` to ``end``."""
    inside = F.col("time").between(timestamp_lit(start), timestamp_lit(end))
    return store.observations(start, end).where(inside), store.link_stats().where(inside)
