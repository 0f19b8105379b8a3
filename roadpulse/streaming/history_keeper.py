"""Report history kept by the ingest stream, one micro-batch at a time.

After each micro-batch the history gets the report as it stood after every
batch, from the first slice of batches that the micro-batch touched on.  The
batches before that slice enter as one summary (see
:mod:`roadpulse.streaming.summaries`), so a micro-batch reads the batches of the
last slice and the last ``lookback`` of the store, and a late one reads from its
own slice on.  The history is partitioned by slices, and each is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import latest_instant
from roadpulse.plans.history import report_history
from roadpulse.plans.reports import DEFAULT_LOOKBACK
from roadpulse.sources import files
from roadpulse.sources.store import Store
from roadpulse.streaming.summaries import BATCHES_PER_SUMMARY, Summaries, recent_rows, slice_of

_HISTORY = (
    "batch_id long, as_of timestamp, period string, question string, "
    "subject string, value double, slice long"
)
_FAR_FUTURE = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


class HistoryKeeper:
    """After-batch hook of the ingest: keeps ``<root>/history`` current."""

    def __init__(self, spark: SparkSession, root: str, lookback: dt.timedelta = DEFAULT_LOOKBACK):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookback = lookback
        self.summaries = Summaries(spark, f"{self.root}/summaries")

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def __call__(self, store: Store, decoded: DataFrame, epoch_id: int) -> None:
        first_slice = self.summaries.update(store, decoded, epoch_id)[0]
        past = self.summaries.before(first_slice)
        later = F.col("batch_id") >= past.first_batch
        observations, link_stats = store.observations().where(later), store.link_stats().where(later)
        earliest = past.as_of or latest_instant(observations, smallest=True)
        if earliest is None:
            return
        rows = report_history(
            observations,
            link_stats,
            self.lookback,
            past,
            *recent_rows(store, earliest - self.lookback, _FAR_FUTURE),
            # Batch ids are whole numbers: no more batches than their span, and the summary.
            max_batches=(self.summaries.last_slice() + 1 - first_slice) * BATCHES_PER_SUMMARY + 1,
        )
        (
            rows.withColumn("slice", slice_of(F.col("batch_id")))
            .hint("rebalance", "slice")
            .write.partitionBy("slice")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.history_path)
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], _HISTORY).drop("slice")
        return self.spark.read.schema(_HISTORY).parquet(self.history_path).drop("slice")
