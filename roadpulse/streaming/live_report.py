"""The live traffic report, kept current by the ingest stream without rescanning the store.

After each micro-batch the report table is replaced by the recent and overall
report as of the latest event time stored so far.  The overall answers come
from the summaries of past batches (see :mod:`roadpulse.streaming.summaries`); the recent
ones read only the last ``lookback`` of both tables, pruned by event date and
Parquet statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import timestamp_lit
from roadpulse.plans import reports
from roadpulse.plans.history import overall_answers
from roadpulse.sources import files
from roadpulse.sources.store import Store
from roadpulse.streaming.summaries import Summaries, recent_rows

_REPORT = "period string, question string, subject string, value double, as_of timestamp"


class LiveReport:
    """After-batch hook of the ingest: keeps ``<root>/report`` current."""

    def __init__(self, spark: SparkSession, root: str, lookback: dt.timedelta = reports.DEFAULT_LOOKBACK):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookback = lookback
        self.summaries = Summaries(spark, f"{self.root}/summaries")

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def recent(self, store: Store, as_of: dt.datetime) -> DataFrame:
        """Recent answers, reading only the last ``lookback`` of both tables."""
        start = as_of - self.lookback
        return reports.period_report(*recent_rows(store, start, as_of), start, as_of)

    def __call__(self, store: Store, decoded: DataFrame, epoch_id: int) -> None:
        self.summaries.update(store, decoded, epoch_id)
        past = self.summaries.everything()
        if past.as_of is None:
            return
        report = (
            self.recent(store, past.as_of)
            .withColumn("period", F.lit("recent"))
            .unionByName(overall_answers(past).withColumn("period", F.lit("overall")))
            .withColumn("as_of", timestamp_lit(past.as_of))
        )
        report.select("period", "question", "subject", "value", "as_of").write.mode("overwrite").parquet(self.report_path)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.report_path):
            return self.spark.createDataFrame([], _REPORT).drop("as_of")
        return self.spark.read.schema(_REPORT).parquet(self.report_path).drop("as_of")
