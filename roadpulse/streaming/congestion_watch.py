"""The congestion watch: a table of congestion episodes kept current by a message stream.

Each micro-batch adds partial sums for the five-minute windows it touches, in a
folder of its own that a retry replaces.  The episodes of the touched days are
then computed anew from all partial sums of those days, so late messages can
lengthen, join, split or remove episodes, and the table depends neither on
arrival order nor on micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.timecols import utc_date
from roadpulse.operators.congestion import DEFAULT_SHARE, congested_windows, daily_episodes, joined_episodes
from roadpulse.operators.link_stats import merge_window_stat_parts, window_stat_parts
from roadpulse.sources import files
from roadpulse.streaming.ingest import DEFAULT_TRIGGER, checkpoint_token, decode_micro_batch

WINDOW_SECONDS = 300
_PARTS = "window_start timestamp, link string, vcount long, speed_sum double, speed_n long, day date, load_id string"
_DAILY = "link string, start_time timestamp, end_time timestamp, samples long, lowest_vspeed double, day date"


class CongestionWatch:
    """The episodes under one root folder."""

    def __init__(self, spark: SparkSession, root: str, links: DataFrame, share: float = DEFAULT_SHARE):
        self.spark, self.root, self.links, self.share = spark, root.rstrip("/"), links, share

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _replace(self, name: str, rows: DataFrame, *partitions: str) -> None:
        rows = rows.hint("rebalance", partitions[0])
        writer = rows.write.partitionBy(*partitions).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.root}/{name}")

    def add(self, batch: DataFrame, load_id: str) -> None:
        """Take in one micro-batch of envelopes."""
        parts = window_stat_parts(decode_micro_batch(batch), WINDOW_SECONDS)
        parts = parts.withColumns({"day": utc_date(F.col("window_start")), "load_id": F.lit(load_id)}).persist()
        try:
            days = [row["day"] for row in parts.select("day").distinct().collect()]
            if not days:
                return
            self._replace("window_parts", parts, "day", "load_id")
        finally:
            parts.unpersist()
        touched = self._table("window_parts", _PARTS).where(F.col("day").isin(*days))
        windows = merge_window_stat_parts(touched, WINDOW_SECONDS)
        daily = daily_episodes(congested_windows(windows, self.links, self.share), WINDOW_SECONDS)
        # A row without a link for each day, so that a day whose last episode went is replaced too.
        marks = self.spark.createDataFrame([(day,) for day in days], "day date")
        self._replace("daily_episodes", daily.unionByName(marks, allowMissingColumns=True), "day")

    def episodes(self) -> DataFrame:
        """All episodes: ``link, start_time, end_time, samples, lowest_vspeed``."""
        return joined_episodes(self._table("daily_episodes", _DAILY).where("link is not null"))

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of envelopes; restarted with the same checkpoint, it goes on where it stopped."""
        token = checkpoint_token(checkpoint)

        def each_batch(batch: DataFrame, epoch_id: int) -> None:
            self.add(batch, f"{token}-e{epoch_id:012d}")

        writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
