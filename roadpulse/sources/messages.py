"""The message topic: Kafka in production, or a Parquet message folder.

Both sides of the bus take a ``format`` and ``options`` so a deployment can
point them at Kafka (``format="kafka"``, with ``kafka.bootstrap.servers`` and
the topic).  A message folder is a directory of Parquet files holding
envelope rows (``topic, partition, offset, timestamp, key, value``), one
sub-folder per replay tick (``batch_id=<tick>``); the file stream source
reads it in file order and records what it has read in the query's
checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import ENVELOPE
from roadpulse.sources.files import child_names, exists, is_file, move_files, remove
from roadpulse.sources.tables import new_work_dir

DEFAULT_TOPIC = "vehicle_positions"
FOLDER_ENVELOPE = T.StructType(ENVELOPE.fields + [T.StructField("batch_id", T.LongType())])
_OFFSET_BITS = 33


@dataclass
class MessageBus:
    """One topic: where messages are published and read back from."""

    spark: SparkSession
    location: str
    format: str = "parquet"
    topic: str = DEFAULT_TOPIC
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def publish(self, messages: DataFrame) -> None:
        """Append one message per row, carrying only its ``key`` and ``value``.

        Kafka assigns partitions and offsets itself.  A folder keeps the
        ``partition`` and ``offset`` the producer already gave the messages
        (a replay sends to partition 0 in offset order); otherwise it assigns
        the write task's partition number and a per-partition offset that
        keeps rising across publishes.  Messages with a ``batch_id`` (a replay
        tick) land in one folder per tick, ``batch_id=<tick>``, so a reader
        can take the ticks one by one; others land under the null tick.
        """
        if self.is_kafka:
            (
                messages.select("key", "value")
                .write.format("kafka")
                .options(**self.options)
                .option("topic", self.topic)
                .save()
            )
            return
        batch = messages["batch_id"] if "batch_id" in messages.columns else F.lit(None)
        if {"partition", "offset"} <= set(messages.columns):
            partition, offset = F.col("partition"), F.col("offset")
        else:
            start = self._next_offset_base()
            row_id = F.monotonically_increasing_id()
            partition = F.spark_partition_id()
            offset = F.lit(start) + F.pmod(row_id, F.lit(1 << _OFFSET_BITS))
        landed = messages.select(
            F.lit(self.topic).alias("topic"),
            partition.cast("int").alias("partition"),
            offset.cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            batch.cast("long").alias("batch_id"),
        )
        if "batch_id" in messages.columns:
            # Together by tick, but a large tick is split over several tasks and files.
            landed = landed.hint("rebalance", "batch_id")
        landed.write.mode("append").partitionBy("batch_id").parquet(self.location)

    def release(self, messages: DataFrame, ticks: int) -> Iterator[tuple[int, int]]:
        """Publish replayed messages in the order of their ``batch_id``, ``ticks`` of them at a time.

        Each step appends the next ticks and yields the first and last of them,
        so a stream that reads in between takes them as a micro-batch of its
        own, and one that starts later finds their files in order of age.
        Steps without messages are skipped.  The messages are computed once.  A
        folder gets them with their ``partition`` and ``offset``: they are written
        once, where readers do not look, and each step moves its files into place.
        Otherwise they wait under the shared folder and each step publishes its own.
        """
        move = not self.is_kafka and {"partition", "offset"} <= set(messages.columns)
        name = f"{self.location}/_waiting-{uuid.uuid4().hex[:12]}" if move else new_work_dir(self.spark, "replay-waiting")
        waiting = MessageBus(self.spark, name, topic=self.topic)
        waiting.publish(messages)
        released = sorted(int(child.removeprefix("batch_id=")) for child in child_names(self.spark, waiting.location) if "=" in child)
        for number, step in groupby(released, lambda tick: tick // ticks):
            if move:
                move_files(self.spark, waiting.location, self.location, [f"batch_id={tick}" for tick in step])
            else:
                rows = waiting.read().where(F.col("batch_id").isin(*step))
                self.publish(rows.select("batch_id", "key", "value"))
            yield number * ticks, (number + 1) * ticks - 1
        if move:
            remove(self.spark, waiting.location)

    def _next_offset_base(self) -> int:
        """First offset of the next publish: above every offset already in the folder."""
        if not exists(self.spark, self.location):
            return 0
        top = self.read().agg(F.max("offset")).first()[0]
        return 0 if top is None else int(top) + 1

    def read(self) -> DataFrame:
        """Every message from the earliest offset to the current end, as a batch."""
        if self.is_kafka:
            return (
                self.spark.read.format("kafka")
                .options(**self.options)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load()
            )
        return self.spark.read.schema(FOLDER_ENVELOPE).parquet(self.location)

    def read_stream(self, max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream, starting from the earliest message."""
        if self.is_kafka:
            reader = (
                self.spark.readStream.format("kafka")
                .options(**self.options)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
            )
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            return reader.load()
        reader = self.spark.readStream.schema(FOLDER_ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.location)


def landed_stream(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Already landed envelopes (a Parquet file or folder) read as a stream from the start.

    The file stream source watches folders or globs; a single file is watched
    through a glob that matches only its own name.
    """
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
