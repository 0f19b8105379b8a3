"""A live map: the latest known position of every vehicle.

Spark's state store holds one message per vehicle and recovers it with the
stream's checkpoint; after each micro-batch the whole table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.decoding import decode_envelopes
from roadpulse.schemas import OBSERVATION_FIELDS
from roadpulse.streaming.ingest import DEFAULT_TRIGGER


def latest_positions(messages: DataFrame) -> DataFrame:
    """Per vehicle name, the eight fields of its message with the latest event time.

    Of several, the one that the broker took last counts.  Messages without a
    name or a time are ignored.  Works on streams and on tables alike.
    """
    order = ["time", "timestamp", "partition", "offset"]
    sent = decode_envelopes(messages, keep=("timestamp", "partition", "offset")).where("name is not null and time is not null")
    others = [field for field in OBSERVATION_FIELDS if field not in ("name", "time")]
    latest = sent.groupBy("name").agg(F.max(F.struct(*order, *others)).alias("latest"))
    return latest.select(*["name" if field == "name" else f"latest.{field}" for field in OBSERVATION_FIELDS])


def start_positions(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` current; restarted with the same checkpoint, it goes on where it stopped."""

    def replace(table: DataFrame, epoch_id: int) -> None:
        table.write.mode("overwrite").parquet(path)

    writer = latest_positions(messages).writeStream.outputMode("complete").foreachBatch(replace)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
