"""The raw message tail: a second streaming query beside the ingest.

It shows every payload as text, undecoded, from the earliest offset on, so
an operator can see exactly what arrived (malformed messages included).
Invalid UTF-8 byte sequences are shown as U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.streaming.ingest import DEFAULT_TRIGGER


def payload_text(value: Column) -> Column:
    """A message value as UTF-8 text, with invalid byte sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


def tail_rows(messages: DataFrame) -> DataFrame:
    """``partition, offset, text`` for each message of a (streaming) envelope frame."""
    return messages.select("partition", "offset", payload_text(F.col("value")).alias("text"))


def start_tail(
    messages: DataFrame,
    checkpoint: str,
    *,
    sink: str = "parquet",
    path: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the tail of a message stream into ``sink`` (``parquet`` at ``path``, or ``console``).

    The Parquet sink is exactly-once through its own commit log; the default
    trigger fires every 120 seconds and the query runs until stopped.
    """
    writer = (
        tail_rows(messages)
        .writeStream.format(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if path is not None:
        writer = writer.option("path", path)
    if sink == "console":
        writer = writer.option("truncate", "false")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
