"""Stream ingest: messages to the observations and link statistics tables.

For each micro-batch the envelopes are decoded once and kept for the
batch's writes; then the observations are written, then the partial link
statistics, then the final statistics of every touched slice of batches.
Each write replaces only what this micro-batch owns (see
:class:`roadpulse.sources.store.Store`), and the stream's checkpoint replays
an unfinished micro-batch with the same offsets, so a stop at any point
followed by a restart neither loses nor duplicates rows.  An empty
micro-batch writes nothing.

The logical batch of a message is the 120-second tick of its broker
timestamp, or the ``batch_id`` a replay stamped on it, never the trigger's
epoch number: the stored result does not depend on trigger timing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.decoding import DEFAULT_BATCH_SECONDS, batch_of, decode_envelopes
from roadpulse.operators.link_stats import link_stat_parts
from roadpulse.schemas import STORED_OBSERVATION_COLUMNS
from roadpulse.sources.store import Store

# Production trigger: one micro-batch every two minutes.
DEFAULT_TRIGGER = {"processingTime": "120 seconds"}

BatchHook = Callable[[Store, DataFrame, int], None]


def checkpoint_token(checkpoint: str) -> str:
    """A short stable token for one checkpoint, used to name the loads it writes.

    A restart from the same checkpoint reuses the token, so a retried
    micro-batch replaces its own loads; another checkpoint never collides.
    """
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def decode_micro_batch(batch: DataFrame, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Decoded rows of one micro-batch: logical ``batch_id``, ``partition``, ``offset``, eight fields."""
    logical = batch_of(F.col("timestamp"), batch_seconds)
    if "batch_id" in batch.columns:
        logical = F.coalesce(F.col("batch_id").cast("long"), logical)
    batch = batch.withColumn("batch_id", logical)
    return decode_envelopes(batch, keep=("batch_id", "partition", "offset"))


def ingest_micro_batch(
    store: Store,
    batch: DataFrame,
    epoch_id: int,
    token: str,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
    after_batch: BatchHook | None = None,
) -> bool:
    """Write one micro-batch to the store; return False for an empty one."""
    decoded = decode_micro_batch(batch, batch_seconds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if decoded.isEmpty():
            return False
        load_id = f"{token}-e{epoch_id:012d}"
        store.write_observations(decoded.select(*STORED_OBSERVATION_COLUMNS), load_id)
        slices = store.write_link_stat_parts(link_stat_parts(decoded), load_id)
        store.refresh_link_stats(slices)
        if after_batch is not None:
            after_batch(store, decoded, epoch_id)
        return True
    finally:
        decoded.unpersist()


def start_ingest(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    *,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
    trigger: dict | None = None,
    after_batch: BatchHook | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a message stream (envelope rows) into ``store``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``;
    the default fires every 120 seconds.  Use ``{"availableNow": True}`` to
    ingest everything available and stop.
    """
    token = checkpoint_token(checkpoint)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_micro_batch(store, batch, epoch_id, token, batch_seconds, after_batch)

    writer = (
        messages.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
