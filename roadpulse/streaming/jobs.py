"""Streaming jobs over the message topic.

Each job reads its messages as a stream from the earliest offset, runs with
the ``availableNow`` trigger (process what is there, then stop) and returns
the table it maintains.  In production the same functions run with a
processing-time trigger against Kafka; the store, checkpoints and outputs
live under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DEFAULT_ANCHOR
from roadpulse.operators.congestion import DEFAULT_SHARE
from roadpulse.operators.link_stats import merge_window_stat_parts, window_stat_parts
from roadpulse.operators.replay import DEFAULT_TICK_SECONDS, DEFAULT_TICKS_PER_RELEASE, replay_messages, replay_rule
from roadpulse.plans.reports import daily_report
from roadpulse.plans.store_admin import append_inserts
from roadpulse.schemas import BATCH_LINK_STATS_COLUMNS, STORED_OBSERVATION_COLUMNS
from roadpulse.sources.messages import MessageBus, landed_stream
from roadpulse.sources.store import DEFAULT_FILE_SIZE, REQUIRED_TABLES, Store
from roadpulse.sources.tables import new_work_dir, read_table, table_path
from roadpulse.streaming.congestion_watch import CongestionWatch
from roadpulse.streaming.ingest import checkpoint_token, decode_micro_batch, ingest_micro_batch, start_ingest
from roadpulse.streaming.history_keeper import HistoryKeeper
from roadpulse.streaming.live_report import LiveReport
from roadpulse.streaming.positions import latest_positions, start_positions
from roadpulse.streaming.tail import start_tail

RUN_ONCE = {"availableNow": True}
WINDOW_SECONDS = 300
# Upper bound on the landed files one micro-batch takes, so a large backlog
# is ingested in bounded steps rather than one huge batch.
FILES_PER_TRIGGER = 1000


def _envelope_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_stream(spark, table_path(tables_dir, "envelopes"), max_files_per_trigger=FILES_PER_TRIGGER)


def ingest_envelopes(spark: SparkSession, tables_dir: str, work_dir: str | None = None, after_batch=None) -> Store:
    """Ingest the landed envelopes into a fresh store and return the store."""
    work = work_dir or new_work_dir(spark, "ingest")
    store = Store(spark, f"{work}/store")
    query = start_ingest(
        _envelope_stream(spark, tables_dir),
        store,
        f"{work}/checkpoint",
        trigger=RUN_ONCE,
        after_batch=after_batch,
    )
    query.awaitTermination()
    return store


def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations table after streaming every message into an empty store."""
    return ingest_envelopes(spark, tables_dir).observations().select(*STORED_OBSERVATION_COLUMNS)


def ingest_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link statistics table after streaming every message into an empty store."""
    return ingest_envelopes(spark, tables_dir).link_stats().select(*BATCH_LINK_STATS_COLUMNS)


def stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic report table kept current by the ingest stream, after the whole stream."""
    work = new_work_dir(spark, "stream-report")
    live = LiveReport(spark, f"{work}/live")
    ingest_envelopes(spark, tables_dir, work_dir=work, after_batch=live)
    return live.read()


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recent and overall report the stream recorded, one set per batch with an event time."""
    work = new_work_dir(spark, "report-history")
    keeper = HistoryKeeper(spark, f"{work}/history")
    ingest_envelopes(spark, tables_dir, work_dir=work, after_batch=keeper)
    return keeper.read()


def link_stats_windowed(spark: SparkSession, tables_dir: str, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per five-minute event-time window and link, over the whole stream.

    Each micro-batch adds mergeable partial sums for the windows it touches
    to a parts table (replacing only its own partition on a retry); the
    result merges them.  No window state is held in memory between batches
    and late rows are never dropped, however late.
    """
    work = new_work_dir(spark, "windowed")
    parts_path = f"{work}/parts"
    checkpoint = f"{work}/checkpoint"
    token = checkpoint_token(checkpoint)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        parts = window_stat_parts(decode_micro_batch(batch), width_seconds)
        (
            parts.withColumn("load_id", F.lit(f"{token}-e{epoch_id:012d}"))
            .write.partitionBy("load_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(parts_path)
        )

    query = (
        _envelope_stream(spark, tables_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**RUN_ONCE)
        .start()
    )
    query.awaitTermination()
    schema = "window_start timestamp, link string, vcount long, speed_sum double, speed_n long, load_id string"
    parts = spark.read.schema(schema).parquet(parts_path) if _has_files(spark, parts_path) else spark.createDataFrame([], schema)
    return merge_window_stat_parts(parts, width_seconds)


def _has_files(spark: SparkSession, path: str) -> bool:
    from roadpulse.sources.files import exists

    return exists(spark, path)


def stream_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payload as text, undecoded, written by a second streaming query."""
    work = new_work_dir(spark, "tail")
    query = start_tail(
        _envelope_stream(spark, tables_dir), f"{work}/checkpoint", path=f"{work}/tail", trigger=RUN_ONCE
    )
    query.awaitTermination()
    return spark.read.schema("partition int, offset long, text string").parquet(f"{work}/tail")


def replay_ingest(
    spark: SparkSession,
    tables_dir: str,
    anchor=DEFAULT_ANCHOR,
    tick: float = DEFAULT_TICK_SECONDS,
    ticks_per_release: int = DEFAULT_TICKS_PER_RELEASE,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The main job end to end: replay trajectories to a topic, stream it into a store.

    The replayed messages (partition 0, offsets in send order) are released in
    batch order, ``ticks_per_release`` batches at a time.  After each release
    the ingest takes up where it stopped and reads it as one micro-batch, or
    several of ``files_per_trigger`` files.  The stored result does not depend
    on either.  Returns the resulting link statistics table.
    """
    work = new_work_dir(spark, "replay-ingest")
    return replay_into(spark, tables_dir, work, anchor, tick, ticks_per_release, files_per_trigger).link_stats().select(
        *BATCH_LINK_STATS_COLUMNS
    )


def replay_into(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    anchor=DEFAULT_ANCHOR,
    tick: float = DEFAULT_TICK_SECONDS,
    ticks_per_release: int = DEFAULT_TICKS_PER_RELEASE,
    files_per_trigger: int | None = None,
    after_batch=None,
) -> Store:
    """Replay trajectories through a topic under ``work`` into a store there (see :func:`replay_ingest`)."""
    messages = replay_messages(replay_rule(read_table(spark, tables_dir, "trajectories"), tick), anchor)
    bus = MessageBus(spark, f"{work}/topic")
    store = Store(spark, f"{work}/store")
    for _ in bus.release(messages, ticks_per_release):
        query = start_ingest(
            bus.read_stream(max_files_per_trigger=files_per_trigger),
            store,
            f"{work}/checkpoint",
            trigger=RUN_ONCE,
            after_batch=after_batch,
        )
        query.awaitTermination()
    return store


def messages_in_arrival_order(spark: SparkSession, tables_dir: str, pieces: int) -> list[DataFrame]:
    """The landed envelopes cut into consecutive spans of broker time with about equally many messages."""
    messages = read_table(spark, tables_dir, "envelopes")
    second = F.unix_seconds("timestamp")
    cuts = messages.select(second.alias("s")).approxQuantile("s", [k / pieces for k in range(1, pieces)], 0.01)
    bounds = [None, *sorted({int(cut) for cut in cuts}), None]
    spans = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        after = F.lit(True) if low is None else second >= low
        spans.append(messages.where(after if high is None else after & (second < high)))
    return spans


def store_upkeep(
    spark: SparkSession, tables_dir: str, file_size: int = DEFAULT_FILE_SIZE, micro_batches: int = 3
) -> DataFrame:
    """Ingest the messages into an empty store whose small files are merged while they arrive.

    The messages arrive in ``micro_batches`` steps, and files are merged after
    each.  The first micro-batch is ingested once more after it was merged, as
    after a crash before its checkpoint was written.  Returns the ``rows``,
    ``batches`` and ``files`` of each table.
    """
    work = new_work_dir(spark, "upkeep")
    store, checkpoint = Store(spark, f"{work}/store"), f"{work}/checkpoint"
    for number, piece in enumerate(messages_in_arrival_order(spark, tables_dir, micro_batches)):
        piece.write.mode("append").parquet(f"{work}/topic")
        stream = landed_stream(spark, f"{work}/topic")
        start_ingest(stream, store, checkpoint, trigger=RUN_ONCE).awaitTermination()
        merge_checked(store, file_size)
        if number == 0:
            ingest_micro_batch(store, piece, 0, checkpoint_token(checkpoint))
    merge_checked(store, file_size)
    return store.upkeep_report()


def merge_checked(store: Store, file_size: int = DEFAULT_FILE_SIZE) -> None:
    """Merge the store's small files, and fail if that changed the rows of a table."""

    def contents() -> list:
        return [
            table.select(F.xxhash64(*table.columns).cast("decimal(38)").alias("h")).agg(F.count("*"), F.sum("h")).first()
            for table in (store.observations(), store.link_stats())
        ]

    before = contents()
    store.compact(file_size)
    if contents() != before:
        raise RuntimeError(f"merging files changed the rows of {store.root}")


def store_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six traffic questions for every day of a store filled from the message stream.

    The store is emptied, the stream ingested by the same function as the
    ``python -m roadpulse.streaming`` command, and the hand-supplied records
    are appended.  Returns ``date, question, subject, value``.
    """
    work = new_work_dir(spark, "daily-report")
    store = Store(spark, f"{work}/store")
    store.truncate()
    start_ingest(_envelope_stream(spark, tables_dir), store, f"{work}/checkpoint", trigger=RUN_ONCE).awaitTermination()
    inserts = read_table(spark, tables_dir, "store_inserts")
    for table in REQUIRED_TABLES:
        append_inserts(store, inserts, table, rejects_path=f"{work}/rejected-{table}")
    return daily_report(store.observations(), store.link_stats())


def congestion_episodes(spark: SparkSession, tables_dir: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """When each link was congested, as the table stands that a watch keeps while the messages stream in."""
    work = new_work_dir(spark, "congestion")
    watch = CongestionWatch(spark, f"{work}/episodes", read_table(spark, tables_dir, "links"), share)
    watch.start(_envelope_stream(spark, tables_dir), f"{work}/checkpoint", RUN_ONCE).awaitTermination()
    return watch.episodes()


def live_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known position of every vehicle, as the table stands that the message stream keeps."""
    work = new_work_dir(spark, "positions")
    stream = _envelope_stream(spark, tables_dir)
    start_positions(stream, f"{work}/positions", f"{work}/checkpoint", RUN_ONCE).awaitTermination()
    schema = latest_positions(read_table(spark, tables_dir, "envelopes")).schema
    if not _has_files(spark, f"{work}/positions"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/positions")
