"""The streaming ingest: result equals the batch computation whatever the
micro-batch boundaries, and stops, crashes and restarts neither lose nor
duplicate rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.decoding import batch_of
from roadpulse.plans import message_jobs
from roadpulse.schemas import BATCH_LINK_STATS_COLUMNS, ENVELOPE, STORED_OBSERVATION_COLUMNS
from roadpulse.sources.files import child_names
from roadpulse.sources.messages import MessageBus, landed_stream
from roadpulse.sources.store import Store
from roadpulse.sources.tables import read_table
from roadpulse.streaming.ingest import checkpoint_token, ingest_micro_batch, start_ingest
from roadpulse.streaming.jobs import replay_into
from tests.helpers import diff, same_rows, spark_rows

RUN_ONCE = {"availableNow": True}


def land_in_files(spark, tables_dir, folder, pieces=3):
    """Copy the envelopes into ``folder`` as ``pieces`` files written one after another.

    The files are cut by offset, not by time, so micro-batch boundaries cut
    through logical batches.
    """
    for part in offset_pieces(read_table(spark, tables_dir, "envelopes"), pieces):
        part.coalesce(1).write.mode("append").parquet(folder)


def offset_pieces(messages, pieces):
    low, high = messages.agg(F.min("offset"), F.max("offset") + 1).first()
    step = (high - low) // pieces + 1
    return [messages.filter(F.col("offset").between(low + i * step, low + (i + 1) * step - 1)) for i in range(pieces)]


def expected(spark, tables_dir):
    stats = message_jobs.link_stats(spark, tables_dir)
    env = read_table(spark, tables_dir, "envelopes").withColumn("batch_id", batch_of(F.col("timestamp")))
    from roadpulse.operators.decoding import decode_envelopes

    obs = decode_envelopes(env, keep=("batch_id",)).select(*STORED_OBSERVATION_COLUMNS)
    return spark_rows(stats), spark_rows(obs)


def run(spark, folder, store, checkpoint, **kw):
    stream = landed_stream(spark, folder, ENVELOPE, max_files_per_trigger=1)
    query = start_ingest(stream, store, checkpoint, trigger=RUN_ONCE, **kw)
    query.awaitTermination()
    return query


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_stream_equals_batch_over_several_micro_batches(spark, odd_dir, work_dir):
    land_in_files(spark, odd_dir, f"{work_dir}/topic")
    store = Store(spark, f"{work_dir}/store")
    query = run(spark, f"{work_dir}/topic", store, f"{work_dir}/ckpt")
    assert query.lastProgress is not None
    want_stats, want_obs = expected(spark, odd_dir)
    got_stats = spark_rows(store.link_stats().select(*BATCH_LINK_STATS_COLUMNS))
    got_obs = spark_rows(store.observations())
    assert same_rows(got_stats, want_stats), diff(got_stats, want_stats)
    assert same_rows(got_obs, want_obs), diff(got_obs, want_obs)
    loads = store.parts().select("load_id").distinct().count()
    assert loads == 3


def test_restart_picks_up_new_messages_without_duplicates(spark, odd_dir, work_dir):
    topic = f"{work_dir}/topic"
    env = read_table(spark, odd_dir, "envelopes")
    cut = env.approxQuantile("offset", [0.5], 0.0)[0]
    env.filter(F.col("offset") <= cut).coalesce(1).write.parquet(topic)
    store = Store(spark, f"{work_dir}/store")
    run(spark, topic, store, f"{work_dir}/ckpt")
    first_count = store.observations().count()
    # Running again with nothing new adds nothing.
    run(spark, topic, store, f"{work_dir}/ckpt")
    assert store.observations().count() == first_count
    env.filter(F.col("offset") > cut).coalesce(1).write.mode("append").parquet(topic)
    run(spark, topic, store, f"{work_dir}/ckpt")
    want_stats, want_obs = expected(spark, odd_dir)
    got_stats = spark_rows(store.link_stats().select(*BATCH_LINK_STATS_COLUMNS))
    assert same_rows(spark_rows(store.observations()), want_obs)
    assert same_rows(got_stats, want_stats), diff(got_stats, want_stats)


def test_crash_between_the_two_writes_then_restart(spark, odd_dir, work_dir, monkeypatch):
    topic = f"{work_dir}/topic"
    land_in_files(spark, odd_dir, topic, pieces=2)
    store = Store(spark, f"{work_dir}/store")
    calls = {"n": 0}
    original = Store.write_link_stat_parts

    def failing(self, parts, load_id):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the observations write")
        return original(self, parts, load_id)

    monkeypatch.setattr(Store, "write_link_stat_parts", failing)
    with pytest.raises(Exception):
        run(spark, topic, store, f"{work_dir}/ckpt")
    monkeypatch.setattr(Store, "write_link_stat_parts", original)
    run(spark, topic, store, f"{work_dir}/ckpt")
    want_stats, want_obs = expected(spark, odd_dir)
    got_stats = spark_rows(store.link_stats().select(*BATCH_LINK_STATS_COLUMNS))
    assert same_rows(spark_rows(store.observations()), want_obs)
    assert same_rows(got_stats, want_stats), diff(got_stats, want_stats)


def test_a_retried_micro_batch_replaces_its_own_rows(spark, odd_dir, work_dir):
    env = read_table(spark, odd_dir, "envelopes")
    store = Store(spark, f"{work_dir}/store")
    assert ingest_micro_batch(store, env, 0, "t")
    assert ingest_micro_batch(store, env, 0, "t")
    want_stats, want_obs = expected(spark, odd_dir)
    assert same_rows(spark_rows(store.observations()), want_obs)
    assert same_rows(spark_rows(store.link_stats().select(*BATCH_LINK_STATS_COLUMNS)), want_stats)


def test_an_empty_micro_batch_writes_nothing(spark, odd_dir, work_dir):
    from roadpulse.sources import files

    env = read_table(spark, odd_dir, "envelopes").limit(0)
    store = Store(spark, f"{work_dir}/store")
    assert not ingest_micro_batch(store, env, 0, "t")
    assert files.child_names(spark, store.root) == []
    assert store.observations().count() == 0
    assert store.link_stats().columns == ["time", "link", "vcount", "vspeed", "batch_id"]


def test_live_report_equals_the_batch_report(spark, odd_dir, work_dir):
    from roadpulse.plans import reports
    from roadpulse.streaming.live_report import LiveReport

    land_in_files(spark, odd_dir, f"{work_dir}/topic", pieces=3)
    store = Store(spark, f"{work_dir}/store")
    live = LiveReport(spark, f"{work_dir}/live")
    run(spark, f"{work_dir}/topic", store, f"{work_dir}/ckpt", after_batch=live)
    as_of = store.observations().agg(F.max("time")).first()[0]
    want = spark_rows(reports.traffic_report(store.observations(), store.link_stats(), as_of))
    got = spark_rows(live.read().select("period", "question", "subject", "value"))
    assert same_rows(got, want), diff(got, want)
    # A retried last micro-batch leaves the same report.
    last = offset_pieces(read_table(spark, odd_dir, "envelopes"), 3)[-1]
    ingest_micro_batch(store, last, 2, checkpoint_token(f"{work_dir}/ckpt"), after_batch=live)
    assert same_rows(spark_rows(live.read()), want)


def test_live_report_after_a_report_write_failed_on_late_messages(spark, odd_dir, work_dir, monkeypatch):
    from roadpulse.plans import reports
    from roadpulse.streaming.live_report import LiveReport

    env = read_table(spark, odd_dir, "envelopes")
    cut = env.approxQuantile("offset", [0.5], 0.0)[0]
    store = Store(spark, f"{work_dir}/store")
    live = LiveReport(spark, f"{work_dir}/live")
    ingest_micro_batch(store, env.where(F.col("offset") > cut), 0, "t", after_batch=live)
    late = env.where(F.col("offset") <= cut)

    def failing(self, store, as_of):
        # What an overwrite leaves that fails half-way: an empty table.
        self.read().withColumn("as_of", F.current_timestamp()).limit(0).write.mode("overwrite").parquet(
            f"{work_dir}/emptied"
        )
        self.spark.read.parquet(f"{work_dir}/emptied").write.mode("overwrite").parquet(self.report_path)
        raise RuntimeError("simulated crash while the report is replaced")

    with monkeypatch.context() as patched:
        patched.setattr(LiveReport, "recent", failing)
        with pytest.raises(RuntimeError):
            ingest_micro_batch(store, late, 1, "t", after_batch=live)
    restarted = LiveReport(spark, f"{work_dir}/live")
    ingest_micro_batch(store, late, 1, "t", after_batch=restarted)
    as_of = store.observations().agg(F.max("time")).first()[0]
    want = spark_rows(reports.traffic_report(store.observations(), store.link_stats(), as_of))
    got = spark_rows(restarted.read())
    assert same_rows(got, want), diff(got, want)


def land_by_batch(spark, tables_dir, folder, batches_per_file=4, limit=24):
    """Land the envelopes of the first ``limit`` batches as files of whole batches, in order."""
    env = read_table(spark, tables_dir, "envelopes").withColumn("_b", batch_of(F.col("timestamp")))
    ids = [r["_b"] for r in env.select("_b").distinct().orderBy("_b").limit(limit).collect()]
    for i in range(0, len(ids), batches_per_file):
        chunk = ids[i : i + batches_per_file]
        env.filter(F.col("_b").isin(chunk)).drop("_b").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("landing", ["by_batch", "by_offset"])
def test_history_keeper_equals_the_set_wise_history(spark, odd_dir, work_dir, landing):
    from roadpulse.plans.history import report_history
    from roadpulse.streaming.history_keeper import HistoryKeeper

    topic = f"{work_dir}/topic"
    if landing == "by_batch":
        land_by_batch(spark, odd_dir, topic)
    else:
        land_in_files(spark, odd_dir, topic, pieces=3)
    store = Store(spark, f"{work_dir}/store")
    keeper = HistoryKeeper(spark, f"{work_dir}/history")
    run(spark, topic, store, f"{work_dir}/ckpt", after_batch=keeper)
    want = spark_rows(report_history(store.observations(), store.link_stats()))
    got = spark_rows(keeper.read())
    assert same_rows(got, want), diff(got, want)


def test_replay_ingest_over_many_micro_batches(spark, data_root):
    from roadpulse.plans import trajectory_jobs
    from roadpulse.streaming import jobs as stream_jobs

    tables = f"{data_root}/sf0.001"
    got = spark_rows(stream_jobs.replay_ingest(spark, tables, files_per_trigger=25))
    want = spark_rows(trajectory_jobs.replay_link_stats(spark, tables))
    assert same_rows(got, want), diff(got, want)


def test_live_report_and_history_survive_a_restart(spark, odd_dir, work_dir):
    from roadpulse.plans import reports
    from roadpulse.plans.history import report_history
    from roadpulse.streaming.history_keeper import HistoryKeeper
    from roadpulse.streaming.live_report import LiveReport

    topic = f"{work_dir}/topic"
    land_by_batch(spark, odd_dir, topic, batches_per_file=5, limit=15)
    store = Store(spark, f"{work_dir}/store")

    def keepers():
        # Fresh objects, as after a process restart: state comes only from tables.
        return LiveReport(spark, f"{work_dir}/live"), HistoryKeeper(spark, f"{work_dir}/history")

    def both(live, history):
        def hook(s, decoded, epoch):
            live(s, decoded, epoch)
            history(s, decoded, epoch)

        return hook

    live, history = keepers()
    stream = landed_stream(spark, topic, ENVELOPE, max_files_per_trigger=1)
    query = start_ingest(stream, store, f"{work_dir}/ckpt", trigger={"availableNow": True}, after_batch=both(live, history))
    query.awaitTermination()
    more = read_table(spark, odd_dir, "envelopes").withColumn("_b", batch_of(F.col("timestamp")))
    later = [r["_b"] for r in more.select("_b").distinct().orderBy("_b").limit(25).collect()][15:]
    more.filter(F.col("_b").isin(later)).drop("_b").coalesce(1).write.mode("append").parquet(topic)
    live, history = keepers()
    stream = landed_stream(spark, topic, ENVELOPE, max_files_per_trigger=1)
    query = start_ingest(stream, store, f"{work_dir}/ckpt", trigger={"availableNow": True}, after_batch=both(live, history))
    query.awaitTermination()

    as_of = store.observations().agg(F.max("time")).first()[0]
    want = spark_rows(reports.traffic_report(store.observations(), store.link_stats(), as_of))
    got = spark_rows(live.read())
    assert same_rows(got, want), diff(got, want)
    want_history = spark_rows(report_history(store.observations(), store.link_stats()))
    got_history = spark_rows(history.read())
    assert same_rows(got_history, want_history), diff(got_history, want_history)


@pytest.mark.parametrize("ticks_per_release", [1, 4])
def test_replayed_batches_arrive_in_order(spark, data_root, work_dir, ticks_per_release):
    arrived = []

    def note(store, decoded, epoch_id):
        arrived.append(sorted(row[0] for row in decoded.select("batch_id").distinct().collect()))

    tables = f"{data_root}/sf0.001"
    store = replay_into(spark, tables, work_dir, tick=7200, ticks_per_release=ticks_per_release, after_batch=note)
    batches = [batch for micro_batch in arrived for batch in micro_batch]
    assert batches == sorted(set(batches)) and len(batches) > 5
    assert all(len({batch // ticks_per_release for batch in micro_batch}) == 1 for micro_batch in arrived)
    assert store.observations().select("batch_id").distinct().count() == len(batches)


def test_released_messages_are_written_once_and_age_in_order(spark, work_dir, monkeypatch):
    written, publish = [], MessageBus.publish
    monkeypatch.setattr(MessageBus, "publish", lambda bus, rows: written.append(bus.location) or publish(bus, rows))
    bus = MessageBus(spark, f"{work_dir}/topic")
    # Made-up messages of ticks -1 to 4 without tick 2, released twice into the same topic.
    rows = [(tick, 0, 10 * tick + n, None, b"{}") for tick in (4, -1, 0, 3, 1) for n in range(2)]
    messages = spark.createDataFrame(rows, "batch_id long, partition int, offset long, key binary, value binary")
    seen = [(step, bus.read().count()) for _ in range(2) for step in bus.release(messages, 2)]
    assert seen == [((-2, -1), 2), ((0, 1), 6), ((2, 3), 8), ((4, 5), 10), ((-2, -1), 12), ((0, 1), 16), ((2, 3), 18), ((4, 5), 20)]
    assert len(written) == 2
    assert not [name for name in child_names(spark, bus.location) if "waiting" in name]
    found = bus.read().select("batch_id", "partition", "offset", "key", "value")
    assert spark_rows(found) == spark_rows(messages.union(messages))
    files = bus.read().select("batch_id", "_metadata.file_modification_time").distinct().groupBy("batch_id")
    ages = files.agg(F.max("file_modification_time").alias("time")).orderBy("batch_id").collect()
    assert [row["time"] for row in ages] == sorted(row["time"] for row in ages)


def test_a_refresh_reads_only_the_touched_slices(spark, odd_dir, work_dir):
    store = Store(spark, f"{work_dir}/store")
    assert ingest_micro_batch(store, read_table(spark, odd_dir, "envelopes"), 0, "t")
    touched = store.parts().where(F.col("slice").isin(store.parts().first()["slice"]))
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*slice", plan), plan
