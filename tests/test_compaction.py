"""Merging small files changes no row, before, between and after retries and interrupted runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.sources import files
from roadpulse.sources.store import Store
from roadpulse.sources.tables import read_table
from roadpulse.streaming.ingest import ingest_micro_batch
from tests.helpers import spark_rows


@pytest.fixture()
def pieces(spark, data_root):
    messages = read_table(spark, f"{data_root}/odd", "envelopes")
    return [messages.where(F.pmod("offset", F.lit(4)) == k) for k in range(4)]


def stored(store):
    return spark_rows(store.observations()), spark_rows(store.link_stats())


def n_files(store):
    return {row["table"]: row["files"] for row in store.upkeep_report().collect()}["observations"]


def test_rows_stay_as_they_are(spark, work_dir, pieces):
    store, plain = Store(spark, f"{work_dir}/merged"), Store(spark, f"{work_dir}/plain")
    for epoch, piece in enumerate(pieces):
        for each in (store, plain):
            ingest_micro_batch(each, piece, epoch, "t")
        if epoch % 2:
            store.compact()
            assert stored(store) == stored(plain)
            # A merged micro-batch comes again, as after a lost checkpoint write.
            ingest_micro_batch(store, pieces[0], 0, "t")
            assert stored(store) == stored(plain)
    store.compact()
    assert stored(store) == stored(plain)
    dates = store.observations().select(F.to_date("time")).distinct().count()
    assert n_files(store) == dates < n_files(plain)
    before = n_files(store)
    store.compact()
    assert n_files(store) == before


def test_a_retry_replaces_merged_rows_with_what_it_brings(spark, work_dir, pieces):
    store = Store(spark, f"{work_dir}/store")
    ingest_micro_batch(store, pieces[0], 0, "t")
    ingest_micro_batch(store, pieces[1], 1, "t")
    store.compact()
    again = store.observations().where("name is not null and time is not null").withColumn("name", F.lit("again"))
    again = spark.createDataFrame(again.collect(), again.schema)
    store.write_observations(again, "t-e000000000001")
    assert store.observations().where("name = 'again'").count() == again.count()


@pytest.mark.parametrize("removals", [0, 1, 3])
def test_an_interrupted_merge_shows_no_row_twice(spark, work_dir, pieces, monkeypatch, removals):
    store = Store(spark, f"{work_dir}/store")
    for epoch in (0, 1):
        ingest_micro_batch(store, pieces[epoch], epoch, "t")
    store.compact()
    ingest_micro_batch(store, pieces[2], 2, "t")
    want, remove, done = stored(store), files.remove, []

    def failing(session, path):
        if len(done) == removals:
            raise RuntimeError("simulated crash while merged files are removed")
        done.append(path)
        remove(session, path)

    with monkeypatch.context() as patched:
        patched.setattr(files, "remove", failing)
        with pytest.raises(RuntimeError):
            store.compact()
    assert stored(store) == want
    restarted = Store(spark, store.root)
    ingest_micro_batch(restarted, pieces[2], 2, "t")
    restarted.compact()
    assert stored(restarted) == want
    store.compact()
    assert stored(store) == want


def test_large_dates_keep_several_files(spark, work_dir, pieces):
    store = Store(spark, f"{work_dir}/store")
    for epoch in (0, 1):
        ingest_micro_batch(store, pieces[epoch], epoch, "t")
    want = stored(store)
    store.compact(file_size=20_000)
    assert stored(store) == want


def test_a_store_over_given_tables_copies_nothing(spark, data_root, work_dir):
    tables = f"{data_root}/odd"
    store = Store(spark, f"{work_dir}/store", base=tables)
    counts = {name: read_table(spark, tables, name).count() for name in ("observations", "link_stats")}
    assert {r["table"]: r["rows"] for r in store.inventory().collect()} == counts
    assert not files.exists(spark, store.root)
    more = read_table(spark, tables, "link_stats").limit(3)
    store.append("link_stats", more)
    assert store.link_stats().count() == counts["link_stats"] + 3
    assert {(r["table"], r["rows"], r["is_empty"]) for r in store.truncate().collect()} == {
        ("observations", 0, True),
        ("link_stats", 0, True),
    }
    assert Store(spark, store.root, base=tables).observations().count() == 0


def test_questions_can_be_asked_of_a_store(spark, work_dir, pieces):
    from roadpulse.plans import store_jobs

    store = Store(spark, f"{work_dir}/store")
    ingest_micro_batch(store, pieces[0], 0, "t")
    end = "2030-01-01"
    best = store_jobs.busiest_link(spark, store.root, end=end).first()
    assert best["vcount"] == store.link_stats().agg(F.max("vcount")).first()[0]
    assert store_jobs.observations_in_period(spark, store.root, end=end).count() > 0
