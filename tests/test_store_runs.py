"""Whole runs of the store: ingest, upkeep, hand-supplied records and daily answers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.plans.reports import daily_report, period_report
from roadpulse.schemas import ENVELOPE
from roadpulse.sources.store import Store
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs
from roadpulse.streaming.__main__ import main as ingest
from tests.helpers import diff, norm, same_rows, spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def by_date(observations, link_stats) -> Counter:
    """One period report per date."""
    out = Counter()
    days = observations.select("time").union(link_stats.select("time")).select(F.to_date("time").alias("d")).distinct()
    for (day,) in days.where("d is not null").collect():
        rows = period_report(observations, link_stats, f"{day}T00:00:00", f"{day}T23:59:59.999999").collect()
        out.update((day, r["question"], r["subject"], norm(r["value"])) for r in rows)
    return out


def test_daily_answers_equal_a_report_for_each_day(spark, odd_dir):
    tables = (read_table(spark, odd_dir, name) for name in ("observations", "link_stats"))
    observations, link_stats = (table.cache() for table in tables)
    got, want = spark_rows(daily_report(observations, link_stats)), by_date(observations, link_stats)
    assert same_rows(got, want) and len(want) > 30, diff(got, want)


def test_daily_report_survives_stops(spark, odd_dir, work_dir):
    from roadpulse.plans.store_admin import append_inserts

    store = Store(spark, f"{work_dir}/store")
    for piece in jobs.messages_in_arrival_order(spark, odd_dir, 3):
        piece.write.mode("append").parquet(f"{work_dir}/topic")
        assert ingest([f"{work_dir}/topic", store.root, "--once", "--merge-every", "2"]) == 0
    for table in ("observations", "link_stats"):
        append_inserts(store, read_table(spark, odd_dir, "store_inserts"), table)
    got = spark_rows(jobs.store_daily_report(spark, odd_dir))
    want = spark_rows(daily_report(store.observations(), store.link_stats()))
    assert same_rows(got, want) and got, diff(got, want)


def test_upkeep_keeps_all_rows_in_few_files(spark, odd_dir):
    report = {row["table"]: row for row in jobs.store_upkeep(spark, odd_dir).collect()}
    tables = {"observations": jobs.ingest_observations(spark, odd_dir), "link_stats": jobs.ingest_link_stats(spark, odd_dir)}
    for name, rows in tables.items():
        assert report[name]["rows"] == rows.count()
        assert report[name]["batches"] == rows.select("batch_id").distinct().count()
        assert report[name]["files"] <= rows.select(F.to_date("time")).distinct().count() + 1


def test_the_pieces_hold_every_message_in_order(spark, odd_dir):
    pieces = jobs.messages_in_arrival_order(spark, odd_dir, 4)
    ends = [piece.agg(F.min("timestamp"), F.max("timestamp")).first() for piece in pieces]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert sum(piece.count() for piece in pieces) == read_table(spark, odd_dir, "envelopes").count()
    assert pieces[0].schema.names == ENVELOPE.names
