"""Store upkeep: appending hand-supplied records, emptying, inventory."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.plans.store_admin import append_inserts, cast_inserts, seed_store
from roadpulse.schemas import LINK_STATS_COLUMNS, STORE_INSERT, STORED_OBSERVATION_COLUMNS
from roadpulse.sources.store import Store
from roadpulse.sources.tables import read_table
from tests.helpers import same_rows, spark_rows

# Made-up hand-written records, one per casting rule.
INSERTS = [
    (1, "observations", '{"name": "Test", "origin": "START", "destination": "END", "time": "2024-02-27 19:27:09", "link": "TestLink", "position": 1000000, "spacing": 1000, "speed": 99}'),
    (2, "observations", '{"name": 42, "time": "now", "speed": "fast", "comment": "probe"}'),
    (3, "observations", '{"name": true, "origin": {"a": 1}, "time": "2024-02-27T19:27:09.5+01:00"}'),
    (4, "observations", "not json"),
    (5, "observations", None),
    (6, " observations", '{"name": "x"}'),
    (7, "link_stats", '{"time": "2024-02-28T03:19:55.249003", "link": "Test", "vcount": 36, "vspeed": 1000000.0, "name": "Test"}'),
    (8, "link_stats", '{"time": "2024-02-28 03:19:55", "link": "Test", "vcount": 12.5, "vspeed": 1.0}'),
    (9, "link_stats", '{"time": "2024-02-28 03:19:55", "link": 7, "vcount": "3", "vspeed": 1.0}'),
    (10, "link_stats", '{"time": "2024-02-28 03:19:55", "link": 7, "vcount": 3, "vspeed": "1.0"}'),
    (11, "link_stats", '{"link": "L", "vcount": 4294967296}'),
    (12, "traffic_archive", '{"time": "2024-03-01 02:21:33"}'),
    (13, "observations", "[1, 2]"),
]


@pytest.fixture()
def inserts(spark):
    return spark.createDataFrame(INSERTS, STORE_INSERT)


def test_observation_records_are_cast_field_by_field(spark, inserts):
    accepted, rejected = cast_inserts(inserts, "observations")
    rows = {r["name"]: r for r in accepted.collect()}
    assert set(rows) == {"Test", "42", None}
    assert rows["Test"]["time"] == dt.datetime(2024, 2, 27, 19, 27, 9)
    assert rows["Test"]["position"] == 1e6 and rows["Test"]["batch_id"] == -1
    assert rows["42"]["time"] is None and rows["42"]["speed"] is None
    assert rows[None]["origin"] is None
    assert rows[None]["time"] == dt.datetime(2024, 2, 27, 18, 27, 9, 500000)
    reasons = {r["insert_id"]: r["reason"] for r in rejected.collect()}
    assert reasons[4] == reasons[5] == reasons[13] == "malformed doc"
    assert reasons[6] == "target" and reasons[12] == "target" and reasons[7] == "target"
    assert accepted.count() + rejected.count() == len(INSERTS)


def test_link_stats_records_need_a_whole_vcount(spark, inserts):
    accepted, rejected = cast_inserts(inserts, "link_stats")
    rows = sorted((r["link"], r["vcount"], r["vspeed"]) for r in accepted.collect())
    assert rows == [("7", 3, None), ("Test", 36, 1000000.0)]
    reasons = {r["insert_id"]: r["reason"] for r in rejected.collect()}
    assert reasons[8] == reasons[9] == reasons[11] == "vcount not a whole 32-bit number"


def test_only_whole_objects_are_accepted_and_numbers_keep_their_text(spark):
    # Made-up records, some deliberately malformed.
    docs = [
        '{"name": 12.50, "origin": 1.0, "link": 1e3}',
        ' {"name": "x", "link": {"name": 3.5}} ',
        '{"name": "x"} trailing',
        '{"name": "q"}{"z": 1}',
        '{"name": "q"},{"z": 1}',
        '{"meta":{"name":3,"b":{"x":1}},"name":12,"link":-0.50}',
    ]
    inserts = spark.createDataFrame([(i, "observations", doc) for i, doc in enumerate(docs)], STORE_INSERT)
    accepted, rejected = cast_inserts(inserts, "observations")
    rows = sorted((r["name"], r["origin"], r["link"]) for r in accepted.collect())
    assert rows == [("12", None, "-0.50"), ("12.50", "1.0", "1e3"), ("x", None, None)]
    assert sorted(r["insert_id"] for r in rejected.collect()) == [2, 3, 4]


def test_append_keeps_old_rows_and_adds_exactly_the_new(spark, data_root, inserts, work_dir):
    tables = f"{data_root}/odd"
    old_obs = read_table(spark, tables, "observations")
    old_stats = read_table(spark, tables, "link_stats")
    store = Store(spark, f"{work_dir}/store")
    seed_store(store, old_obs, old_stats)
    appended = append_inserts(store, inserts, "observations", rejects_path=f"{work_dir}/rejects")
    assert appended.count() == 3
    after = spark_rows(store.observations())
    assert same_rows(after, spark_rows(old_obs.select(*STORED_OBSERVATION_COLUMNS)) + spark_rows(appended))
    assert spark.read.parquet(f"{work_dir}/rejects").count() == len(INSERTS) - 3
    appended_stats = append_inserts(store, inserts, "link_stats")
    after_stats = spark_rows(store.link_stats())
    assert same_rows(after_stats, spark_rows(old_stats.select(*LINK_STATS_COLUMNS)) + spark_rows(appended_stats))


def test_truncate_empties_both_tables_and_keeps_schemas(spark, data_root, work_dir):
    tables = f"{data_root}/odd"
    store = Store(spark, f"{work_dir}/store")
    seed_store(store, read_table(spark, tables, "observations"), read_table(spark, tables, "link_stats"))
    report = {r["table"]: (r["rows"], r["is_empty"]) for r in store.truncate().collect()}
    assert report == {"observations": (0, True), "link_stats": (0, True)}
    assert store.observations().columns == STORED_OBSERVATION_COLUMNS
    assert store.link_stats().schema.simpleString() == (
        "struct<time:timestamp,link:string,vcount:int,vspeed:double,batch_id:bigint>"
    )


def test_inventory(spark, data_root, work_dir):
    tables = f"{data_root}/odd"
    store = Store(spark, f"{work_dir}/store")
    empty = {r["table"]: tuple(r)[1:] for r in store.inventory().collect()}
    assert empty == {"observations": (True, False, 0), "link_stats": (True, False, 0)}
    seed_store(store, read_table(spark, tables, "observations"), read_table(spark, tables, "link_stats"))
    read_table(spark, tables, "links").write.parquet(f"{store.root}/links")
    got = {r["table"]: tuple(r)[1:] for r in store.inventory().collect()}
    assert got == {
        "observations": (True, True, read_table(spark, tables, "observations").count()),
        "link_stats": (True, True, read_table(spark, tables, "link_stats").count()),
        "links": (False, True, 524),
    }


def test_period_read_prunes_days(spark, data_root, work_dir):
    tables = f"{data_root}/odd"
    store = Store(spark, f"{work_dir}/store")
    seed_store(store, read_table(spark, tables, "observations"), read_table(spark, tables, "link_stats"))
    start, end = dt.datetime(2024, 2, 27, 12), dt.datetime(2024, 2, 28, 12)
    df = store.observations(start, end).filter(F.col("time").between(start, end))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    want = read_table(spark, tables, "observations").filter(F.col("time").between(start, end))
    assert same_rows(spark_rows(df), spark_rows(want))
