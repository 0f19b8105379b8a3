"""Store upkeep: appending hand-supplied records, emptying, and taking inventory.

Hand-supplied records arrive as JSON documents addressed to a table.  Each
one is cast to the table's schema field by field (see
:mod:`roadpulse.functions.records`); a record addressed elsewhere, with a
document that is not a JSON object, or (for link statistics) without a whole
32-bit ``vcount`` is rejected with a reason instead of being half-stored.
Appended rows carry ``batch_id = -1``, marking them as not written by any
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import records
from roadpulse.schemas import LINK_STATS_COLUMNS, STORED_OBSERVATION_COLUMNS
from roadpulse.sources.store import LINK_STATS_TABLE, OBSERVATIONS, Store
from roadpulse.sources.tables import new_work_dir, read_table

MANUAL_BATCH_ID = -1


def _observation_rows(rec) -> list:
    return [
        records.text_field(rec, "name", F.col("doc")).alias("name"),
        records.text_field(rec, "origin", F.col("doc")).alias("origin"),
        records.text_field(rec, "destination", F.col("doc")).alias("destination"),
        records.time_field(rec, "time").alias("time"),
        records.text_field(rec, "link", F.col("doc")).alias("link"),
        records.number_field(rec, "position").alias("position"),
        records.number_field(rec, "spacing").alias("spacing"),
        records.number_field(rec, "speed").alias("speed"),
        F.lit(MANUAL_BATCH_ID).cast("long").alias("batch_id"),
    ]


def _link_stats_rows(rec) -> list:
    return [
        records.time_field(rec, "time").alias("time"),
        records.text_field(rec, "link", F.col("doc")).alias("link"),
        records.whole_int_field(rec, "vcount").alias("vcount"),
        records.number_field(rec, "vspeed").alias("vspeed"),
        F.lit(MANUAL_BATCH_ID).cast("long").alias("batch_id"),
    ]


def cast_inserts(inserts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split insert records into rows cast to ``table``'s schema and rejects with a reason."""
    rec = records.parse_object(F.col("doc"))
    checked = inserts.select("insert_id", "target", "doc", rec.alias("_rec"))
    wrong_target = F.col("target").isNull() | (F.col("target") != F.lit(table))
    reason = (
        F.when(wrong_target, F.lit("target"))
        .when(F.col("_rec").isNull(), F.lit("malformed doc"))
    )
    if table == LINK_STATS_TABLE:
        reason = reason.when(
            records.whole_int_field(F.col("_rec"), "vcount").isNull(), F.lit("vcount not a whole 32-bit number")
        )
        columns, out_cols = _link_stats_rows(F.col("_rec")), LINK_STATS_COLUMNS
    elif table == OBSERVATIONS:
        columns, out_cols = _observation_rows(F.col("_rec")), STORED_OBSERVATION_COLUMNS
    else:
        raise ValueError(f"unknown store table {table!r}")
    sorted_out = checked.withColumn("reason", reason)
    accepted = sorted_out.filter(F.col("reason").isNull()).select(*columns).select(*out_cols)
    rejected = sorted_out.filter(F.col("reason").isNotNull()).select("insert_id", "target", "doc", "reason")
    return accepted, rejected


def append_inserts(store: Store, inserts: DataFrame, table: str, rejects_path: str | None = None) -> DataFrame:
    """Append the accepted records to ``table``; write the rejects; return the appended rows."""
    accepted, rejected = cast_inserts(inserts, table)
    load_id = store.append(table, accepted, label="manual")
    if rejects_path:
        rejected.write.mode("append").parquet(rejects_path)
    return store.load(table, load_id)


def seed_store(store: Store, observations: DataFrame, link_stats: DataFrame) -> None:
    """Load existing table contents into a store as one load per table."""
    store.append(OBSERVATIONS, observations.select(*STORED_OBSERVATION_COLUMNS), label="seed")
    store.append(LINK_STATS_TABLE, link_stats.select(*LINK_STATS_COLUMNS), label="seed")


# -- jobs: upkeep of a store over given tables, which are read in place and never written to


def _store_over(spark: SparkSession, tables_dir: str) -> Store:
    return Store(spark, new_work_dir(spark, "store"), base=tables_dir)


def store_append_observations(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The hand-supplied records appended to the observations; rejected ones go to a table of their own."""
    store = _store_over(spark, tables_dir)
    inserts = read_table(spark, tables_dir, "store_inserts")
    return append_inserts(store, inserts, OBSERVATIONS, rejects_path or f"{store.root}-rejected")


def store_append_link_stats(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The hand-supplied records appended to the link statistics; rejected ones go to a table of their own."""
    store = _store_over(spark, tables_dir)
    inserts = read_table(spark, tables_dir, "store_inserts")
    appended = append_inserts(store, inserts, LINK_STATS_TABLE, rejects_path or f"{store.root}-rejected")
    return appended.select("batch_id", "time", "link", "vcount", "vspeed")


def store_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables emptied: each one's rows as read back afterwards."""
    return _store_over(spark, tables_dir).truncate()


def store_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of the store with its rows, and whether the two required ones are there."""
    return _store_over(spark, tables_dir).inventory()
