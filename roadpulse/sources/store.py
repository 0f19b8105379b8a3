"""The store: the ``observations`` and ``link_stats`` tables that reports read.

A store is a folder with one Parquet table per sub-folder.  Every write goes
to its own ``load_id`` partition and replaces only that partition (dynamic
partition overwrite), so a retried micro-batch replaces its own rows and a
crash between two writes is healed by the retry.

Link statistics of a batch can arrive over several micro-batches (a batch
straddling a trigger, or late messages).  Each micro-batch therefore stores
mergeable partial sums in an internal ``_link_stats_parts`` table, and the
final rows of every touched day-slice of batches are recomputed from the
partials and replace that slice's partition of ``link_stats``.  The partials
are aggregates, so the recomputation reads little however large the stream.

Observations are also partitioned by the UTC date of their event time, so a
period query prunes whole days before it reads a file.

Every micro-batch leaves small files.  :meth:`Store.compact` merges those of a
date into a new load whose rows remember the load they came from.  Where a load
has a folder of its own, that folder counts and its merged rows do not; so a
retried micro-batch still replaces its rows, and a merge that was interrupted
shows no row twice.

A store can hold given tables as its base: they are read where they lie, and
loads are added beside them.
"""

from __future__ import annotations

import contextlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timecols import as_utc, in_period, utc_date
from roadpulse.operators.link_stats import merge_link_stat_parts
from roadpulse.schemas import (
    LINK_STATS,
    LINK_STATS_COLUMNS,
    STORED_OBSERVATION,
    STORED_OBSERVATION_COLUMNS,
)
from roadpulse.sources import files
from roadpulse.sources.tables import read_table

OBSERVATIONS = "observations"
LINK_STATS_TABLE = "link_stats"
PARTS = "_link_stats_parts"
REQUIRED_TABLES = (OBSERVATIONS, LINK_STATS_TABLE)

# Batches per slice of link statistics: one day of 120-second batches.
BATCHES_PER_SLICE = 720

_LOAD = T.StructField("load_id", T.StringType())
OBSERVATIONS_PHYSICAL = T.StructType(
    STORED_OBSERVATION.fields
    + [T.StructField("merged_from", T.StringType()), T.StructField("event_date", T.DateType()), _LOAD]
)
LINK_STATS_PHYSICAL = T.StructType(LINK_STATS.fields + [_LOAD])
FIRST_KEY = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)
PARTS_PHYSICAL = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_n", T.LongType()),
        T.StructField("first", FIRST_KEY),
        T.StructField("slice", T.LongType()),
        _LOAD,
    ]
)
_PHYSICAL = {
    OBSERVATIONS: (OBSERVATIONS_PHYSICAL, ["event_date", "load_id"]),
    LINK_STATS_TABLE: (LINK_STATS_PHYSICAL, ["load_id"]),
    PARTS: (PARTS_PHYSICAL, ["slice", "load_id"]),
}
# Loads of merged rows are named by this, the store object that merged them, and a rising number.
_MERGED = "merged."
DEFAULT_FILE_SIZE = 128 << 20
# Present in a store whose base tables were emptied.
_BASE_EMPTIED = "_base_emptied"


@contextlib.contextmanager
def _settings(spark: SparkSession, **values: str):
    """The session with some settings changed; double underscores stand for dots."""
    values = {key.replace("__", "."): value for key, value in values.items()}
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _micros_timestamps(spark: SparkSession):
    """Write timestamps as INT64 microseconds, which carry min/max statistics."""
    return _settings(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS")


class Store:
    """The two stored tables under one root folder, over the given tables in ``base`` if there are any."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._token = uuid.uuid4().hex[:12]
        self._merges = 0
        self._written: set[str] = set()  # loads of observations that this object wrote

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reading -------------------------------------------------------------

    def _physical(self, table: str) -> DataFrame:
        schema, _ = _PHYSICAL[table]
        path = self.path(table)
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _folders(self) -> set[tuple[str, str]]:
        """The date (as its folder names it) and load of every folder of observations that holds rows."""
        parts = [unquote(path).rsplit("/", 3)[1:3] for path in self._physical(OBSERVATIONS).inputFiles()]
        return {(date.partition("=")[2], load.partition("=")[2]) for date, load in parts}

    def _stored_observations(self) -> DataFrame:
        """The store's own observations, each once, with their physical columns and ``file``."""
        rows = self._physical(OBSERVATIONS)
        folders = self._folders()
        rows = rows.select("*", F.col("_metadata.file_path").alias("file")) if folders else rows.withColumn("file", F.lit(""))
        merged = sorted(folder for folder in folders if folder[1].startswith(_MERGED))
        if not merged:
            return rows
        date = F.coalesce(F.col("event_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        # While an older merge of the same rows is there, the newer one may be unfinished.
        oldest = {(day, load.rsplit(".", 1)[0]): load for day, load in reversed(merged)}
        for day, load in set(merged) - {(day, load) for (day, _), load in oldest.items()}:
            rows = rows.where((date != day) | (F.col("load_id") != load))
        single = self.spark.createDataFrame(sorted(folders - set(merged)), "_day string, _load string")
        return rows.join(single, (date == F.col("_day")) & (F.col("merged_from") == F.col("_load")), "left_anti")

    def _base_table(self, table: str) -> DataFrame | None:
        if self.base is None or files.exists(self.spark, self.path(_BASE_EMPTIED)):
            return None
        return read_table(self.spark, self.base, table)

    def observations(self, start=None, end=None) -> DataFrame:
        """Stored observations; with a period, whole days outside it are pruned."""
        df, base = self._stored_observations(), self._base_table(OBSERVATIONS)
        if start is not None and end is not None:
            first, last = as_utc(start), as_utc(end)
            df = df.filter(F.col("event_date").between(F.lit(first.date()), F.lit(last.date())))
            base = base and base.filter(in_period(F.col("time"), first, last))
        df = df.select(*STORED_OBSERVATION_COLUMNS)
        return df.unionByName(base.select(*STORED_OBSERVATION_COLUMNS)) if base else df

    def link_stats(self) -> DataFrame:
        df, base = self._physical(LINK_STATS_TABLE), self._base_table(LINK_STATS_TABLE)
        df = df.select(*LINK_STATS_COLUMNS)
        return df.unionByName(base.select(*LINK_STATS_COLUMNS)) if base else df

    def parts(self) -> DataFrame:
        return self._physical(PARTS)

    # -- writing -------------------------------------------------------------

    def _write(self, table: str, df: DataFrame, load_id: str, replace: bool) -> None:
        schema, partition_cols = _PHYSICAL[table]
        if table == OBSERVATIONS:
            df = df.withColumns({"event_date": utc_date(F.col("time")), "merged_from": F.lit(None)})
            self._written.add(load_id)
        df = df.withColumn("load_id", F.lit(load_id))
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = df.write.partitionBy(*partition_cols)
        if replace:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        # The frame's own session: inside a stream it is the stream's session.
        with _micros_timestamps(df.sparkSession):
            writer.parquet(self.path(table))

    def write_observations(self, rows: DataFrame, load_id: str) -> None:
        """Replace the observations of one load with ``rows`` (stored-observation columns)."""
        self._write(OBSERVATIONS, rows, load_id, replace=True)

    def write_link_stat_parts(self, parts: DataFrame, load_id: str) -> list[int]:
        """Replace one load's partial statistics; return the batch slices they touch.

        Pass partials computed from cached rows: they are evaluated twice, once
        for the write and once for the (few) touched slice numbers.
        """
        parts = parts.withColumn("slice", F.floor(F.col("batch_id") / F.lit(BATCHES_PER_SLICE))).hint("rebalance", "slice")
        self._write(PARTS, parts, load_id, replace=True)
        touched = parts.select("slice").distinct().collect()
        return sorted(int(r["slice"]) for r in touched if r["slice"] is not None)

    def refresh_link_stats(self, slices: list[int]) -> None:
        """Recompute the final link statistics of whole slices from all their partials."""
        if not slices:
            return
        parts = self.parts().filter(F.col("slice").isin(*slices))
        final = merge_link_stat_parts(parts).withColumn(
            "load_id",
            F.concat(
                F.lit("stream-slice="),
                F.floor(F.col("batch_id") / F.lit(BATCHES_PER_SLICE)).cast("string"),
            ),
        )
        final = final.select(*[F.col(f.name).cast(f.dataType) for f in LINK_STATS_PHYSICAL.fields])
        final = final.hint("rebalance", "load_id")
        with _micros_timestamps(final.sparkSession):
            (
                final.write.partitionBy("load_id")
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path(LINK_STATS_TABLE))
            )

    def compact(self, file_size: int = DEFAULT_FILE_SIZE) -> None:
        """Merge the small files of observations that this object wrote, one file a date or one each ``file_size``.

        Call it between micro-batches, from the process that ingests.  Rows,
        and what a retried micro-batch replaces, stay as they are.  Files that
        other processes wrote are left alone.
        """
        own = {folder for folder in self._folders() if folder[1] in self._written}
        loads_of: dict[str, set[str]] = {}
        for day, load in own:
            loads_of.setdefault(day, set()).add(load)
        several = {day for day, loads in loads_of.items() if len(loads) > 1 or self._many_files(day, loads, file_size)}
        if not several:
            return
        self._merges += 1
        name = f"{_MERGED}{self._token}.{self._merges:06d}"
        date = F.coalesce(F.col("event_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        loads = sorted({load for day, load in own if day in several})
        rows = self._stored_observations().where(date.isin(*several) & F.col("load_id").isin(*loads))
        merged = rows.withColumn("merged_from", F.coalesce("merged_from", "load_id")).withColumn("load_id", F.lit(name))
        merged = merged.select(*OBSERVATIONS_PHYSICAL.names).hint("rebalance", "event_date")
        size = _settings(self.spark, spark__sql__adaptive__advisoryPartitionSizeInBytes=str(file_size))
        with _micros_timestamps(self.spark), size:
            merged.write.partitionBy("event_date", "load_id").mode("append").parquet(self.path(OBSERVATIONS))
        self._written.add(name)
        # Merged rows go before single loads, and the latest merge first: so what counts is whole at every moment.
        for day, load in sorted(own, key=lambda folder: (folder[1].startswith(_MERGED), folder[1]), reverse=True):
            if day in several:
                files.remove(self.spark, f"{self.path(OBSERVATIONS)}/event_date={day}/load_id={load}")

    def _many_files(self, day: str, loads: set[str], file_size: int) -> bool:
        """Whether a date's only folder has more files than its size asks for."""
        (load,) = loads
        sizes = files.file_sizes(self.spark, f"{self.path(OBSERVATIONS)}/event_date={day}/load_id={load}")
        return len(sizes) > 1 + sum(sizes) // file_size

    def append(self, table: str, rows: DataFrame, label: str = "append") -> str:
        """Append rows (in the table's own columns) as a new load; return its load id."""
        if table not in REQUIRED_TABLES:
            raise ValueError(f"unknown store table {table!r}")
        load_id = f"{label}-{uuid.uuid4().hex[:12]}"
        self._write(table, rows, load_id, replace=False)
        return load_id

    def upkeep_report(self) -> DataFrame:
        """Per table: its ``rows``, distinct ``batches``, and the ``files`` that hold them."""
        stats = self._physical(LINK_STATS_TABLE)
        stats = stats.select("batch_id", F.col("_metadata.file_path").alias("file")) if stats.inputFiles() else stats.select("batch_id", F.lit("").alias("file"))
        counts = F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches"), F.count_distinct("file").alias("files")
        tables = {OBSERVATIONS: self._stored_observations(), LINK_STATS_TABLE: stats}
        first, second = (rows.agg(*counts).select(F.lit(name).alias("table"), "*") for name, rows in tables.items())
        return first.union(second)

    def load(self, table: str, load_id: str) -> DataFrame:
        """The rows of one load of a table, in the table's columns."""
        columns = STORED_OBSERVATION_COLUMNS if table == OBSERVATIONS else LINK_STATS_COLUMNS
        return self._physical(table).filter(F.col("load_id") == load_id).select(*columns)

    def truncate(self) -> DataFrame:
        """Delete every row of both tables (and the partials); report each table's count.

        A static overwrite with an empty frame clears a table folder; reads
        always name the schema, so the empty tables keep their columns and types.
        Base tables are not touched; the store notes that it no longer holds them.
        """
        if self.base is not None:
            files.make_folder(self.spark, self.path(_BASE_EMPTIED))
        for table in (OBSERVATIONS, LINK_STATS_TABLE, PARTS):
            schema, partition_cols = _PHYSICAL[table]
            empty = self.spark.createDataFrame([], schema)
            (
                empty.write.partitionBy(*partition_cols)
                .mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .parquet(self.path(table))
            )
        counts = [
            self.observations().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(OBSERVATIONS).alias("table"), "rows"
            ),
            self.link_stats().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(LINK_STATS_TABLE).alias("table"), "rows"
            ),
        ]
        out = counts[0].unionByName(counts[1])
        return out.select("table", "rows", (F.col("rows") == 0).alias("is_empty"))

    def inventory(self) -> DataFrame:
        """One row per required table and per other table in the store.

        Columns: ``table``, ``required``, ``present`` (exists and can be
        read) and ``rows`` (0 when absent).
        """
        names = [n for n in files.child_names(self.spark, self.root) if not n.startswith(("_", "."))]
        frames = []
        for name in sorted(set(names) | set(REQUIRED_TABLES)):
            required = name in REQUIRED_TABLES
            table = self._readable(name)
            if table is None:
                counted = self.spark.range(1).select(F.lit(False).alias("present"), F.lit(0).cast("long").alias("rows"))
            else:
                counted = table.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(True).alias("present"), "rows"
                )
            frames.append(
                counted.select(
                    F.lit(name).alias("table"), F.lit(required).alias("required"), "present", "rows"
                )
            )
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def _readable(self, name: str):
        if name in REQUIRED_TABLES:
            if not files.exists(self.spark, self.path(name)) and self._base_table(name) is None:
                return None
            return self.observations() if name == OBSERVATIONS else self.link_stats()
        try:
            df = self.spark.read.parquet(self.path(name))
            df.schema
            return df
        except Exception:
            return None
