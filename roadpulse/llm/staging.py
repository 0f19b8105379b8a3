"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.tables import new_work_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folders of the tables written here, which are the only ones ever removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not the steps
    before, and gives the next join fresh exchanges that adaptive execution can
    split where a key is hot.  The shuffle files of the steps before are
    removed as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with _setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove staged tables that no later step reads."""
    for table in tables:
        jvm, session = table.sparkSession.sparkContext._jvm, table.sparkSession._jsparkSession
        folder = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(session.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
