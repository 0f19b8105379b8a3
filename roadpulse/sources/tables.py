"""Reading the input tables and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.sources import files

# Known tables and the schema each is read with.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trajectories": schemas.TRAJECTORY,
    "envelopes": schemas.ENVELOPE,
    "observations": schemas.STORED_OBSERVATION,
    "link_stats": schemas.LINK_STATS,
    "links": schemas.LINKS,
    "store_inserts": schemas.STORE_INSERT,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``, with its known columns in their known order.

    ``tables_dir`` can also be the root of a store that a stream writes: its
    observations and link statistics are then the stored ones.
    """
    from roadpulse.sources import store

    if name in store.REQUIRED_TABLES and files.exists(spark, f"{tables_dir.rstrip('/')}/{name}"):
        opened = store.Store(spark, tables_dir)
        return opened.observations() if name == store.OBSERVATIONS else opened.link_stats()
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that must write (exports, stores, stream checkpoints) work under it,
    so every executor and a restarted driver see the same files.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # Named in the configuration only: let DataFrame.checkpoint use it too.
            spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
            )
        # A single-machine session: its own disk is the shared disk.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/roadpulse/{label}-{uuid.uuid4().hex[:12]}"
