"""Dense global row numbers in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by ``orderBy`` (which
samples the keys, so even one hot leading key is split on the later keys),
tagged with ``monotonically_increasing_id`` (partition id in the upper bits,
position in the partition in the lower 33), and cut from their lineage with a
reliable checkpoint so the sampled ranges cannot change.  Per-partition row
counts, one row per partition, give each partition its starting number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.sources.tables import shared_dir

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], column: str = "index") -> DataFrame:
    """``df`` with ``column`` set to each row's 0-based position in ``order``.

    Needs a checkpoint directory on the session (``spark.checkpoint.dir``).
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per partition of ``tagged``: bounded by the partition count.
    numbered = tagged.join(F.broadcast(starts), part == F.col("_part"))
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    cols = [c for c in df.columns]
    return numbered.select(
        *[
            (F.col("_start") + position).cast("long").alias(c) if c == column else F.col(c)
            for c in cols
        ]
    )
