"""Top-k selection with total, explicit tie-breaks.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps its own best k and only those reach the final merge, so no full sort or
single-partition shuffle of the candidates ever happens.  The rank column is
then numbered over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.filters import is_positive


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a ``rank`` column."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), *columns)


def link_text_order(col: str = "link") -> list[Column]:
    """Links ascending as text, a missing link last."""
    return [F.col(col).asc_nulls_last()]


def fewest(df: DataFrame, measure: str, k: int, columns: Sequence[str], then: Sequence[Column] = ()) -> DataFrame:
    """Smallest ``measure`` first, then links ascending (null last), then ``then``."""
    order = [F.col(measure).asc_nulls_last(), *link_text_order(), *then]
    return top_k(df, order, k, columns)


def most(df: DataFrame, measure: str, k: int, columns: Sequence[str], then: Sequence[Column] = ()) -> DataFrame:
    """Largest ``measure`` first, then links ascending (null last), then ``then``."""
    order = [F.col(measure).desc_nulls_last(), *link_text_order(), *then]
    return top_k(df, order, k, columns)


def moving(df: DataFrame, measure: str = "vspeed") -> DataFrame:
    """Rows whose mean speed is a positive number: stopped, null and NaN rows are out."""
    return df.filter(is_positive(F.col(measure)))


def vehicles_ranked(spans: DataFrame, k: int, longest: bool) -> DataFrame:
    """Vehicles by ``distance`` (null last), then name ascending as text (null last)."""
    distance = F.col("distance").desc_nulls_last() if longest else F.col("distance").asc_nulls_last()
    order = [distance, F.col("name").asc_nulls_last()]
    return top_k(spans, order, k, ["name", "distance"])
