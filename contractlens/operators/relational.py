"""Relational helpers that pin down semantics Spark leaves open.

Only what fixes a meaning lives here: NULL ordering and ties. Everything else is
a plain DataFrame call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(*cols: str) -> list[Column]:
    """Ascending sort keys with NULL last (NULL counts as the greatest)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc_first(*cols: str) -> list[Column]:
    """Descending sort keys with NULL first (NULL counts as the greatest)."""
    return [F.col(c).desc_nulls_first() for c in cols]


def top_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each group of `keys`; tied rows all stay.

    A dense rank filtered to 1 is planned with a partial window group limit
    before the shuffle, so each task forwards only its own leaders and a hot
    group arrives small."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
