"""Collapse change history to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the newest row per key; NULL key parts group together.

    ``order_by`` columns are compared in turn, each descending with NULL
    greatest, so a version lacking its ordering value wins. Spark plans the
    rank filter as a partial top-1 before the shuffle and a final one after
    it, so a key with many versions sends at most one row per map task
    across the network.
    """
    return _ranked(df, keys, [F.col(c).desc_nulls_first() for c in order_by])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the earliest row per key: ascending, NULL smallest."""
    return _ranked(df, keys, [F.col(c).asc_nulls_first() for c in order_by])
