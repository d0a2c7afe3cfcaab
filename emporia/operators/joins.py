"""Enrichment joins that keep every row of the fact or parent side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def left_join_lookup(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Many-to-one enrichment that keeps facts without a match (NULLs).

    ``dim`` must hold one row per key; only ``columns`` of it are attached.
    """
    keys = [key] if isinstance(key, str) else list(key)
    lookup = dim if columns is None else dim.select(*keys, *columns)
    return fact.join(lookup, keys, "left")


def left_join_rollups(parent: DataFrame, rollups: Sequence[DataFrame],
                      key: str | Sequence[str]) -> DataFrame:
    """Attach children already aggregated to the parent's grain.

    Each rollup holds one row per key, so nothing fans out and childless
    parents stay. Rollups sharing the key are joined one after another on
    the same partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = parent
    for rollup in rollups:
        out = out.join(rollup, keys, "left")
    return out
