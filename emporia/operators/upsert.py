"""Keyed merges into current-state tables: upsert, insert-if-absent, column sync.

All three are pure DataFrame functions: they return the new table contents
and leave storing them to ``emporia.sources.tables``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str],
              null_safe: bool = True) -> Column:
    """Join condition on the keys; NULL matches NULL when ``null_safe``."""
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def _without_keys_of(target: DataFrame, other: DataFrame, keys: Sequence[str],
                     null_safe: bool) -> DataFrame:
    key_rows = other.select(*keys)
    if not null_safe:
        return target.join(key_rows, list(keys), "left_anti")
    return target.join(key_rows, key_match(target, key_rows, keys), "left_anti")


def merge_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                 null_safe: bool = True) -> DataFrame:
    """Type-1 upsert: rows of ``updates`` replace target rows with equal keys,
    the rest are added, and no target row is deleted.

    ``updates`` must hold one row per key. With ``null_safe`` a NULL key part
    matches NULL, so a row keyed on NULL is replaced rather than added twice.
    The first run (``target`` is None) is the updates themselves.
    """
    if target is None:
        return updates
    kept = _without_keys_of(target, updates, keys, null_safe)
    return kept.unionByName(updates.select(*target.columns))


def absent_rows(target: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                order_by: Sequence[str]) -> DataFrame:
    """The rows an insert-if-absent adds: for each key not yet stored, the
    first incoming row by ``order_by`` (ascending, NULL smallest).

    Rows with a NULL key part are never stored.
    """
    from emporia.operators.dedup import first_per_key

    has_key = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        has_key = has_key & F.col(k).isNotNull()
    first = first_per_key(rows.where(has_key), keys, order_by)
    if target is None:
        return first
    return _without_keys_of(first, target, keys, null_safe=False)


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str]) -> DataFrame:
    """Add only keys not yet stored: stored rows win, then the first
    incoming row per key by ``order_by``."""
    new = absent_rows(target, rows, keys, order_by)
    if target is None:
        return new
    return target.unionByName(new.select(*target.columns))


def sync_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Give the stored rows the batch's columns before an upsert.

    A column new in the batch is NULL in stored rows, a column the batch
    lacks is dropped, and a column whose type changed is cast to the batch's
    type. The result has the batch's columns in the batch's order.
    """
    stored = set(target.columns)
    cols = []
    for field in updates.schema.fields:
        if field.name in stored:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def sync_and_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                    null_safe: bool = True) -> DataFrame:
    """Adopt the batch's column set, then upsert by key."""
    if target is None:
        return updates
    return merge_upsert(sync_columns(target, updates), updates, keys, null_safe)
