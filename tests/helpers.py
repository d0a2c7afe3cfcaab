"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_bag(rows, drop: tuple[int, ...] = ()):
    """Rows as a sorted list of normalised tuples, without the given positions."""
    out = [tuple(normalise(v) for i, v in enumerate(r) if i not in drop) for r in rows]
    return sorted(out, key=_sort_key)
