"""High-water-mark filters for incremental refreshes.

The mark is read from the stored table as an uncorrelated scalar subquery,
so the filter stays part of one lazy plan and is pushed to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Floor used when the stored table is empty, so that an existing but empty
# table still loads everything instead of nothing.
MARK_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def _mark(target: DataFrame, column: str):
    return target.agg(F.coalesce(F.max(column), F.lit(MARK_FLOOR).cast("timestamp"))).scalar()


def incremental_by_event_time(source: DataFrame, target: DataFrame | None,
                              column: str = "created_at") -> DataFrame:
    """Rows whose event time is strictly above the stored maximum.

    Late rows, rows equal to the mark and updates that kept their event time
    are left out by design; a NULL event time never passes. On a first run
    (no target) every row passes.
    """
    if target is None:
        return source
    return source.where(F.col(column) > _mark(target, column))


def incremental_by_load_time(source: DataFrame, target: DataFrame | None,
                             load_column: str = "_stg_load_time",
                             mark_column: str = "_silver_loaded_at") -> DataFrame:
    """Rows loaded strictly after the stored table's last load time."""
    if target is None:
        return source
    return source.where(F.col(load_column) > _mark(target, mark_column))
