"""Incremental silver refreshes driven by high-water marks.

A daily run takes only the raw rows past the stored table's mark, keeps the
latest per key and upserts them. ``refresh_in_two_runs`` replays history as
two such runs around a cut-off: a first build over the rows loaded by then,
stamped with the cut-off, and one incremental run over everything, the way
a table built on the cut-off day would be refreshed later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.entities import ENTITIES, SILVER_LOADED_AT
from emporia.plans.medallion import now_utc
from emporia.plans.silver import refreshed, silver_table
from emporia.sources.tables import TableStore

# Default cut-off between the first build and the incremental run.
DEFAULT_CUTOFF = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def raw_load_time(entity: str) -> str:
    """The raw table's load-time column."""
    return "_loaded_at" if entity == "exchange_rates" else "_stg_load_time"


def loaded_by(raw: DataFrame, entity: str, cutoff: dt.datetime) -> DataFrame:
    """Raw rows already loaded at ``cutoff`` (on or before it)."""
    return raw.where(F.col(raw_load_time(entity)) <= F.lit(cutoff).cast("timestamp"))


def incremental_refresh(store: TableStore, entity: str, raw: DataFrame,
                        at: dt.datetime | None = None) -> DataFrame:
    """One daily run: upsert rows past the stored mark (a full build if the
    table does not exist yet), writing only the changed rows unless they are many."""
    return refreshed(store, entity, raw, at or now_utc())


def refresh_in_two_runs(store: TableStore, entity: str, raw: DataFrame,
                        cutoff: dt.datetime = DEFAULT_CUTOFF,
                        at: dt.datetime | None = None) -> DataFrame:
    """First build over rows loaded by ``cutoff`` (stamped ``cutoff``), then
    an incremental run over all rows stamped ``at`` (the clock by default)."""
    if entity not in ENTITIES:
        raise KeyError(entity)
    incremental_refresh(store, entity, loaded_by(raw, entity, cutoff), cutoff)
    return incremental_refresh(store, entity, raw, at or now_utc())


def refresh_summary(store: TableStore, entities: list[str], first: dict[str, int],
                    at: dt.datetime) -> DataFrame:
    """Per table: rows after the first build, after the refresh, and rows the
    refresh wrote (stamped ``at``)."""
    parts = []
    stamp = F.lit(at).cast("timestamp")
    for entity in entities:
        table = silver_table(store, entity).read()
        parts.append(table.agg(
            F.count(F.lit(1)).alias("rows_after_refresh"),
            F.count_if(F.col(SILVER_LOADED_AT) == stamp).alias("rows_refreshed"))
            .select(F.lit(f"silver_{entity}").alias("table_name"),
                    F.lit(first[entity]).cast("bigint").alias("rows_after_first_run"),
                    "rows_after_refresh", "rows_refreshed"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
