"""Silver: one current row per key, built in full or refreshed incrementally.

Every model follows one pattern, parameterised by ``emporia.entities``:
filter to new rows (incremental runs only), drop rows without a key (where
the entity says so), keep the latest version per key, clean it, stamp
``_silver_loaded_at`` and upsert into the stored table (``refreshed``).

The latest version is chosen over the landed (raw) values; cleaning, such as
parsing milestones or title-casing a city, happens after the choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.entities import BY_EVENT_TIME, ENTITIES, SILVER_LOADED_AT, Entity
from emporia.functions import audit_stamp, safe_timestamp, title_case
from emporia.operators import (
    incremental_by_event_time,
    incremental_by_load_time,
    latest_per_key,
)
from emporia.plans.bronze import ORDER_MILESTONES, product_columns, stg_exchange_rates
from emporia.sources.keyed import KeyedTable
from emporia.sources.tables import TableStore

SILVER = "silver"


def _has_keys(entity: Entity):
    cond = F.col(entity.keys[0]).isNotNull()
    for k in entity.keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def cleaned_columns(entity: Entity) -> list:
    """The cleaning projection of an entity's chosen rows: its business
    columns, re-typed or tidied where the entity needs it."""
    name = entity.name
    if name == "customers":
        return ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                title_case("customer_city").alias("customer_city"), "customer_state",
                "created_at"]
    if name == "sellers":
        return ["seller_id", "seller_zip_code_prefix",
                title_case("seller_city").alias("seller_city"), "seller_state"]
    if name == "orders":
        return ["order_id", "customer_id", "order_status",
                *[safe_timestamp(c).alias(c) for c in ORDER_MILESTONES], "created_at"]
    if name == "products":
        return product_columns()
    if name == "exchange_rates":
        return ["rate_date", "base_currency", "target_currency", "rate"]
    return list(entity.business_columns)


def current_columns(entity: Entity, latest: DataFrame) -> DataFrame:
    """The cleaned business columns of chosen rows (no lineage columns)."""
    return latest.select(*cleaned_columns(entity))


def new_rows(entity: Entity, rows: DataFrame, target: DataFrame | None) -> DataFrame:
    """Rows an incremental run takes, by the entity's high-water mark."""
    if entity.incremental == BY_EVENT_TIME:
        return incremental_by_event_time(rows, target, "created_at")
    return incremental_by_load_time(rows, target)


def rows_taken(entity: Entity, raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The raw rows a run takes: keyed (where required) and past the mark."""
    rows = stg_exchange_rates(raw) if entity.name == "exchange_rates" else raw
    if entity.drop_null_keys:
        rows = rows.where(_has_keys(entity))
    return new_rows(entity, rows, target)


def latest_versions(entity: Entity, raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Latest landed row per key among the rows this run takes (uncleaned)."""
    rows = rows_taken(entity, raw, target)
    return latest_per_key(rows, entity.keys, entity.order_columns(rows.columns))


def silver_model(entity: Entity | str, raw: DataFrame, at: dt.datetime | None = None,
                 stored: DataFrame | None = None) -> DataFrame:
    """The rows a run writes: the latest version per key, cleaned and stamped.

    ``stored=None`` is a first, full build over every raw row. Otherwise only
    rows past the high-water mark of the stored rows are taken.
    """
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    latest = latest_versions(entity, raw, stored)
    return current_columns(entity, latest).withColumn(SILVER_LOADED_AT, audit_stamp(at))


def silver_table(store: TableStore, entity: Entity | str) -> KeyedTable:
    """The stored silver table. Composite keys that may hold NULLs match NULL to NULL."""
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    return KeyedTable(store, SILVER, entity.name, entity.keys, null_safe=not entity.drop_null_keys)


def refreshed(store: TableStore, entity: Entity | str, raw: DataFrame,
              at: dt.datetime | None = None) -> DataFrame:
    """Bring the stored silver table up to date and return its current rows.

    A first run builds it in full. Later ones write only rows that are new by
    the high-water mark, or a new base if these are many; they replace stored rows
    with their keys or are added, nothing is deleted, and changed columns carry over.
    """
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    table = silver_table(store, entity)
    mark = "created_at" if entity.incremental == BY_EVENT_TIME else SILVER_LOADED_AT
    marks = table.stored_values(mark)
    new = 0 if marks is None else rows_taken(entity, raw, marks).count()
    return table.upsert(silver_model(entity, raw, at, marks), new)


def current_values(entity: Entity | str, raw: DataFrame, columns: list[str]) -> DataFrame:
    """Some cleaned columns (under their landed names) of the current rows, not stored.

    Rows that tie up to the last wanted column have equal values in all wanted
    ones. Later columns therefore can't change the result and are never read.
    """
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    rows = rows_taken(entity, raw)
    order = entity.order_columns(rows.columns)
    needed = max((order.index(c) + 1 for c in columns if c not in entity.keys), default=0)
    latest = latest_per_key(rows, entity.keys, order[:needed]) if needed \
        else rows.dropDuplicates(list(entity.keys))
    return current_columns(entity, latest).select(*columns)
