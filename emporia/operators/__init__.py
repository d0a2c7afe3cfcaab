"""Reusable DataFrame operators: dedup, upsert, incremental filters,
as-of join, rollups and data-quality checks."""

from emporia.operators.asof import asof_join, daily_calendar
from emporia.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from emporia.operators.dedup import first_per_key, latest_per_key
from emporia.operators.joins import left_join_lookup, left_join_rollups
from emporia.operators.incremental import incremental_by_event_time, incremental_by_load_time
from emporia.operators.rollups import (
    customer_order_stats,
    distinct_values,
    item_rollup,
    payment_rollup,
    product_stats,
    review_rollup,
    table_row_counts,
)
from emporia.operators.upsert import absent_rows, insert_if_absent, merge_upsert, sync_and_upsert, sync_columns

__all__ = [
    "absent_rows",
    "asof_join",
    "check_accepted_values",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "customer_order_stats",
    "daily_calendar",
    "distinct_values",
    "first_per_key",
    "incremental_by_event_time",
    "incremental_by_load_time",
    "insert_if_absent",
    "item_rollup",
    "left_join_lookup",
    "left_join_rollups",
    "latest_per_key",
    "merge_upsert",
    "payment_rollup",
    "product_stats",
    "review_rollup",
    "sync_and_upsert",
    "sync_columns",
    "table_row_counts",
]
