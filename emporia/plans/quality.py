"""The data-quality suite: not-null, unique, accepted-values and relationship
checks on staging, silver and gold objects, reported one row per check.

Not-null and accepted-values checks of one object share a single
aggregation (one scan); each uniqueness check is one grouped count, the
relationship check one anti join. The whole report is one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.entities import CUSTOMER_SEGMENT_DEFAULT, CUSTOMER_SEGMENTS, ORDER_STATUSES
from emporia.operators import check_relationships, check_unique

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

# (object, column) pairs that must hold no NULL.
NOT_NULL_CHECKS = (
    ("stg_orders", "order_id"), ("stg_orders", "order_status"),
    ("stg_customers", "customer_id"),
    ("stg_order_items", "order_id"), ("stg_order_payments", "order_id"),
    ("stg_products", "product_id"), ("stg_sellers", "seller_id"),
    ("stg_exchange_rates", "rate_date"), ("stg_exchange_rates", "rate"),
    ("silver_orders", "order_id"), ("silver_orders", "order_status"),
    ("silver_orders", "customer_id"),
    ("silver_customers", "customer_id"), ("silver_sellers", "seller_id"),
    ("silver_products", "product_id"),
    ("silver_exchange_rates", "rate_date"), ("silver_exchange_rates", "rate"),
    ("fact_orders", "order_id"), ("fact_orders", "customer_id"),
    ("dim_customers", "customer_id"),
    ("fact_revenue_usd", "order_id"), ("fact_revenue_usd", "total_usd"),
)

# (object, column) pairs whose non-NULL values must not repeat.
UNIQUE_CHECKS = (
    ("silver_orders", "order_id"), ("silver_customers", "customer_id"),
    ("silver_sellers", "seller_id"), ("silver_products", "product_id"),
    ("silver_exchange_rates", "rate_date"),
    ("fact_orders", "order_id"), ("dim_customers", "customer_id"),
    ("fact_revenue_usd", "order_id"),
)

# (object, column, allowed values), compared exactly.
ACCEPTED_VALUE_CHECKS = (
    ("silver_orders", "order_status", ORDER_STATUSES),
    ("dim_customers", "customer_segment",
     tuple(label for _, label in CUSTOMER_SEGMENTS) + (CUSTOMER_SEGMENT_DEFAULT,)),
)

# (child object, column, parent object, parent column).
RELATIONSHIP_CHECKS = (
    ("silver_orders", "customer_id", "silver_customers", "customer_id"),
)

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


def _rows(table: str, pairs: list[tuple[str, str, F.Column]]) -> list:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(check).alias("check_name"), failures.cast("bigint").alias("failures"))
            for col, check, failures in pairs]


def quality_report(objects: Mapping[str, DataFrame]) -> DataFrame:
    """Run every check over ``objects`` (keyed by object name).

    Returns ``table_name, column_name, check_name, failures, passed``; a
    failure never stops the report.
    """
    parts: list[DataFrame] = []
    tables = sorted({t for t, _ in NOT_NULL_CHECKS} | {t for t, _, _ in ACCEPTED_VALUE_CHECKS})
    for table in tables:
        measures = [(col, NOT_NULL, F.count_if(F.col(col).isNull()))
                    for t, col in NOT_NULL_CHECKS if t == table]
        measures += [(col, ACCEPTED_VALUES,
                      F.count_distinct(F.when(~F.col(col).isin(list(values)), F.col(col))))
                     for t, col, values in ACCEPTED_VALUE_CHECKS if t == table]
        one_row = objects[table].agg(F.array(*_rows(table, measures)).alias("checks"))
        parts.append(one_row.select(F.explode("checks").alias("c")).select("c.*"))
    for table, col in UNIQUE_CHECKS:
        repeated = check_unique(objects[table], col)
        parts.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(UNIQUE).alias("check_name"), "failures"))
    for child, col, parent, field in RELATIONSHIP_CHECKS:
        orphans = check_relationships(objects[child], col, objects[parent], field)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(RELATIONSHIPS).alias("check_name"), "failures"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


class QualityCheckFailed(RuntimeError):
    """Raised when a suite run with ``fail_on_error`` finds failures."""


def assert_passed(report_rows: list) -> None:
    """Raise if any collected report row failed."""
    failed = [f"{r['table_name']}.{r['column_name']} {r['check_name']}: {r['failures']}"
              for r in report_rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed("; ".join(failed))
