"""Reports over the marts and raw tables: segment and tier summaries, daily
USD revenue, latest rates, status domain, previews and load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def sort_by_measure(df: DataFrame, col: str) -> DataFrame:
    """Largest first; NULL first as in a descending SQL sort."""
    return df.orderBy(F.col(col).desc_nulls_first())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return df.limit(n)


def top_k_latest(df: DataFrame, cols: list[str], k: int) -> DataFrame:
    """The ``k`` most recent rows by ``cols`` (each descending)."""
    return df.orderBy(*[F.col(c).desc() for c in cols]).limit(k)


def segment_distribution(dim_customers: DataFrame) -> DataFrame:
    """Customers per spend segment, largest segment first."""
    counts = dim_customers.groupBy("customer_segment") \
        .agg(F.count(F.lit(1)).alias("customer_count"))
    return sort_by_measure(counts, "customer_count")


def tier_revenue(product_performance: DataFrame) -> DataFrame:
    """Products and rounded revenue per tier, highest revenue first."""
    tiers = product_performance.groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.round(F.sum("total_revenue"), 2).cast(DecimalType(30, 2)).alias("total_revenue"))
    return sort_by_measure(tiers, "total_revenue")


def daily_revenue(revenue_usd: DataFrame, days: int = 100) -> DataFrame:
    """Orders and BRL/USD revenue for the ``days`` latest order dates.

    Sums amounts already rounded per order; it does not reconvert a day's
    total. Spark plans the limit as a top-k, so only ``days`` rows per task
    reach the final sort.
    """
    daily = revenue_usd.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("total_brl"), 2).cast(DecimalType(30, 2)).alias("total_brl"),
        F.round(F.sum("total_usd"), 2).cast(DecimalType(38, 2)).alias("total_usd"))
    return daily.orderBy(F.col("order_date").desc()).limit(days)


def latest_rates(rates_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent raw rate rows; reloaded dates appear repeatedly."""
    return top_k_latest(rates_raw, ["rate_date", "_loaded_at"], k)


def order_status_domain(orders: DataFrame) -> DataFrame:
    """Distinct order statuses, compared exactly."""
    return orders.select("order_status").distinct()


def load_reconciliation(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: raw rows landed against rows in its current table."""
    zero = F.lit(0).cast("bigint")
    parts = []
    for entity, (raw, silver) in pairs.items():
        parts.append(raw.agg(F.count(F.lit(1)).alias("raw_rows"))
                     .select(F.lit(entity).alias("entity"), "raw_rows", zero.alias("silver_rows")))
        parts.append(silver.agg(F.count(F.lit(1)).alias("silver_rows"))
                     .select(F.lit(entity).alias("entity"), zero.alias("raw_rows"), "silver_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("entity").agg(F.sum("raw_rows").alias("raw_rows"),
                                     F.sum("silver_rows").alias("silver_rows"))
