"""Aggregations that roll child rows up to their parent's grain.

Rolling up before joining keeps the marts free of fan-out: an order with
three lines and two payments still yields one fact row. Every rollup is a
hash aggregate with a map-side partial step, so a hot key is reduced on
each executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed value, payment count and greatest payment type.

    Kept as the marts define them: ``total_payment_installments`` counts
    payment rows (not instalments) and ``payment_type`` is the
    alphabetically greatest type, so a voucher beats a credit card.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count("payment_sequential").alias("total_payment_installments"),
        F.max("payment_type").alias("payment_type"),
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: line count, summed price and summed freight."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Mean review score per order (an order may have two reviews)."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))


def product_stats(items: DataFrame, review_means: DataFrame) -> DataFrame:
    """Per product: distinct orders, units, revenue, prices, freight, score.

    Kept as the marts define them: ``total_units_sold`` sums line numbers
    (lines 1 to 3 give 6), and the score averages each item row's order
    mean, so an order on three lines weighs three times.
    """
    scored = items.join(review_means, "order_id", "left")
    return scored.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("order_item_id").alias("total_units_sold"),
        F.sum("price").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def customer_order_stats(fact_orders: DataFrame) -> DataFrame:
    """Per customer over the order fact: count, spend, dates, delivery days."""
    return fact_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_payment_value").alias("total_spent"),
        F.avg("total_payment_value").alias("avg_order_value"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.avg("actual_delivery_days").cast("double").alias("avg_delivery_days"),
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The domain of one or more columns."""
    return df.select(*cols).distinct()


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                     count_col: str = "row_count") -> DataFrame:
    """One row per named table with its row count, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
               .select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
