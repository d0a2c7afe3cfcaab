"""Gold: the four business marts, rebuilt in full from silver.

Children (items, payments, reviews) are rolled up to the parent's grain
before any join, so no join fans out. The two ``order_id`` rollups are
joined to orders first, where all three sides share one partitioning; the
customer lookup follows. Adaptive execution splits a skewed key on the
preserved side of these left joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from emporia.entities import (
    CUSTOMER_SEGMENT_DEFAULT,
    CUSTOMER_SEGMENTS,
    GOLD_LOADED_AT,
    PRODUCT_TIER_DEFAULT,
    PRODUCT_TIERS,
)
from emporia.functions import (
    audit_stamp,
    convert_currency,
    date_of,
    day_diff,
    null_default,
    round_measure,
    threshold_tier,
)
from emporia.operators import (
    asof_join,
    customer_order_stats,
    item_rollup,
    left_join_lookup,
    left_join_rollups,
    payment_rollup,
    product_stats,
    review_rollup,
)

FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "customer_city", "customer_state", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
    "order_estimated_delivery_date", "actual_delivery_days", "estimated_delivery_days",
    "total_items", "total_price", "total_freight", "total_payment_value", "payment_type",
    "total_payment_installments",
]


def fact_orders(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                items: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per order of any status with place, delivery days and totals.

    Day counts are calendar days from purchase to actual and to estimated
    delivery. Orders without items, payments or a known customer keep NULLs.
    """
    rolled = left_join_rollups(orders, [item_rollup(items), payment_rollup(payments)],
                               "order_id")
    enriched = left_join_lookup(rolled, customers, "customer_id",
                                ["customer_city", "customer_state"])
    return enriched.select(
        *[c for c in FACT_ORDERS_COLUMNS[:9]],
        day_diff("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("actual_delivery_days"),
        day_diff("order_purchase_timestamp", "order_estimated_delivery_date")
        .alias("estimated_delivery_days"),
        *FACT_ORDERS_COLUMNS[11:],
        audit_stamp(at).alias(GOLD_LOADED_AT),
    )


def dim_customers(customers: DataFrame, fact_orders_table: DataFrame,
                  at: dt.datetime | None = None) -> DataFrame:
    """One row per customer with order measures and a spend segment.

    Customers without orders get zeros and NULL dates; the segment is taken
    from spend before that default (at least 1000 is High, at least 500 Mid).
    """
    stats = customer_order_stats(fact_orders_table)
    joined = left_join_rollups(customers, [stats], "customer_id")
    return joined.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        null_default("total_orders", 0).cast("bigint").alias("total_orders"),
        null_default("total_spent", F.lit(0).cast(DecimalType(30, 2))).alias("total_spent"),
        null_default("avg_order_value", F.lit(0).cast(DecimalType(24, 6)))
        .alias("avg_order_value"),
        "first_order_date", "last_order_date",
        null_default("avg_delivery_days", 0.0).alias("avg_delivery_days"),
        threshold_tier("total_spent", CUSTOMER_SEGMENTS, CUSTOMER_SEGMENT_DEFAULT)
        .alias("customer_segment"),
        audit_stamp(at).alias(GOLD_LOADED_AT),
    )


def fact_product_performance(products: DataFrame, items: DataFrame, reviews: DataFrame,
                             at: dt.datetime | None = None) -> DataFrame:
    """One row per product with sales measures and a revenue tier.

    Unsold products keep NULL measures and fall in the lowest tier.
    """
    stats = product_stats(items, review_rollup(reviews))
    joined = left_join_rollups(
        products.select("product_id", "product_category_name", "product_weight_g"), [stats],
        "product_id")
    return joined.select(
        "product_id", "product_category_name", "product_weight_g", "total_orders",
        "total_units_sold", "total_revenue", "avg_price", "total_freight",
        round_measure("avg_review_score", 2).alias("avg_review_score"),
        threshold_tier("total_revenue", PRODUCT_TIERS, PRODUCT_TIER_DEFAULT)
        .alias("performance_tier"),
        audit_stamp(at).alias(GOLD_LOADED_AT),
    )


def seller_delivery_performance(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                                at: dt.datetime | None = None) -> DataFrame:
    """One row per seller with orders shipped, share delivered late and days to the carrier.

    An order counts once for each seller on its lines. It is late if delivered
    on a later date than estimated; orders lacking a date are left out of the
    measure that needs it. Sellers without shipped orders have 0 and NULLs.
    """
    late = date_of("order_delivered_customer_date") > date_of("order_estimated_delivery_date")
    shipped = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", late.cast("int").alias("late"),
        day_diff("order_purchase_timestamp", "order_delivered_carrier_date").alias("days"))
    stats = items.select("seller_id", "order_id").distinct().join(shipped, "order_id") \
        .groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders_shipped"),
                                  F.avg("late").alias("late_share"),
                                  F.avg("days").alias("avg_days_to_carrier"))
    return left_join_rollups(sellers, [stats], "seller_id").select(
        "seller_id", "seller_city", "seller_state",
        null_default("orders_shipped", 0).cast("bigint").alias("orders_shipped"),
        "late_share", "avg_days_to_carrier", audit_stamp(at).alias(GOLD_LOADED_AT))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered`` and that have a purchase time."""
    return orders.where((F.col("order_status") == "delivered")
                        & F.col("order_purchase_timestamp").isNotNull())


def order_day_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """For each distinct purchase date, the rate in force that day.

    Weekends and holidays take the previous business day's rate, dates after
    the last rate take the last one, and no date takes a later rate.
    """
    days = orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .select(date_of("order_purchase_timestamp").alias("order_date")).distinct()
    return asof_join(days, rates, "order_date", "rate_date", ("rate",)) \
        .select("order_date", "rate_date", "rate")


def fact_revenue_usd(orders: DataFrame, payments: DataFrame, rates: DataFrame,
                     at: dt.datetime | None = None) -> DataFrame:
    """Delivered-order revenue in BRL and in USD at the purchase day's rate.

    Orders without a payment total are left out; an order dated before the
    first rate keeps a NULL rate and USD amount. The USD amount multiplies
    the BRL total by the rate taken to six places, exactly, rounded to cents.
    """
    totals = payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_brl")) \
        .where(F.col("total_brl").isNotNull())
    delivered = delivered_orders(orders).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        date_of("order_purchase_timestamp").alias("order_date"))
    paid = delivered.join(totals, "order_id", "inner")
    converted = asof_join(paid, rates, "order_date", "rate_date", ("rate",))
    return converted.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_date",
        "total_brl", F.col("rate").alias("brl_to_usd"),
        convert_currency("total_brl", "rate").alias("total_usd"),
        audit_stamp(at).alias(GOLD_LOADED_AT),
    )
