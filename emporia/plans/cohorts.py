"""How many people come back after their first order, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per month of first order and month since in which some of these people ordered.

    A person may have several customer ids. Orders without a purchase time, a
    known customer or a person are left out. Orders are summed up per customer
    and month before they meet the customers, so that neither a customer nor a
    person with very many orders ends up in one task.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    month = F.trunc("order_purchase_timestamp", "month")
    spent = F.sum(F.coalesce("paid", F.lit(0))).alias("spent")
    per_customer = orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .join(paid, "order_id", "left").groupBy("customer_id", month.alias("month")).agg(spent)
    people = customers.where(F.col("customer_unique_id").isNotNull())
    per_person = per_customer.join(people, "customer_id").groupBy("customer_unique_id", "month") \
        .agg(F.sum("spent").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = per_person.withColumn("cohort_month", first) \
        .groupBy("cohort_month", since.alias("month_number")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    # everyone is active in the month of their first order
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("spent").cast("decimal(20,2)").alias("total_spent"))
