"""The history that current-state tables overwrite: who lived where, and from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.entities import ENTITIES, LOAD_TIME
from emporia.functions import title_case

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def _precedence(columns: list[str]) -> Column:
    """A value that is greatest for the row that the current-customer table would hold.

    Structs compare field by field; the flags make NULL the greatest value.
    """
    return F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c)
                      for c in columns])


def address_history(raw: DataFrame) -> DataFrame:
    """One row per customer and unbroken period at one address, from all landed versions.

    A customer's address at any time is what the current-customer table would
    have held then. A late row that doesn't win opens no period, and neither does an
    address that differs only in the city's letter case; moving back opens
    a new one. Rows without customer_id are left out.

    Versions are first reduced to the best one per customer and load time,
    which Spark begins before the shuffle. However many rows a customer has,
    no more than one per load reaches the task that follows its periods.
    """
    customers = ENTITIES["customers"]
    order = customers.order_columns(raw.columns)
    best = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id", LOAD_TIME) \
        .agg(F.max(_precedence(order)).alias("best"))
    by_time = Window.partitionBy("customer_id").orderBy(LOAD_TIME)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    winner = best.select("customer_id", LOAD_TIME, F.max("best").over(so_far).alias("best"))
    zip_code, city, state = (F.col(f"best.{c}.value") for c in ADDRESS)
    address = F.struct(zip_code.alias("zip"), title_case(city).alias("city"), state.alias("state"))
    states = winner.select("customer_id", LOAD_TIME, address.alias("address"))
    before = F.lag("address").over(by_time)  # an address is never NULL itself, so NULL is no row
    periods = states.withColumn("before", before).where(~F.col("address").eqNullSafe(F.col("before")))
    until = F.lead(LOAD_TIME).over(by_time)
    return periods.withColumn("valid_to", until).select(
        "customer_id", F.col("address.zip").alias(ADDRESS[0]), F.col("address.city").alias(ADDRESS[1]),
        F.col("address.state").alias(ADDRESS[2]), F.col(LOAD_TIME).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))
