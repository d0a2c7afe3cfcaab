"""Which products are bought in the same order.

Every pair of products that an order holds is counted, so a large order makes
many pairs: n products give about n * n / 2. Such orders are cut into parts, and each
combination of two parts is paired by itself, so that no task gets more
than a bounded number of pairs from one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Products of one order that are paired in one go; larger orders are cut into parts.
PRODUCTS_PER_PART = 200


def order_products(items: DataFrame) -> DataFrame:
    """The distinct products of each order, without lines that lack either id."""
    return items.select("order_id", "product_id").dropna().distinct()


def orders_per_product(baskets: DataFrame) -> DataFrame:
    """How many orders hold each product: product_id, orders."""
    return baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs(baskets: DataFrame, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Every pair of products within an order: product_a, product_b, the lesser id first.

    An order of k parts sends each product to the k combinations of its own
    part with any other. Two products meet in exactly one of them.
    """
    large = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_part) \
        .select("order_id", F.ceil(F.col("n") / per_part).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    rows = baskets.join(large, "order_id", "left").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))

    def side(name: str, first: str, second: str) -> DataFrame:
        return rows.select("order_id", F.col(first).alias("part_a"), F.col(second).alias("part_b"),
                           F.col("product_id").alias(name))

    return side("product_a", "own", "other") \
        .join(side("product_b", "other", "own"), ["order_id", "part_a", "part_b"]) \
        .where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def _lift(together: Column, orders: Column, a: Column, b: Column) -> Column:
    return together.cast("double") * orders / (a.cast("double") * b)


def bought_together(baskets: DataFrame, product_orders: DataFrame,
                    per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """How often two products are bought in one order, and how much more often than by chance.

    ``baskets`` comes from ``order_products`` and ``product_orders`` from
    ``orders_per_product``. The latter should be read from a stored table: then Spark can
    split a popular product over several tasks where it joins the pairs. Lift is
    1 if two products meet as often as they would by chance.
    """
    every_order = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = product_pairs(baskets, per_part).groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("orders_together"))
    for name in "ab":
        pairs = pairs.join(product_orders.select(F.col("product_id").alias(f"product_{name}"),
                                                 F.col("orders").alias(f"orders_{name}")),
                           f"product_{name}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", _lift(
        F.col("orders_together"), every_order, F.col("orders_a"), F.col("orders_b")).alias("lift"))
