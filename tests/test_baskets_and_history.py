"""Product pairs, address periods, returning people and unreadable values, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from emporia.entities import FEED_SCHEMAS
from emporia.plans import baskets, cohorts, history, quarantine, silver


def test_pairs_equal_a_plain_count(spark):
    orders = {"o1": range(60), "o2": range(30, 45), "o3": [1], "o4": [5, 5, 6], None: [7, 8]}
    rows = [(o, f"p{n:03}" if n != 44 else None) for o, products in orders.items() for n in products]
    found = baskets.order_products(spark.createDataFrame(rows, "order_id string, product_id string"))
    got = baskets.bought_together(found, baskets.orders_per_product(found), per_part=7).collect()
    held = {o: {p for q, p in rows if q == o and p} for o in orders if o}
    want = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    sold = Counter(p for products in held.values() for p in products)
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == want and len(got) == len(want)
    for r in got:
        assert (r.orders_a, r.orders_b) == (sold[r.product_a], sold[r.product_b])
        assert abs(r.lift - r.orders_together * 4 / (r.orders_a * r.orders_b)) < 1e-12


def test_an_order_of_thousands_of_products_is_spread_over_parts(spark):
    n = 3000
    found = spark.range(n).select(F.lit("big").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    pairs = baskets.product_pairs(found)
    total, distinct = pairs.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64("*"), 0.02)).first()
    assert total == n * (n - 1) // 2 and abs(distinct / total - 1) < 0.1
    joined = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "part_a" in joined and "part_b" in joined


def test_address_periods(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    rows = [  # made up for the test: customer, city, created, loaded
        ("a", "mogi", 1, 1), ("a", "MOGI", 2, 2), ("a", "lins", 3, 3), ("a", "late", 1, 4), ("a", "mogi", 5, 5),
        ("a", "mogi", 5, 5), ("b", None, 1, 1), ("b", "lins", 2, 2), ("b", "kept", None, 3), ("b", "x", 9, 9),
        (None, "lins", 1, 1)]
    raw = spark.createDataFrame(
        [(c, "u", "01310", city, "SP", created and day(created), "f", day(loaded)) for c, city, created, loaded in rows],
        FEED_SCHEMAS["customer_feed"])
    got = history.address_history(raw)
    found = {(r.customer_id, r.valid_from.day): (r.customer_city, r.valid_to and r.valid_to.day) for r in got.collect()}
    assert found == {("a", 1): ("Mogi", 3), ("a", 3): ("Lins", 5), ("a", 5): ("Mogi", None),
                     ("b", 1): (None, 2), ("b", 2): ("Lins", 3), ("b", 3): ("Kept", None)}
    now = got.where("is_current").select("customer_id", *history.ADDRESS)
    held = silver.silver_model("customers", raw).select(*now.columns)
    assert now.exceptAll(held).count() == held.exceptAll(now).count() == 0
    assert history.address_history(raw.limit(0)).count() == 0


def test_people_with_several_ids_count_once(spark):
    at = lambda month: dt.datetime(2018, month, 28, 12)
    orders = spark.createDataFrame(
        [("o1", "c1", at(1)), ("o2", "c2", at(1)), ("o3", "c2", at(3)), ("o4", "c3", at(1)), ("o5", "c4", at(2)),
         ("o6", None, at(2)), ("o7", "c1", None), ("o8", "c9", at(2))],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", None)],
                                      "customer_id string, customer_unique_id string")
    payments = spark.createDataFrame([("o1", 5), ("o1", 6), ("o3", None), (None, 9)], "order_id string, v int") \
        .selectExpr("order_id", "cast(v as decimal(10,2)) as payment_value")
    got = cohorts.cohort_retention(orders, customers, payments).collect()
    first = dt.date(2018, 1, 1)
    assert sorted(map(tuple, got)) == [(first, 0, 2, 2, 1.0, 11), (first, 2, 2, 1, 0.5, 0)]


def test_only_lost_values_are_listed(spark):
    def row(feed: str, **values):
        schema = FEED_SCHEMAS[feed]
        return spark.createDataFrame([tuple(values.get(c) for c in schema.fieldNames())] * 2, schema)

    orders = row("order_feed", order_purchase_timestamp="02/01/2018 11:00", order_approved_at="NaN",
                 order_delivered_carrier_date=" ", order_estimated_delivery_date="2018-01-02")
    products = row("product_feed", product_id="p", product_weight_g="123456789", product_length_cm="40.0",
                   product_photos_qty="", product_name_lenght="NaN")
    got = quarantine.unreadable_values(orders, products)
    want = [("orders", None, "order_delivered_carrier_date", " "),
            ("orders", None, "order_purchase_timestamp", "02/01/2018 11:00"),
            ("products", "p", "product_weight_g", "123456789")]
    assert Counter(tuple(r)[:4] for r in got.collect()) == Counter(want * 2)
    assert quarantine.unreadable_values(orders.limit(0), products.limit(0)).count() == 0
