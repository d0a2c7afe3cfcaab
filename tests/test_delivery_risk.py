"""Late-delivery risk on orders made up for the test: tight estimates come late, whatever happens later."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from emporia.plans.delivery_risk import fit_risk, late_risk, order_features

SINCE = dt.datetime(2018, 7, 1)


def _features(spark, n: int, later: int = 0):
    rng = random.Random(5)
    orders, items = [], []
    for i in range(n):
        placed = dt.datetime(2018, 1, 1) + dt.timedelta(hours=i * 8000 // n)
        allowed, took = rng.randrange(5, 20), rng.randrange(6, 14)
        if placed >= SINCE:
            took += later
        customer = None if i % 50 == 0 else f"c{i % 9}"
        estimated = None if i % 40 == 3 else placed + dt.timedelta(days=allowed)
        orders.append((f"o{i}", customer, placed, placed + dt.timedelta(days=took), estimated))
        if i % 30:
            items.append((f"o{i}", f"s{i % 4}", rng.randrange(1, 90), None if i % 7 == 0 else 5))
    return order_features(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
                              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
        spark.createDataFrame(items, "order_id string, seller_id string, price int, freight_value int"),
        spark.createDataFrame([(f"c{i}", "SP" if i % 2 else None, "1310") for i in range(7)],
                              "customer_id string, customer_state string, customer_zip_code_prefix string"),
        spark.createDataFrame([("s0", "SP"), ("s1", "rj")], "seller_id string, seller_state string"))


def test_late_orders_get_higher_risks(spark):
    features = _features(spark, 2400).cache()
    scored = late_risk(features, fit_risk(features, SINCE), SINCE).cache()
    assert scored.count() == features.where(F.col("placed") >= F.lit(SINCE)).count() > 900
    assert scored.where("late_risk is null or late_risk < 0 or late_risk > 1").count() == 0
    late, punctual = ([r.late_risk for r in scored.where(F.col("was_late") == x).collect()] for x in (True, False))
    ordered = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert ordered >= 0.7 * len(late) * len(punctual)


def test_what_happens_after_the_purchase_changes_no_risk(spark):
    found = []
    for later in (0, 30):
        features = _features(spark, 400, later)
        scored = late_risk(features, fit_risk(features, SINCE), SINCE)
        found.append({r.order_id: round(r.late_risk, 9) for r in scored.collect()})
    assert found[0] == found[1]


def test_without_delivered_orders_every_risk_is_even(spark):
    features = _features(spark, 40)
    early = dt.datetime(2017, 1, 1)
    scored = late_risk(features, fit_risk(features, early), early).collect()
    assert len(scored) == 40 and {r.late_risk for r in scored} == {0.5}
