"""Marts on hand-built silver rows: fan-out, defaults, tiers and filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.plans import gold

AT = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
ORDERS = ("order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz, created_at timestamp")
CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
             "customer_city string, customer_state string, created_at timestamp")
PAYMENTS = ("order_id string, payment_sequential long, payment_type string, "
            "payment_installments long, payment_value decimal(10,2)")
ITEMS = ("order_id string, order_item_id long, product_id string, seller_id string, "
         "shipping_limit_date timestamp, price decimal(10,2), freight_value decimal(10,2)")


def _order(oid, cid, status, day):
    ts = dt.datetime(2018, 1, day, 12) if day else None
    delivered = dt.datetime(2018, 1, day + 5, 8) if day else None
    return (oid, cid, status, ts, None, None, delivered, delivered, None)


def test_fact_orders_one_row_per_order_without_fan_out(spark):
    orders = spark.createDataFrame([_order("o1", "c1", "delivered", 1),
                                    _order("o2", "c9", "shipped", 2)], ORDERS)
    customers = spark.createDataFrame([("c1", "u1", "01310", "São Paulo", "SP", None)], CUSTOMERS)
    payments = spark.createDataFrame([("o1", 1, "credit_card", 6, Decimal("80.00")),
                                      ("o1", 2, "voucher", 1, Decimal("20.00"))], PAYMENTS)
    items = spark.createDataFrame([("o1", n, "p", "s", None, Decimal("10.00"), Decimal("1.00"))
                                   for n in (1, 2, 3)], ITEMS)
    rows = {r["order_id"]: r for r in gold.fact_orders(orders, customers, payments, items,
                                                        AT).collect()}
    assert len(rows) == 2
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1["total_items"], o1["total_price"], o1["total_payment_value"],
            o1["payment_type"], o1["total_payment_installments"]) == (
        3, Decimal("30.00"), Decimal("100.00"), "voucher", 2)
    assert (o1["customer_city"], o1["actual_delivery_days"]) == ("São Paulo", 5)
    assert (o2["total_items"], o2["total_payment_value"], o2["customer_city"]) == (None, None, None)


def test_dim_customers_segments_and_defaults(spark):
    customers = spark.createDataFrame([(f"c{i}", None, None, None, None, None) for i in range(5)],
                                      CUSTOMERS)
    spend = ["1000.00", "999.99", "500.00", "499.99"]
    fact = spark.createDataFrame(
        [(f"o{i}", f"c{i}", dt.datetime(2018, 1, 1), Decimal(v), 3) for i, v in enumerate(spend)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
        "total_payment_value decimal(20,2), actual_delivery_days int")
    rows = {r["customer_id"]: r for r in gold.dim_customers(customers, fact, AT).collect()}
    assert [rows[f"c{i}"]["customer_segment"] for i in range(5)] == [
        "High Value", "Mid Value", "Mid Value", "Low Value", "Low Value"]
    c4 = rows["c4"]
    assert (c4["total_orders"], c4["total_spent"], c4["avg_delivery_days"],
            c4["first_order_date"]) == (0, Decimal("0.00"), 0.0, None)


def test_fact_product_performance_tiers_and_unsold(spark):
    products = spark.createDataFrame(
        [(p, "cat", None, None, None, Decimal("1.00"), None, None, None) for p in "abcd"],
        "product_id string, product_category_name string, product_name_length long, "
        "product_description_length long, product_photos_qty long, product_weight_g decimal(10,2), "
        "product_length_cm decimal(10,2), product_height_cm decimal(10,2), "
        "product_width_cm decimal(10,2)")
    items = spark.createDataFrame(
        [(f"o{p}", 1, p, "s", None, Decimal(v), Decimal("0.00"))
         for p, v in [("a", "10000.00"), ("b", "5000.00"), ("c", "4999.99")]], ITEMS)
    reviews = spark.createDataFrame([("r", "oa", 5)], "review_id string, order_id string, "
                                                     "review_score long")
    rows = {r["product_id"]: r for r in
            gold.fact_product_performance(products, items, reviews, AT).collect()}
    assert [rows[p]["performance_tier"] for p in "abcd"] == [
        "Top Performer", "Mid Performer", "Low Performer", "Low Performer"]
    assert (rows["d"]["total_revenue"], rows["a"]["avg_review_score"]) == (None, 5.0)


def test_fact_revenue_usd_filters_and_converts(spark):
    orders = spark.createDataFrame([
        _order("shipped", "c", "shipped", 5), _order("unpaid", "c", "delivered", 5),
        _order("no_time", "c", "delivered", None), _order("ok", "c", "delivered", 6),
        _order("early", "c", "delivered", 1), _order("caps", "c", "DELIVERED", 6)], ORDERS)
    payments = spark.createDataFrame(
        [(o, 1, "boleto", 1, Decimal("3.35")) for o in ["shipped", "no_time", "ok", "early",
                                                          "caps"]], PAYMENTS)
    rates = spark.createDataFrame([(dt.date(2018, 1, 5), "BRL", "USD", 0.3)],
                                  "rate_date date, base_currency string, target_currency string, "
                                  "rate double")
    rows = {r["order_id"]: r for r in gold.fact_revenue_usd(orders, payments, rates, AT).collect()}
    assert set(rows) == {"ok", "early"}
    assert (rows["ok"]["brl_to_usd"], rows["ok"]["total_usd"]) == (0.3, Decimal("1.01"))
    assert (rows["early"]["brl_to_usd"], rows["early"]["total_usd"]) == (None, None)


def test_seller_delivery_counts_an_order_once_and_keeps_idle_sellers(spark):
    sellers = spark.createDataFrame([(s, "1", "x", "SP") for s in ("s1", "s2", "s3")],
                                    "seller_id string, seller_zip_code_prefix string, "
                                    "seller_city string, seller_state string")
    items = spark.createDataFrame([(o, n, "p", s, None, None, None) for o, n, s in [
        ("o1", 1, "s1"), ("o1", 2, "s1"), ("o1", 3, "s2"), ("o2", 1, "s1"), ("o3", 1, "s3"),
        (None, 1, "s3"), ("o1", 4, None)]], ITEMS)
    day = lambda n, hour=12: dt.datetime(2018, 1, n, hour)
    orders = spark.createDataFrame([
        ("o1", "c", "delivered", day(1, 23), None, day(2, 1), day(9), day(8, 23), None),
        ("o2", "c", "delivered", day(1), None, day(4), day(8, 23), day(8, 1), None),
        ("o3", "c", "created", day(1), None, None, None, day(8), None)], ORDERS)
    rows = gold.seller_delivery_performance(sellers, items, orders, AT).drop("_gold_loaded_at")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("s1", "x", "SP", 2, 0.5, 2.0), ("s2", "x", "SP", 1, 1.0, 1.0),
        ("s3", "x", "SP", 0, None, None)]
