"""Operators on small hand-built rows, including NULLs and repeated keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporia.operators import (
    asof_join,
    check_accepted_values,
    check_relationships,
    check_unique,
    incremental_by_event_time,
    insert_if_absent,
    latest_per_key,
    merge_upsert,
    payment_rollup,
    product_stats,
    review_rollup,
    sync_and_upsert,
)

UTC = dt.timezone.utc


def test_latest_per_key_puts_null_first_and_breaks_ties(spark):
    rows = [("k", dt.datetime(2018, 1, 1, 9, tzinfo=UTC), "a"),
            ("k", dt.datetime(2018, 1, 1, 10, tzinfo=UTC), "b"),
            ("k", None, "c"),
            ("j", dt.datetime(2018, 1, 1, 9, tzinfo=UTC), "x"),
            ("j", dt.datetime(2018, 1, 1, 9, tzinfo=UTC), "y"),
            (None, None, "n1"), (None, None, "n2")]
    df = spark.createDataFrame(rows, "k string, t timestamp, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    assert got == {"k": "c", "j": "y", None: "n2"}


def test_merge_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", 1), ("c", 5)], "k string, v int")
    updates = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int")
    assert sorted(merge_upsert(target, updates, ["k"]).collect()) == [
        ("a", 2), ("b", 3), ("c", 5)]


def test_merge_upsert_matches_null_key_parts(spark):
    target = spark.createDataFrame([(None, 1, "old"), ("o", None, "old")],
                                   "o string, n long, v string")
    updates = spark.createDataFrame([(None, 1, "new"), ("o", None, "new")],
                                    "o string, n long, v string")
    got = merge_upsert(target, updates, ["o", "n"], null_safe=True).collect()
    assert sorted(r["v"] for r in got) == ["new", "new"]


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    rows = spark.createDataFrame([("a", 2), ("b", 4), ("b", 3), (None, 9)], "k string, v int")
    got = insert_if_absent(target, rows, ["k"], ["v"]).collect()
    assert sorted(got) == [("a", 1), ("b", 3)]


def test_sync_and_upsert_adopts_the_batch_columns(spark):
    target = spark.createDataFrame([("a", 1, "y1"), ("b", 2, "y2")], "k string, v int, y string")
    batch = spark.createDataFrame([("a", 10, "x1")], "k string, v long, x string")
    out = sync_and_upsert(target, batch, ["k"])
    assert out.columns == ["k", "v", "x"]
    assert out.schema["v"].dataType.simpleString() == "bigint"
    assert sorted(out.collect()) == [("a", 10, "x1"), ("b", 2, None)]


def test_incremental_by_event_time_is_strict(spark):
    def t(h, m):
        return dt.datetime(2018, 1, 1, h, m, tzinfo=UTC)

    target = spark.createDataFrame([("s", t(10, 0))], "k string, created_at timestamp")
    source = spark.createDataFrame([("a", t(9, 59)), ("b", t(10, 0)), ("c", t(10, 1)),
                                    ("d", None)], "k string, created_at timestamp")
    assert [r["k"] for r in incremental_by_event_time(source, target).collect()] == ["c"]
    assert incremental_by_event_time(source, None).count() == 4


def test_asof_join_takes_previous_business_day(spark):
    rates = spark.createDataFrame([(dt.date(2018, 1, 5), 0.30), (dt.date(2018, 1, 8), 0.31)],
                                  "rate_date date, rate double")
    days = [dt.date(2018, 1, 4), dt.date(2018, 1, 5), dt.date(2018, 1, 7),
            dt.date(2018, 1, 8), dt.date(2018, 1, 10), None]
    left = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    got = {r["i"]: r["rate"] for r in asof_join(left, rates, "d").collect()}
    assert [got[i] for i in range(6)] == [None, 0.30, 0.30, 0.31, 0.31, None]


def test_asof_join_plans_a_broadcast_hash_join(spark):
    rates = spark.createDataFrame([(dt.date(2018, 1, 5), 0.30)], "rate_date date, rate double")
    left = spark.range(10).select(F.lit(dt.date(2018, 1, 6)).alias("d"))
    plan = asof_join(left, rates, "d")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_payment_rollup_counts_rows_and_takes_greatest_type(spark):
    df = spark.createDataFrame([("o", 1, "credit_card", Decimal("80.00")),
                                ("o", 2, "voucher", Decimal("20.00"))],
                               "order_id string, payment_sequential long, payment_type string, "
                               "payment_value decimal(10,2)")
    row = payment_rollup(df).collect()[0]
    assert (row["total_payment_value"], row["total_payment_installments"],
            row["payment_type"]) == (Decimal("100.00"), 2, "voucher")


def test_product_stats_weighs_order_means_per_line(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", Decimal("10.00"), Decimal("1.00")),
         ("o1", 2, "p", Decimal("10.00"), Decimal("1.00")),
         ("o1", 3, "p", Decimal("10.00"), Decimal("1.00")),
         ("o2", 1, "p", Decimal("10.00"), Decimal("1.00"))],
        "order_id string, order_item_id long, product_id string, price decimal(10,2), "
        "freight_value decimal(10,2)")
    reviews = spark.createDataFrame([("o1", 5), ("o1", 3), ("o2", 1)],
                                    "order_id string, review_score long")
    row = product_stats(items, review_rollup(reviews)).collect()[0]
    assert (row["total_orders"], row["total_units_sold"], row["avg_review_score"]) == (2, 7, 3.25)


def test_checks_report_one_failure_each(spark):
    df = spark.createDataFrame([("a", "lost"), ("a", None), (None, "delivered"),
                                (None, None)], "k string, status string")
    assert check_unique(df, "k").count() == 1
    assert check_accepted_values(df, "status", ["delivered"]).count() == 1
    parents = spark.createDataFrame([("b",)], "k string")
    child = spark.createDataFrame([("orphan",), (None,), ("b",)], "k string")
    assert check_relationships(child, "k", parents, "k").count() == 1
