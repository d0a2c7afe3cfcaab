"""End-to-end refresh and the quality suite."""

from __future__ import annotations

import datetime as dt

from emporia import jobs
from emporia.plans import quality
from emporia.plans.medallion import Medallion
from emporia.sources.tables import TableStore
from tests.helpers import as_bag

AT = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)


def test_refresh_lists_twenty_objects_and_reruns_identically(spark, small_dir, scratch_dir):
    first = Medallion(spark, TableStore(spark, f"{scratch_dir}/a"), small_dir, AT)
    summary = first.refresh(fail_on_error=False).collect()
    assert len(summary) == 20
    assert {r["layer"] for r in summary} == {"bronze", "silver", "gold"}
    second = Medallion(spark, TableStore(spark, f"{scratch_dir}/b"), small_dir, AT)
    second.refresh(fail_on_error=False).collect()
    for mart in ["fact_orders", "dim_customers", "fact_product_performance",
                 "fact_revenue_usd"]:
        assert as_bag(first.gold(mart).collect()) == as_bag(second.gold(mart).collect()), mart


def test_quality_report_has_33_checks_and_counts_failures(spark, small_dir, duck):
    rows = jobs.quality_report(spark, small_dir).collect()
    assert len(rows) == 33
    by_check = {(r["table_name"], r["column_name"], r["check_name"]): r for r in rows}
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    null_status = duck.execute("SELECT count(*) FROM order_feed WHERE order_status IS NULL")
    assert by_check[("stg_orders", "order_status", "not_null")]["failures"] == \
        null_status.fetchone()[0]
    assert by_check[("silver_orders", "order_id", "unique")]["failures"] == 0


def test_quality_report_finds_planted_defects(spark):
    # made up for the test: objects with one defect per check kind
    def frame(cols, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))

    objects = {}
    needed = {}
    for table, col in quality.NOT_NULL_CHECKS + quality.UNIQUE_CHECKS:
        needed.setdefault(table, set()).add(col)
    for table, col, _ in quality.ACCEPTED_VALUE_CHECKS:
        needed.setdefault(table, set()).add(col)
    for table, cols in needed.items():
        cols = sorted(cols)
        objects[table] = frame(cols, [tuple("ok" for _ in cols)])
    objects["silver_orders"] = frame(
        ["order_id", "order_status", "customer_id"],
        [("o1", "delivered", "c1"), ("o1", "lost", None), (None, "shipped", "c404")])
    objects["silver_customers"] = frame(["customer_id"], [("c1",)])
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in quality.quality_report(objects).collect()}
    assert report[("silver_orders", "order_id", "unique")] == 1
    assert report[("silver_orders", "order_id", "not_null")] == 1
    assert report[("silver_orders", "order_status", "accepted_values")] == 1
    assert report[("silver_orders", "customer_id", "relationships")] == 1
    assert report[("silver_orders", "customer_id", "not_null")] == 1
