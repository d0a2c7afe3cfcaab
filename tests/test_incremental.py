"""Incremental refreshes: high-water marks, keyed upserts, invariants."""

from __future__ import annotations

import datetime as dt

from emporia.entities import ENTITIES
from emporia.plans import incremental, silver
from emporia.sources.feeds import read_feed
from emporia.sources.tables import TableStore
from tests.helpers import as_bag

AT2 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _business(df):
    return df.drop("_silver_loaded_at")


def test_load_time_refresh_equals_full_build(spark, small_dir, scratch_dir):
    for entity in ["order_items", "order_payments", "products", "sellers", "exchange_rates"]:
        raw = read_feed(spark, small_dir, ENTITIES[entity].feed)
        store = TableStore(spark, f"{scratch_dir}/{entity}")
        refreshed = incremental.refresh_in_two_runs(store, entity, raw, at=AT2)
        full = silver.silver_model(entity, raw, AT2)
        assert as_bag(_business(refreshed).collect()) == as_bag(_business(full).collect()), entity


def test_refresh_stamps_rows_by_run(spark, small_dir, scratch_dir):
    raw = read_feed(spark, small_dir, "order_feed")
    store = TableStore(spark, scratch_dir)
    out = incremental.refresh_in_two_runs(store, "orders", raw, at=AT2)
    stamps = {r[0] for r in out.select("_silver_loaded_at").distinct().collect()}
    assert stamps <= {dt.datetime(2018, 1, 1), dt.datetime(2026, 1, 1)}
    assert out.count() == out.select("order_id").distinct().count()


def test_event_time_refresh_drops_rows_at_or_below_the_mark(spark, scratch_dir):
    utc = dt.timezone.utc
    rows = [("a", dt.datetime(2017, 12, 1, tzinfo=utc), dt.datetime(2017, 12, 1, tzinfo=utc), "x1"),
            ("a", dt.datetime(2017, 12, 1, tzinfo=utc), dt.datetime(2018, 2, 1, tzinfo=utc), "x2"),
            ("b", dt.datetime(2018, 2, 1, tzinfo=utc), dt.datetime(2018, 2, 2, tzinfo=utc), "y1")]
    # made up for the test: two customers, one moved without a new created_at
    raw = spark.createDataFrame(
        [(k, "u", "01310", city, "SP", created, f"customers/{k}.parquet", loaded)
         for k, created, loaded, city in rows],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, created_at timestamp, "
        "_stg_file_name string, _stg_load_time timestamp")
    store = TableStore(spark, scratch_dir)
    out = incremental.refresh_in_two_runs(store, "customers", raw, at=AT2)
    got = {r["customer_id"]: r["customer_city"] for r in out.collect()}
    assert got == {"a": "X1", "b": "Y1"}
