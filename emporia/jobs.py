"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns its result as a DataFrame.

Jobs that store tables (silver, gold, raw, landing, stream state) do so in a
fresh folder under the session's ``spark.checkpoint.dir``; nothing is
written next to the source tables. Silver, mart and refresh jobs take a
``root`` folder instead to keep their tables there: a later run then upserts
new rows into the silver tables and replaces the marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.entities import ENTITIES, FEED_SCHEMAS, ORDER_STATUSES
from emporia.operators import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    absent_rows,
    check_unique,
    customer_order_stats as customer_order_stats_op,
    item_rollup as item_rollup_op,
    payment_rollup as payment_rollup_op,
    product_stats as product_stats_op,
    review_rollup as review_rollup_op,
)
from emporia.plans import (
    baskets,
    bronze,
    cohorts,
    delivery_risk,
    gold,
    history,
    incremental,
    quality,
    quarantine,
    reports,
)
from emporia.plans.medallion import BRONZE, ENTITY_ORDER, REVIEW_SCORES, Medallion, now_utc
from emporia.session import new_run_folder
from emporia.streaming import cdc
from emporia.sources import rates, raw
from emporia.sources.feeds import read_feed, read_rate_payloads
from emporia.sources.tables import TableStore


def _medallion(spark: SparkSession, source_dir: str, at: dt.datetime | None = None,
               root: str | None = None) -> Medallion:
    store = TableStore(spark, root or new_run_folder(spark, "medallion"))
    return Medallion(spark, store, source_dir, at)


def _staged(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return bronze.stage(entity, read_feed(spark, source_dir, ENTITIES[entity].feed))


# Bronze: staging views -----------------------------------------------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed customer version, typed."""
    return _staged(spark, source_dir, "customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed order version, milestones parsed leniently."""
    return _staged(spark, source_dir, "orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed order-line version, typed."""
    return _staged(spark, source_dir, "order_items")


def stg_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed payment version, typed."""
    return _staged(spark, source_dir, "order_payments")


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed review version, text untouched."""
    return _staged(spark, source_dir, "order_reviews")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed product version, numbers parsed, names corrected."""
    return _staged(spark, source_dir, "products")


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed seller version, typed."""
    return _staged(spark, source_dir, "sellers")


def stg_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded rate row, load time renamed."""
    return _staged(spark, source_dir, "exchange_rates")


# Silver: full builds, stored in the silver namespace -----------------------

def silver_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current customers, stored."""
    return _medallion(spark, source_dir, root=root).silver("customers")


def silver_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current orders, stored."""
    return _medallion(spark, source_dir, root=root).silver("orders")


def silver_order_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current order lines, stored."""
    return _medallion(spark, source_dir, root=root).silver("order_items")


def silver_order_payments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current payments, stored."""
    return _medallion(spark, source_dir, root=root).silver("order_payments")


def silver_order_reviews(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current reviews, stored."""
    return _medallion(spark, source_dir, root=root).silver("order_reviews")


def silver_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current products, stored."""
    return _medallion(spark, source_dir, root=root).silver("products")


def silver_sellers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current sellers, stored."""
    return _medallion(spark, source_dir, root=root).silver("sellers")


def silver_exchange_rates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily rate table, stored."""
    return _medallion(spark, source_dir, root=root).silver("exchange_rates")


# Rollups over current tables -----------------------------------------------

def payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order payment totals over current payments."""
    return payment_rollup_op(_medallion(spark, source_dir).silver("order_payments"))


def item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order item totals over current order lines."""
    return item_rollup_op(_medallion(spark, source_dir).silver("order_items"))


def review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per order over current reviews."""
    return review_rollup_op(_medallion(spark, source_dir).current("order_reviews", REVIEW_SCORES))


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product sales statistics over current order lines and reviews."""
    m = _medallion(spark, source_dir)
    return product_stats_op(m.silver("order_items"),
                            review_rollup_op(m.current("order_reviews", REVIEW_SCORES)))


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer order statistics over the stored order fact."""
    return customer_order_stats_op(_medallion(spark, source_dir).gold("fact_orders"))


def order_day_rate_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate in force on every purchase date of current orders."""
    m = _medallion(spark, source_dir)
    return gold.order_day_rates(m.current("orders", ["order_purchase_timestamp"]),
                                m.silver("exchange_rates"))


# Gold marts -----------------------------------------------------------------

def fact_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Order fact, stored in the gold namespace."""
    return _medallion(spark, source_dir, root=root).gold("fact_orders")


def dim_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Customer dimension over the stored order fact, stored."""
    return _medallion(spark, source_dir, root=root).gold("dim_customers")


def fact_product_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Product performance mart, stored."""
    return _medallion(spark, source_dir, root=root).gold("fact_product_performance")


def fact_revenue_usd(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delivered-order revenue in BRL and USD, stored."""
    return _medallion(spark, source_dir, root=root).gold("fact_revenue_usd")


def seller_delivery_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delivery measures per current seller, stored in the gold namespace."""
    return _medallion(spark, source_dir, root=root).gold("seller_delivery_performance")


# Reports --------------------------------------------------------------------

def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spend segment."""
    return reports.segment_distribution(_medallion(spark, source_dir).gold("dim_customers"))


def tier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and revenue per performance tier."""
    return reports.tier_revenue(_medallion(spark, source_dir).gold("fact_product_performance"))


def daily_revenue_usd(spark: SparkSession, source_dir: str, days: int = 100) -> DataFrame:
    """Delivered orders and revenue for the latest ``days`` order dates."""
    return reports.daily_revenue(_medallion(spark, source_dir).gold("fact_revenue_usd"), days)


def daily_revenue_usd_last10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue for the ten latest order dates."""
    return daily_revenue_usd(spark, source_dir, 10)


def latest_rates_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most recent raw rate rows."""
    return reports.latest_rates(read_feed(spark, source_dir, "rate_feed"), 10)


def order_status_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct statuses of current orders."""
    return reports.order_status_domain(
        _medallion(spark, source_dir).current("orders", ["order_status"]))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows against current rows, per entity."""
    m = _medallion(spark, source_dir)
    m.build(ENTITY_ORDER, marts=())
    return reports.load_reconciliation({e: (m.raw(e), m.silver(e)) for e in ENTITY_ORDER})


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few staged order rows."""
    return reports.preview(stg_orders(spark, source_dir), n)


# Customers and products over time ------------------------------------------------

def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products found in one order, with how often and how far beyond chance."""
    m = _medallion(spark, source_dir)
    found = baskets.order_products(m.current("order_items", ["order_id", "order_item_id", "product_id"]))
    found = m.store.write(found, "work", "order_products")
    return baskets.bought_together(
        found, m.store.write(baskets.orders_per_product(found), "work", "orders_per_product"))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each customer lived, and from when to when."""
    return history.address_history(read_feed(spark, source_dir, "customer_feed"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who order again, and what they spend, by month since their first order."""
    m = _medallion(spark, source_dir)
    return cohorts.cohort_retention(
        m.current("orders", ["order_id", "customer_id", "order_purchase_timestamp"]),
        m.current("customers", ["customer_id", "customer_unique_id"]),
        m.current("order_payments", ["order_id", "payment_sequential", "payment_value"]))


def late_delivery_risk(spark: SparkSession, source_dir: str,
                       since: dt.datetime = dt.datetime(2018, 7, 1)) -> DataFrame:
    """How likely each order placed from ``since`` on (shop wall time) is to arrive late.

    Learned from the orders placed and delivered before.
    """
    m = _medallion(spark, source_dir)
    features = m.store.write(delivery_risk.order_features(
        m.current("orders", ["order_id", "customer_id", "order_purchase_timestamp",
                             "order_delivered_customer_date", "order_estimated_delivery_date"]),
        m.current("order_items", ["order_id", "order_item_id", "seller_id", "price", "freight_value"]),
        m.current("customers", ["customer_id", "customer_state", "customer_zip_code_prefix"]),
        m.current("sellers", ["seller_id", "seller_state"])), "work", "order_features")
    return delivery_risk.late_risk(features, delivery_risk.fit_risk(features, since), since)


# Checks ---------------------------------------------------------------------

def quarantine_unreadable_values(spark: SparkSession, source_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Order dates and product numbers that staging turns into NULL, stored with their lineage."""
    store = TableStore(spark, root or new_run_folder(spark, "quarantine"))
    found = quarantine.unreadable_values(read_feed(spark, source_dir, "order_feed"),
                                         read_feed(spark, source_dir, "product_feed"))
    return store.write(found, BRONZE, "unreadable_values")


def null_order_status_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order rows lacking a status."""
    return check_not_null(stg_orders(spark, source_dir), "order_status")


def repeated_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids occurring in more than one staged row."""
    return check_unique(stg_customers(spark, source_dir), "customer_id")


def invalid_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses of current orders outside the eight allowed values."""
    orders = _medallion(spark, source_dir).current("orders", ["order_status"])
    return check_accepted_values(orders, "order_status", ORDER_STATUSES)


def orphan_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose customer is not a current customer."""
    m = _medallion(spark, source_dir)
    orphans = check_relationships(m.current("orders", ["order_id", "customer_id"]), "customer_id",
                                  m.current("customers", ["customer_id"]), "customer_id")
    return orphans.select("order_id", "customer_id")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 33 checks over staging, silver and gold objects."""
    return _medallion(spark, source_dir).quality_report()


def refresh_medallion(spark: SparkSession, source_dir: str,
                      at: dt.datetime | None = None, fail_on_error: bool = True,
                      root: str | None = None) -> DataFrame:
    """Full refresh: staging, eight silver tables, four marts, then checks.

    Returns one row per built object with its layer and row count. A failed
    check raises ``QualityCheckFailed`` once the tables are stored, unless
    ``fail_on_error`` is False.
    """
    return _medallion(spark, source_dir, at, root).refresh(fail_on_error=fail_on_error)


# Three runs over growing raw tables: the last one sees every row.
RUN_TIMES = (dt.datetime(2017, 7, 1, tzinfo=dt.timezone.utc),
             dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc),
             dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))


def refresh_lasting_tables(spark: SparkSession, source_dir: str,
                           run_times: Sequence[dt.datetime] = RUN_TIMES,
                           root: str | None = None) -> DataFrame:
    """Refresh the stored silver tables and replace the marts, run after run on one root.

    Each run sees the raw rows loaded by its time. The first one builds the
    silver tables; later ones upsert the rows that changed. Returns per run
    and table the rows it wrote and the rows held afterwards.
    """
    store = TableStore(spark, root or new_run_folder(spark, "lasting"))
    feeds = {e: read_feed(spark, source_dir, ENTITIES[e].feed) for e in ENTITY_ORDER}
    reports = []
    for run, at in enumerate(run_times, 1):
        loaded = {e: incremental.loaded_by(feed, e, at) for e, feed in feeds.items()}
        m = Medallion(spark, store, at=at, raw_reader=loaded.get)
        m.build()
        reports.append(m.written().select(F.lit(run).alias("run"), "*"))
    return reduce(DataFrame.union, reports)


# Incremental refreshes -------------------------------------------------------

def _two_runs(spark: SparkSession, source_dir: str, entity: str,
              cutoff: dt.datetime) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, "incremental"))
    raw = read_feed(spark, source_dir, ENTITIES[entity].feed)
    return incremental.refresh_in_two_runs(store, entity, raw, cutoff)


def silver_customers_incremental(spark: SparkSession, source_dir: str,
                                 cutoff: dt.datetime = incremental.DEFAULT_CUTOFF) -> DataFrame:
    """Customers built at the cut-off, then refreshed past the created_at mark."""
    return _two_runs(spark, source_dir, "customers", cutoff)


def silver_orders_incremental(spark: SparkSession, source_dir: str,
                              cutoff: dt.datetime = incremental.DEFAULT_CUTOFF) -> DataFrame:
    """Orders built at the cut-off, then refreshed past the created_at mark."""
    return _two_runs(spark, source_dir, "orders", cutoff)


def silver_order_items_incremental(spark: SparkSession, source_dir: str,
                                   cutoff: dt.datetime = incremental.DEFAULT_CUTOFF
                                   ) -> DataFrame:
    """Order lines built at the cut-off, then refreshed past the load-time mark."""
    return _two_runs(spark, source_dir, "order_items", cutoff)


def silver_order_payments_incremental(spark: SparkSession, source_dir: str,
                                      cutoff: dt.datetime = incremental.DEFAULT_CUTOFF
                                      ) -> DataFrame:
    """Payments built at the cut-off, then refreshed past the load-time mark."""
    return _two_runs(spark, source_dir, "order_payments", cutoff)


def silver_order_reviews_incremental(spark: SparkSession, source_dir: str,
                                     cutoff: dt.datetime = incremental.DEFAULT_CUTOFF
                                     ) -> DataFrame:
    """Reviews built at the cut-off, then refreshed past the created_at mark."""
    return _two_runs(spark, source_dir, "order_reviews", cutoff)


def silver_products_incremental(spark: SparkSession, source_dir: str,
                                cutoff: dt.datetime = incremental.DEFAULT_CUTOFF) -> DataFrame:
    """Products built at the cut-off, then refreshed past the load-time mark."""
    return _two_runs(spark, source_dir, "products", cutoff)


def silver_sellers_incremental(spark: SparkSession, source_dir: str,
                               cutoff: dt.datetime = incremental.DEFAULT_CUTOFF) -> DataFrame:
    """Sellers built at the cut-off, then refreshed past the load-time mark."""
    return _two_runs(spark, source_dir, "sellers", cutoff)


def silver_exchange_rates_incremental(spark: SparkSession, source_dir: str,
                                      cutoff: dt.datetime = incremental.DEFAULT_CUTOFF
                                      ) -> DataFrame:
    """Daily rates built at the cut-off, then refreshed past the load-time mark."""
    return _two_runs(spark, source_dir, "exchange_rates", cutoff)


def incremental_silver_refresh(spark: SparkSession, source_dir: str,
                               cutoff: dt.datetime = incremental.DEFAULT_CUTOFF,
                               at: dt.datetime | None = None,
                               fail_on_error: bool = True) -> DataFrame:
    """Daily refresh of all eight silver tables, then marts and checks.

    The tables are first built from rows loaded by ``cutoff``; the refresh
    then takes every newer row by each table's high-water mark and upserts
    it. Marts are rebuilt from the refreshed tables and the quality suite
    runs; a failed check raises ``QualityCheckFailed`` after the tables are
    stored, unless ``fail_on_error`` is False. Returns per silver table its
    rows after the first build, after the refresh, and the rows the refresh wrote.
    """
    store = TableStore(spark, new_run_folder(spark, "incremental"))
    at = at or now_utc()
    raws = {e: read_feed(spark, source_dir, ENTITIES[e].feed) for e in ENTITY_ORDER}

    def first_build(entity: str) -> int:
        loaded = incremental.loaded_by(raws[entity], entity, cutoff)
        return incremental.incremental_refresh(store, entity, loaded, cutoff).count()

    def refresh(entity: str) -> DataFrame:
        return incremental.incremental_refresh(store, entity, raws[entity], at)

    with ThreadPoolExecutor(4) as pool:
        first = dict(zip(ENTITY_ORDER, pool.map(first_build, ENTITY_ORDER)))
        refreshed = dict(zip(ENTITY_ORDER, pool.map(refresh, ENTITY_ORDER)))
    m = Medallion(spark, store, at=at, raw_reader=lambda e: raws[e])
    for e in ENTITY_ORDER:
        m.use_silver(e, refreshed[e])
    report = m.quality_report().collect()
    if fail_on_error:
        quality.assert_passed(report)
    return incremental.refresh_summary(store, list(ENTITY_ORDER), first, at)


# Keyed stores: insert-if-absent and schema-following upserts ----------------

# Earliest-row order of the customer feed: load time, file, then the
# remaining columns in table order.
_CUSTOMER_FIRST_ROW_ORDER = ["_stg_load_time", "_stg_file_name", "customer_unique_id",
                             "customer_zip_code_prefix", "customer_city", "customer_state",
                             "created_at"]


def insert_if_absent_customers(spark: SparkSession, source_dir: str,
                               cutoff: dt.datetime = incremental.DEFAULT_CUTOFF) -> DataFrame:
    """A keyed customer store filled from rows loaded by ``cutoff``, then
    given only the customers it does not hold yet from later rows.

    The store is append-only: stored rows are never rewritten.
    """
    columns = ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
               "customer_city", "customer_state", "created_at", "_stg_load_time",
               "_stg_file_name"]
    feed = read_feed(spark, source_dir, "customer_feed").select(*columns)
    path = f"{new_run_folder(spark, 'keyed-store')}/customers"
    before = incremental.loaded_by(feed, "customers", cutoff)
    absent_rows(None, before, ["customer_id"], _CUSTOMER_FIRST_ROW_ORDER).write.parquet(path)
    stored = spark.read.parquet(path)
    after = feed.where(F.col("_stg_load_time") > F.lit(cutoff).cast("timestamp"))
    absent_rows(stored, after, ["customer_id"], _CUSTOMER_FIRST_ROW_ORDER) \
        .write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Rates ----------------------------------------------------------------------

DEFAULT_TODAY = dt.date(2019, 1, 2)


def flatten_rate_payloads(spark: SparkSession, source_dir: str,
                          target: str = "USD") -> DataFrame:
    """Landed rate responses as one row per response, date and currency."""
    flat = rates.rates_json_flatten(read_rate_payloads(spark, source_dir), target)
    return flat.select("fetch_id", "rate_date", "base_currency", "target_currency", "rate")


def _raw_rates_copy(spark: SparkSession, source_dir: str) -> str:
    path = f"{new_run_folder(spark, 'raw')}/exchange_rates"
    read_feed(spark, source_dir, "rate_feed").write.parquet(path)
    return path


def append_fetched_rates(spark: SparkSession, raw_path: str, payloads: DataFrame,
                         today: dt.date, at: dt.datetime | None = None) -> DataFrame:
    """Append rates from landed responses to the raw rate table at ``raw_path``.

    Returns the appended rows; writes nothing when the range is empty.
    """
    raw_rates = spark.read.parquet(raw_path)
    appended = rates.rates_incremental_append(raw_path, raw_rates, payloads, today,
                                              at or now_utc())
    columns = ["rate_date", "base_currency", "target_currency", "rate"]
    if appended is None:
        return rates.rates_to_append(raw_rates, payloads, today).select(*columns)
    return spark.read.parquet(raw_path).where(appended).select(*columns)


def load_exchange_rates(spark: SparkSession, source_dir: str,
                        today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Append rates dated after the raw table's last date through yesterday."""
    raw_path = _raw_rates_copy(spark, source_dir)
    return append_fetched_rates(spark, raw_path, read_rate_payloads(spark, source_dir), today)


def revenue_usd_after_rate_load(spark: SparkSession, source_dir: str,
                                today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Append fetched rates, refresh the rate table, then rebuild USD revenue."""
    raw_path = _raw_rates_copy(spark, source_dir)
    append_fetched_rates(spark, raw_path, read_rate_payloads(spark, source_dir), today)
    store = TableStore(spark, new_run_folder(spark, "medallion"))

    def raw_reader(entity: str) -> DataFrame:
        if entity == "exchange_rates":
            return spark.read.parquet(raw_path)
        return read_feed(spark, source_dir, ENTITIES[entity].feed)

    return Medallion(spark, store, raw_reader=raw_reader).gold("fact_revenue_usd")


# Raw variant tables -----------------------------------------------------------

def raw_record_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack each landed order record into a variant raw table and read it back."""
    feed = read_feed(spark, source_dir, "order_feed")
    fields = ENTITIES["orders"].business_columns
    path = f"{new_run_folder(spark, 'raw')}/orders"
    raw.raw_variant_append(raw.pack_records(feed, fields), path)
    return raw.unpack_records(raw.read_raw(spark, path), FEED_SCHEMAS["order_feed"])


# Change-feed streams ----------------------------------------------------------

def _cdc(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    root = new_run_folder(spark, "cdc")
    store = TableStore(spark, root)
    changes = cdc.read_feed_stream(spark, source_dir, ENTITIES[entity].feed)
    query = cdc.stream_cdc_upsert(spark, changes, entity, store, f"{root}/_checkpoints/{entity}")
    query.awaitTermination()
    return cdc.StateTable(spark, store, entity).current()


def stream_cdc_upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order change feed, streamed, folded into one current row per order."""
    return _cdc(spark, source_dir, "orders")


def stream_cdc_upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer change feed, streamed, folded into one row per customer."""
    return _cdc(spark, source_dir, "customers")


def stream_cdc_upsert_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line change feed, streamed, folded into one row per line."""
    return _cdc(spark, source_dir, "order_items")


def stream_cdc_upsert_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment change feed, streamed, folded into one row per payment."""
    return _cdc(spark, source_dir, "order_payments")


def stream_cdc_upsert_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review change feed, streamed, folded into one row per review id."""
    return _cdc(spark, source_dir, "order_reviews")


def stream_cdc_upsert_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product change feed, streamed, folded into one typed row per product."""
    return _cdc(spark, source_dir, "products")


def stream_cdc_upsert_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller change feed, streamed, folded into one row per seller."""
    return _cdc(spark, source_dir, "sellers")


__all__ = [name for name, value in list(globals().items())
           if callable(value) and getattr(value, "__module__", None) == __name__
           and not name.startswith("_")]
