"""Jobs over the smallest table set against SQL stating what they compute."""

from __future__ import annotations

import pytest

from emporia import jobs
from emporia.plans import reference_sql as sql
from tests.helpers import as_bag


def _refresh_despite_failed_checks(spark, source_dir):
    return jobs.refresh_medallion(spark, source_dir, fail_on_error=False)


CASES = [
    (jobs.stg_customers, sql.STAGED_CUSTOMERS),
    (jobs.stg_orders, sql.STAGED_ORDERS),
    (jobs.stg_order_items, sql.STAGED_ORDER_ITEMS),
    (jobs.stg_order_payments, sql.STAGED_ORDER_PAYMENTS),
    (jobs.stg_order_reviews, sql.STAGED_ORDER_REVIEWS),
    (jobs.stg_products, sql.STAGED_PRODUCTS),
    (jobs.stg_sellers, sql.STAGED_SELLERS),
    (jobs.stg_exchange_rates, sql.STAGED_EXCHANGE_RATES),
    (jobs.payment_rollup, sql.PAYMENT_TOTALS_PER_ORDER),
    (jobs.item_rollup, sql.ITEM_TOTALS_PER_ORDER),
    (jobs.review_rollup, sql.REVIEW_MEAN_PER_ORDER),
    (jobs.product_stats, sql.SALES_PER_PRODUCT),
    (jobs.customer_order_stats, sql.ORDER_STATS_PER_CUSTOMER),
    (jobs.order_day_rate_asof, sql.RATE_IN_FORCE_PER_ORDER_DAY),
    (jobs.segment_distribution, sql.CUSTOMERS_PER_SEGMENT),
    (jobs.tier_revenue, sql.REVENUE_PER_TIER),
    (jobs.daily_revenue_usd, sql.LATEST_DAILY_REVENUE),
    (jobs.daily_revenue_usd_last10, sql.LATEST_TEN_DAYS_REVENUE),
    (jobs.latest_rates_top10, sql.LATEST_RAW_RATES),
    (jobs.order_status_domain, sql.CURRENT_ORDER_STATUSES),
    (jobs.load_reconciliation, sql.RAW_AGAINST_CURRENT_ROWS),
    (jobs.null_order_status_rows, sql.STAGED_ORDERS_WITHOUT_STATUS),
    (jobs.repeated_customer_ids, sql.REPEATED_STAGED_CUSTOMER_IDS),
    (jobs.invalid_order_status, sql.UNKNOWN_ORDER_STATUSES),
    (jobs.orphan_order_customers, sql.ORDERS_WITHOUT_CUSTOMER),
    (jobs.insert_if_absent_customers, sql.CUSTOMER_STORE_AFTER_INSERTS),
    (jobs.quality_report, sql.QUALITY_SUITE_RESULTS),
    (_refresh_despite_failed_checks, sql.OBJECT_ROW_COUNTS),
    (jobs.products_bought_together, sql.PRODUCT_PAIRS),
    (jobs.customer_address_history, sql.CUSTOMER_ADDRESS_PERIODS),
    (jobs.customer_cohort_retention, sql.PEOPLE_BY_MONTHS_SINCE_FIRST_ORDER),
    (jobs.quarantine_unreadable_values, sql.UNREADABLE_DATES_AND_NUMBERS),
    (jobs.flatten_rate_payloads, sql.RATES_PER_RESPONSE_AND_DAY),
    (jobs.load_exchange_rates, sql.RATES_TO_APPEND),
    (jobs.raw_record_pack, sql.UNPACKED_ORDER_RECORDS),
    (jobs.stream_cdc_upsert_orders, sql.CURRENT_ORDERS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_order_items, sql.CURRENT_ORDER_ITEMS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_order_payments, sql.CURRENT_PAYMENTS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_order_reviews, sql.CURRENT_REVIEWS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_products, sql.CURRENT_PRODUCTS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_customers, sql.CURRENT_CUSTOMERS_WITH_LINEAGE),
    (jobs.stream_cdc_upsert_sellers, sql.CURRENT_SELLERS_WITH_LINEAGE),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, query):
    got = job(spark, small_dir)
    want = duck.execute(query)
    assert got.columns == [d[0] for d in want.description]
    assert as_bag(got.collect()) == as_bag(want.fetchall())


def _without_lineage(query: str) -> str:
    return f"SELECT * EXCLUDE (_stg_load_time, _stg_file_name) FROM ({query})"


# (job, SQL, job columns left out): the run-time stamp is never comparable.
PARTIAL_CASES = [
    (jobs.silver_orders, _without_lineage(sql.CURRENT_ORDERS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.silver_order_items, _without_lineage(sql.CURRENT_ORDER_ITEMS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.silver_order_payments, _without_lineage(sql.CURRENT_PAYMENTS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.silver_order_reviews, _without_lineage(sql.CURRENT_REVIEWS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.silver_products, _without_lineage(sql.CURRENT_PRODUCTS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.silver_exchange_rates,
     "SELECT rate_date, base_currency, target_currency, rate FROM ("
     + sql._latest("rate_feed", "rate_date",
                   ["_loaded_at", "base_currency", "target_currency", "rate"]) + ")",
     ["_silver_loaded_at"]),
    (jobs.silver_sellers, _without_lineage(sql.CURRENT_SELLERS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.fact_orders, sql.ORDER_FACT_ROWS, ["_gold_loaded_at"]),
    (jobs.dim_customers, sql.CUSTOMER_DIMENSION_ROWS, ["_gold_loaded_at"]),
    (jobs.silver_customers, _without_lineage(sql.CURRENT_CUSTOMERS_WITH_LINEAGE),
     ["_silver_loaded_at"]),
    (jobs.fact_product_performance, sql.PRODUCT_PERFORMANCE_ROWS, ["_gold_loaded_at"]),
    (jobs.fact_revenue_usd, sql.DELIVERED_REVENUE_ROWS, ["_gold_loaded_at"]),
    (jobs.revenue_usd_after_rate_load, sql.REVENUE_AFTER_RATE_LOAD_ROWS, ["_gold_loaded_at"]),
    (jobs.silver_orders_incremental, sql.ORDERS_AFTER_TWO_RUNS, ["_silver_loaded_at"]),
]


@pytest.mark.parametrize("job,query,dropped", PARTIAL_CASES,
                         ids=[c[0].__name__ for c in PARTIAL_CASES])
def test_job_matches_sql_on_comparable_columns(spark, small_dir, duck, job, query, dropped):
    got = job(spark, small_dir).drop(*dropped)
    want = duck.execute(query)
    assert got.columns == [d[0] for d in want.description]
    assert as_bag(got.collect()) == as_bag(want.fetchall())
