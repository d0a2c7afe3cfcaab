"""Bronze: typed staging views over the raw tables.

One output row per raw row: repeated rows, old versions and NULL keys all
stay. Only orders (milestone texts) and products (numbers as text, two
misspelt column names) are re-typed; every other column passes through with
its value unchanged. Views are lazy: Catalyst inlines them into whatever
reads them and prunes the columns that reader does not need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.entities import FILE_NAME, LOAD_TIME
from emporia.functions import safe_number, safe_timestamp, safe_whole_number

ORDER_MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Product columns parsed from text: whole counts (source name, staged name)
# and two-place measures.
PRODUCT_COUNTS = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
)
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")

_LINEAGE = (FILE_NAME, LOAD_TIME)


def _passthrough(*cols: str) -> Callable[[DataFrame], DataFrame]:
    def stage(raw: DataFrame) -> DataFrame:
        return raw.select(*cols, *_LINEAGE)
    return stage


stg_customers = _passthrough("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                             "customer_city", "customer_state", "created_at")
stg_customers.__doc__ = "Every landed customer version, typed, with file and load time."

stg_order_items = _passthrough("order_id", "order_item_id", "product_id", "seller_id",
                               "shipping_limit_date", "price", "freight_value")
stg_order_items.__doc__ = "Every landed order-line version, typed, with file and load time."

stg_order_payments = _passthrough("order_id", "payment_sequential", "payment_type",
                                  "payment_installments", "payment_value")
stg_order_payments.__doc__ = "Every landed payment version, typed, with file and load time."

stg_order_reviews = _passthrough("review_id", "order_id", "review_score", "review_comment_title",
                                 "review_comment_message", "review_creation_date",
                                 "review_answer_timestamp", "created_at")
stg_order_reviews.__doc__ = "Every landed review version; text keeps its exact characters."

stg_sellers = _passthrough("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
stg_sellers.__doc__ = "Every landed seller version, typed, with file and load time."


def order_columns(raw: DataFrame) -> list:
    """Order columns with the five milestones parsed to wall-time timestamps."""
    return ["order_id", "customer_id", "order_status",
            *[safe_timestamp(c).alias(c) for c in ORDER_MILESTONES], "created_at"]


def stg_orders(raw: DataFrame) -> DataFrame:
    """Every landed order version, milestone texts leniently parsed.

    Text that is not an ISO day with an optional time and offset becomes
    NULL (never an error); the offset is dropped and the wall time kept.
    """
    return raw.select(*order_columns(raw), *_LINEAGE)


def product_columns() -> list:
    """Product columns with counts and measures parsed and names corrected."""
    counts = [safe_whole_number(src).alias(dst) for src, dst in PRODUCT_COUNTS]
    measures = [safe_number(c, 10, 2).alias(c) for c in PRODUCT_MEASURES]
    return ["product_id", "product_category_name", *counts, *measures]


def stg_products(raw: DataFrame) -> DataFrame:
    """Every landed product version with numeric text parsed.

    Counts round half away from zero to whole numbers (``40.5`` gives 41);
    measures round to two places; ``NaN``, empty text or a value too large
    for ``decimal(10,2)`` becomes NULL.
    """
    return raw.select(*product_columns(), *_LINEAGE)


def stg_exchange_rates(raw: DataFrame) -> DataFrame:
    """Every loaded rate row, with the load time renamed to ``_stg_load_time``."""
    return raw.select("rate_date", "base_currency", "target_currency", "rate",
                      F.col("_loaded_at").alias(LOAD_TIME))


STAGING: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": stg_customers,
    "orders": stg_orders,
    "order_items": stg_order_items,
    "order_payments": stg_order_payments,
    "order_reviews": stg_order_reviews,
    "products": stg_products,
    "sellers": stg_sellers,
    "exchange_rates": stg_exchange_rates,
}


def stage(entity: str, raw: DataFrame) -> DataFrame:
    """The staging view of one entity's raw table."""
    return STAGING[entity](raw)

