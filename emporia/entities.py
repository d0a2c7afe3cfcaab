"""Entity specifications: raw feed schemas, keys and the latest-row rule.

One table of specifications drives every staging view, silver model,
incremental refresh and change-data stream, so the eight entities differ
only in data, not in code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_TIME = "_stg_load_time"
FILE_NAME = "_stg_file_name"
SILVER_LOADED_AT = "_silver_loaded_at"
GOLD_LOADED_AT = "_gold_loaded_at"

# Incremental strategies: rows newer than the stored maximum of their own
# event time, or rows loaded after the stored silver load time.
BY_EVENT_TIME = "event_time"
BY_LOAD_TIME = "load_time"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_TS = TimestampType()
_STR = StringType()
_MONEY = DecimalType(10, 2)

FEED_SCHEMAS: dict[str, StructType] = {
    "order_feed": _schema(
        ("order_id", _STR), ("customer_id", _STR), ("order_status", _STR),
        ("order_purchase_timestamp", _STR), ("order_approved_at", _STR),
        ("order_delivered_carrier_date", _STR), ("order_delivered_customer_date", _STR),
        ("order_estimated_delivery_date", _STR), ("created_at", _TS),
        (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "order_item_feed": _schema(
        ("order_id", _STR), ("order_item_id", LongType()), ("product_id", _STR),
        ("seller_id", _STR), ("shipping_limit_date", _TS), ("price", _MONEY),
        ("freight_value", _MONEY), (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "payment_feed": _schema(
        ("order_id", _STR), ("payment_sequential", LongType()), ("payment_type", _STR),
        ("payment_installments", LongType()), ("payment_value", _MONEY),
        (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "review_feed": _schema(
        ("review_id", _STR), ("order_id", _STR), ("review_score", LongType()),
        ("review_comment_title", _STR), ("review_comment_message", _STR),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
        ("created_at", _TS), (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "customer_feed": _schema(
        ("customer_id", _STR), ("customer_unique_id", _STR),
        ("customer_zip_code_prefix", _STR), ("customer_city", _STR),
        ("customer_state", _STR), ("created_at", _TS), (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "product_feed": _schema(
        ("product_id", _STR), ("product_category_name", _STR),
        ("product_name_lenght", _STR), ("product_description_lenght", _STR),
        ("product_photos_qty", _STR), ("product_weight_g", _STR),
        ("product_length_cm", _STR), ("product_height_cm", _STR),
        ("product_width_cm", _STR), (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "seller_feed": _schema(
        ("seller_id", _STR), ("seller_zip_code_prefix", _STR), ("seller_city", _STR),
        ("seller_state", _STR), (FILE_NAME, _STR), (LOAD_TIME, _TS)),
    "rate_feed": _schema(
        ("rate_date", DateType()), ("base_currency", _STR), ("target_currency", _STR),
        ("rate", DoubleType()), ("_loaded_at", _TS)),
}

RATE_PAYLOAD_SCHEMA = _schema(
    ("fetch_id", LongType()), ("fetched_at", _TS), ("payload", _STR))


@dataclass(frozen=True)
class Entity:
    """How one source entity becomes its current-state (silver) table.

    ``latest_by`` lists the columns that decide which version of a key is
    current, most significant first; the remaining feed columns, in table
    order, break any tie that is left. Every comparison is descending with
    NULL greatest.
    """

    name: str
    feed: str
    keys: tuple[str, ...]
    latest_by: tuple[str, ...]
    drop_null_keys: bool
    incremental: str
    landing_folder: str | None

    @property
    def business_columns(self) -> list[str]:
        """Feed columns without the staging lineage columns."""
        return [f.name for f in FEED_SCHEMAS[self.feed].fields
                if f.name not in (FILE_NAME, LOAD_TIME, "_loaded_at")]

    def order_columns(self, columns: list[str]) -> list[str]:
        """The full latest-row ordering over a frame's columns."""
        rest = [c for c in columns if c not in self.latest_by and c not in self.keys]
        return list(self.latest_by) + rest


_BY_EVENT = ("created_at", LOAD_TIME, FILE_NAME)
_BY_LOAD = (LOAD_TIME, FILE_NAME)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (
        Entity("customers", "customer_feed", ("customer_id",), _BY_EVENT, True,
               BY_EVENT_TIME, "customers"),
        Entity("orders", "order_feed", ("order_id",), _BY_EVENT, True,
               BY_EVENT_TIME, "orders"),
        Entity("order_items", "order_item_feed", ("order_id", "order_item_id"), _BY_LOAD,
               False, BY_LOAD_TIME, "order_items"),
        Entity("order_payments", "payment_feed", ("order_id", "payment_sequential"),
               _BY_LOAD, False, BY_LOAD_TIME, "order_payments"),
        Entity("order_reviews", "review_feed", ("review_id",), _BY_EVENT, True,
               BY_EVENT_TIME, "order_reviews"),
        Entity("products", "product_feed", ("product_id",), _BY_LOAD, True,
               BY_LOAD_TIME, "products"),
        Entity("sellers", "seller_feed", ("seller_id",), _BY_LOAD, True,
               BY_LOAD_TIME, "sellers"),
        Entity("exchange_rates", "rate_feed", ("rate_date",), (LOAD_TIME,), False,
               BY_LOAD_TIME, None),
    )
}

# Entities that arrive as landed change-feed files, by landing folder.
LANDED_ENTITIES = [e for e in ENTITIES.values() if e.landing_folder]

# The eight order statuses a current order may carry.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

# Customer spend segments and product revenue tiers: (lower bound, label),
# highest first, and the label for everything below.
CUSTOMER_SEGMENTS = ((1000, "High Value"), (500, "Mid Value"))
CUSTOMER_SEGMENT_DEFAULT = "Low Value"
PRODUCT_TIERS = ((10000, "Top Performer"), (5000, "Mid Performer"))
PRODUCT_TIER_DEFAULT = "Low Performer"
