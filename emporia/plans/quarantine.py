"""Landed values that staging cannot read, kept with their lineage so that they can be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.entities import FILE_NAME, LOAD_TIME
from emporia.functions import safe_number, safe_timestamp, safe_whole_number
from emporia.plans.bronze import ORDER_MILESTONES, PRODUCT_COUNTS, PRODUCT_MEASURES

# Texts that say that nothing was recorded.
NOTHING_RECORDED = ("", "NaN")


def _unreadable(raw: DataFrame, entity: str, key: str, parsed: dict[str, Column]) -> DataFrame:
    """One row per row of ``raw`` and column whose text is lost when parsed."""
    values = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*NOTHING_RECORDED) & value.isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, value in parsed.items()])
    return raw.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"),
                      F.explode(F.array_compact(values)).alias("found"), FILE_NAME, LOAD_TIME) \
        .select("entity", "record_id", "found.*", FILE_NAME, LOAD_TIME)


def unreadable_values(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order date and product number that is there as text but NULL in staging.

    Repeated rows and rows without an id count like any other. Each feed is read once.
    """
    dates = {c: safe_timestamp(c) for c in ORDER_MILESTONES}
    numbers = {c: safe_whole_number(c) for c, _ in PRODUCT_COUNTS}
    numbers |= {c: safe_number(c, 10, 2) for c in PRODUCT_MEASURES}
    return _unreadable(orders, "orders", "order_id", dates) \
        .union(_unreadable(products, "products", "product_id", numbers))
