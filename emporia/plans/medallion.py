"""The whole job: raw tables through staging and silver to the marts, then
the quality suite.

``Medallion`` builds each object once per run and stores silver and gold
tables in a ``TableStore`` (silver and gold namespaces). Marts read the
stored silver tables, and ``dim_customers`` reads the stored
``fact_orders``, so no plan recomputes another table's lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.entities import ENTITIES, GOLD_LOADED_AT, SILVER_LOADED_AT
from emporia.operators import table_row_counts
from emporia.plans import bronze, gold, quality, silver
from emporia.sources.feeds import read_feed
from emporia.plans.silver import SILVER
from emporia.sources.tables import TableStore

GOLD = "gold"
BRONZE = "bronze"

MARTS = ("fact_orders", "dim_customers", "fact_product_performance", "fact_revenue_usd")

# What the review mean of an order is taken from.
REVIEW_SCORES = ["order_id", "review_score"]

# Entities in build order, as object names in the quality suite.
ENTITY_ORDER = ("customers", "orders", "order_items", "order_payments", "order_reviews",
                "products", "sellers", "exchange_rates")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class Medallion:
    """One refresh run over raw tables, storing silver and gold tables.

    ``raw_reader(entity)`` returns an entity's raw table; by default the
    feeds of ``source_dir``. ``at`` is the run time stamped on every table
    (the clock, fixed once per run, when not given). ``threads`` independent
    tables are built at a time.
    """

    def __init__(self, spark: SparkSession, store: TableStore, source_dir: str | None = None,
                 at: dt.datetime | None = None,
                 raw_reader: Callable[[str], DataFrame] | None = None, threads: int = 4):
        self.spark = spark
        self.threads = threads
        self.store = store
        self.at = at or now_utc()
        if raw_reader is None:
            if source_dir is None:
                raise ValueError("give source_dir or raw_reader")

            def raw_reader(entity: str) -> DataFrame:
                return read_feed(spark, source_dir, ENTITIES[entity].feed)
        self._raw_reader = raw_reader
        self._silver: dict[str, DataFrame] = {}
        self._gold: dict[str, DataFrame] = {}

    def raw(self, entity: str) -> DataFrame:
        return self._raw_reader(entity)

    def staged(self, entity: str) -> DataFrame:
        return bronze.stage(entity, self.raw(entity))

    def silver(self, entity: str) -> DataFrame:
        """The stored silver table, brought up to date on first use."""
        if entity not in self._silver:
            self._silver[entity] = self._refreshed(entity)
        return self._silver[entity]

    def _refreshed(self, entity: str) -> DataFrame:
        """Build the table in full, or upsert new rows if the store already has it."""
        return silver.refreshed(self.store, entity, self.raw(entity), self.at)

    def current(self, entity: str, columns: list[str]) -> DataFrame:
        """Some columns of an entity's current rows: from its silver table if the
        store has one, else straight from raw without storing anything.

        A stored table can hold less than raw does, as refreshes leave out late
        rows, so every mart has to read it where there is one.
        """
        if entity in self._silver or self.store.exists(SILVER, entity):
            return self.silver(entity).select(*columns)
        return silver.current_values(entity, self.raw(entity), columns)

    def use_silver(self, entity: str, table: DataFrame) -> None:
        """Use an already stored silver table instead of a full build."""
        self._silver[entity] = table

    def gold(self, mart: str) -> DataFrame:
        """The stored mart, rebuilt in full on first use."""
        if mart not in self._gold:
            self._gold[mart] = self.store.write(self._build_mart(mart), GOLD, mart)
        return self._gold[mart]

    def _build_mart(self, mart: str) -> DataFrame:
        s = self.silver
        if mart == "fact_orders":
            return gold.fact_orders(s("orders"), s("customers"), s("order_payments"),
                                    s("order_items"), self.at)
        if mart == "dim_customers":
            return gold.dim_customers(s("customers"), self.gold("fact_orders"), self.at)
        if mart == "fact_product_performance":
            return gold.fact_product_performance(s("products"), s("order_items"),
                                                 self.current("order_reviews", REVIEW_SCORES),
                                                 self.at)
        if mart == "fact_revenue_usd":
            return gold.fact_revenue_usd(s("orders"), s("order_payments"),
                                         s("exchange_rates"), self.at)
        if mart == "seller_delivery_performance":
            return gold.seller_delivery_performance(
                s("sellers"), self.current("order_items", ["order_id", "seller_id"]),
                self.current("orders", ["order_id", *bronze.ORDER_MILESTONES]), self.at)
        raise KeyError(mart)

    def table(self, name: str) -> DataFrame | None:
        """A stored table by its name, such as silver_orders or fact_orders; None if not stored."""
        if name.startswith("silver_"):
            return silver.silver_table(self.store, name.removeprefix("silver_")).read()
        return self.store.read(GOLD, name)

    def written(self) -> DataFrame:
        """Per stored table: its name, the rows stamped with this run's time, and all its rows."""
        names = [*[f"silver_{e}" for e in ENTITY_ORDER], *MARTS]
        counts = []
        for name in names:
            stamp = SILVER_LOADED_AT if name.startswith("silver_") else GOLD_LOADED_AT
            now = F.col(stamp) == F.lit(self.at).cast("timestamp")
            counts.append(self.table(name).agg(F.count_if(now).alias("rows_written"),
                                               F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "rows_written", "row_count"))
        out = counts[0]
        for more in counts[1:]:
            out = out.union(more)
        return out

    def build(self, entities=ENTITY_ORDER, marts=MARTS) -> None:
        """Build silver tables, then marts, submitting independent tables as
        concurrent Spark jobs (``threads`` at a time) so small tables do not
        leave the cluster idle between jobs."""
        todo = [e for e in entities if e not in self._silver]
        with ThreadPoolExecutor(self.threads) as pool:
            built = list(pool.map(self._refreshed, todo))
        self._silver.update(zip(todo, built))
        first = [m for m in marts if m != "dim_customers" and m not in self._gold]
        with ThreadPoolExecutor(self.threads) as pool:
            stored = list(pool.map(
                lambda m: self.store.write(self._build_mart(m), GOLD, m), first))
        self._gold.update(zip(first, stored))
        for mart in marts:
            self.gold(mart)

    def objects(self) -> dict[str, DataFrame]:
        """Every built object by name: staging views, silver tables and marts."""
        self.build()
        out: dict[str, DataFrame] = {}
        for entity in ENTITY_ORDER:
            out[f"stg_{entity}"] = self.staged(entity)
        for entity in ENTITY_ORDER:
            out[f"silver_{entity}"] = self.silver(entity)
        for mart in MARTS:
            out[mart] = self.gold(mart)
        return out

    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.objects())

    def refresh(self, fail_on_error: bool = True) -> DataFrame:
        """Build everything, run the suite, and list each object's row count.

        Raises ``QualityCheckFailed`` after the marts are stored when a check
        fails, unless ``fail_on_error`` is False.
        """
        objects = self.objects()
        report = quality.quality_report(objects).collect()
        if fail_on_error:
            quality.assert_passed(report)
        counts = table_row_counts(objects)
        layer = (F.when(F.col("table_name").startswith("stg_"), BRONZE)
                 .when(F.col("table_name").startswith("silver_"), SILVER).otherwise(GOLD))
        return counts.select(layer.alias("layer"), "table_name", "row_count")
