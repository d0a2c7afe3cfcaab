"""The staging models as named views: they store nothing and always show the raw tables as they are.

A view of the catalog is kept as SQL text and resolved anew by every query, so that
it lists the raw table's files again and sees what was appended since. The
text says the same as the column functions that the jobs use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.entities import LOAD_TIME
from emporia.functions.scalar import PLAIN_NUMBER, TIMESTAMP_TEXT
from emporia.plans.bronze import ORDER_MILESTONES, PRODUCT_COUNTS, PRODUCT_MEASURES, stage


def _timestamp(column: str) -> str:
    day, clock = (f"regexp_extract({column}, r'{TIMESTAMP_TEXT}', {part})" for part in (1, 2))
    return (f"try_cast(nullif({day}, '') || ' ' || coalesce(nullif({clock}, ''), '00:00:00') "
            "AS timestamp_ntz)")


def _number(column: str, kind: str) -> str:
    return f"try_cast(CASE WHEN {column} RLIKE r'{PLAIN_NUMBER}' THEN {column} END AS {kind})"


# SQL of the columns that staging changes; it takes over all others.
_CHANGED = {
    "orders": {c: _timestamp(c) for c in ORDER_MILESTONES},
    "products": {**{name: f"try_cast({_number(c, 'decimal(38,0)')} AS bigint)" for c, name in PRODUCT_COUNTS},
                 **{c: _number(c, "decimal(10,2)") for c in PRODUCT_MEASURES}},
    "exchange_rates": {LOAD_TIME: "_loaded_at"},
}


def view_name(entity: str, namespace: str) -> str:
    return f"{namespace}.stg_{entity}"


def publish_staging_views(spark: SparkSession, raw_paths: Mapping[str, str],
                          namespace: str = "bronze") -> None:
    """Publish a view for each entity's raw table, given by the path of its Parquet files.

    The namespace must exist. A view that exists is replaced.
    """
    for entity, path in raw_paths.items():
        changed = _CHANGED.get(entity, {})
        columns = stage(entity, spark.read.parquet(path)).columns
        selected = ", ".join(f"{changed[c]} AS {c}" if c in changed else c for c in columns)
        quoted = path.replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {view_name(entity, namespace)} AS "
                  f"SELECT {selected} FROM parquet.`{quoted}`")


def view_rows(spark: SparkSession, entities: list[str], namespace: str = "bronze") -> DataFrame:
    """What each view gives now: view_name, row_count and latest_load_time."""
    counts = [spark.table(view_name(e, namespace)).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(LOAD_TIME).alias("latest_load_time"))
        .select(F.lit(f"stg_{e}").alias("view_name"), "row_count", "latest_load_time") for e in entities]
    out = counts[0]
    for more in counts[1:]:
        out = out.union(more)
    return out
