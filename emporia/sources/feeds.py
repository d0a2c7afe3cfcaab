"""Read the raw feed tables of a source folder.

Each raw table is Parquet at ``{source_dir}/{name}.parquet`` (a file or a
folder of files). Reads declare the expected schema, so a missing or
renamed column fails at analysis time instead of deep inside a job, and
Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.entities import FEED_SCHEMAS, RATE_PAYLOAD_SCHEMA


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed table (``order_feed``, ``rate_feed`` ...)."""
    schema = FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(feed_path(source_dir, name))


def read_rate_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate-service responses landed but not yet loaded."""
    return spark.read.schema(RATE_PAYLOAD_SCHEMA).parquet(feed_path(source_dir, "rate_payloads"))
