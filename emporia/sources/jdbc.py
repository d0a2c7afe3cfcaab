"""Relational sources and sinks over JDBC.

``jdbc_snapshot_extract`` copies a keyed table to landing Parquet with
parallel range reads: Spark splits ``[lower, upper)`` on a numeric column
into ``partitions`` strides, and its first stride also takes values below
the range and NULLs while the last takes values above it, so every row is
read exactly once whatever the bounds. The database must be reachable from
every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              mode: str = "append") -> None:
    """Bulk-load rows into a relational table; each partition commits its own rows."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_read_ranges(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_snapshot_extract(spark: SparkSession, url: str, table: str, dest: str, column: str,
                          lower: int, upper: int, partitions: int,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Copy a table to ``dest`` as Parquet and return the landed rows."""
    jdbc_read_ranges(spark, url, table, column, lower, upper, partitions, properties) \
        .write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)
