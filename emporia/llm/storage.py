"""Intermediate tables in the shared folder, which outlive any lost executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emporia.session import new_run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change one session setting for the jobs started inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def send_small_batches(spark: SparkSession) -> None:
    """From now on send Python workers at most 4 MB of rows at once.

    Batches of long texts otherwise take hundreds of megabytes per executor.
    The session keeps the setting, as results run after the function that
    describes them has returned.
    """
    spark.conf.set(_BATCH_BYTES, "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read again.

    Cuts the lineage, so that nothing before it runs twice. The shuffle files
    of the write are dropped once the table is complete.
    """
    path = new_run_folder(df.sparkSession, f"llm/{name}")
    with setting(df.sparkSession, _DROP_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
