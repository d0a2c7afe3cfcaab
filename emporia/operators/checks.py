"""Data-quality checks. Each returns its offending rows; it passes when empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL (empty text is not NULL)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str] | str,
                 count_col: str = "occurrences") -> DataFrame:
    """Non-NULL values that occur more than once, each with its count."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (present.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str],
                          count_col: str = "occurrences") -> DataFrame:
    """Values outside the list, compared exactly, each with its count.

    NULL passes.
    """
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_col)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    parents = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")
