"""As-of join of a fact's date against a daily series (exchange rates).

Spark has no as-of join and plans a range condition as a nested loop, so the
series is turned into an equi-join: every rate covers each calendar day from
its own date up to the day before the next rate, and the last rate covers
only its own day. The fact's date, capped at the last rate date, then joins
that calendar on equality. Calendar size is bounded by the series' date
span, not by the fact, and is checked before it is broadcast; the fact side
is never shuffled when the calendar is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast the calendar only up to this many days (about 24 bytes a day).
MAX_BROADCAST_DAYS = 2_000_000

_DAY = "_asof_day"


def daily_calendar(series: DataFrame, date_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Expand a date-keyed series to one row per calendar day it is in force.

    ``series`` must hold at most one row per date; rows without a date are
    ignored. The window has no partition key, but it only sees one row per
    date of the series.
    """
    dated = series.where(F.col(date_col).isNotNull()).select(date_col, *value_cols)
    nxt = F.lead(date_col).over(Window.orderBy(date_col))
    until = F.coalesce(F.date_sub(nxt, 1), F.col(date_col))
    return (dated.withColumn("_until", F.greatest(until, F.col(date_col)))
            .withColumn(_DAY, F.explode(F.sequence(F.col(date_col), F.col("_until"))))
            .drop("_until"))


def _calendar_days(series: DataFrame, date_col: str) -> int:
    span = series.agg(F.datediff(F.max(date_col), F.min(date_col)).alias("d")).first()
    return 0 if span is None or span["d"] is None else int(span["d"]) + 1


def asof_join(left: DataFrame, series: DataFrame, left_on: str | Column,
              date_col: str = "rate_date", value_cols: Sequence[str] = ("rate",),
              max_broadcast_days: int = MAX_BROADCAST_DAYS) -> DataFrame:
    """Attach the latest series row dated on or before the left date.

    Left rows keep their count: a date before the first series date, or a
    NULL date, gets NULLs; a date after the last series date takes the last
    row. Adds ``date_col`` and ``value_cols`` to the left columns.
    """
    left_date = F.col(left_on) if isinstance(left_on, str) else left_on
    calendar = daily_calendar(series, date_col, value_cols)
    last = series.agg(F.max(date_col)).scalar()
    key = F.when(left_date.isNotNull(), F.least(left_date, last))
    if _calendar_days(series, date_col) <= max_broadcast_days:
        calendar = F.broadcast(calendar)
    probe = left.withColumn("_asof_key", key)
    return probe.join(calendar, probe["_asof_key"] == calendar[_DAY], "left") \
        .drop("_asof_key", _DAY)
