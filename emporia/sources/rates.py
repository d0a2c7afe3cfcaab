"""Exchange rates from the rate service's landed JSON responses.

A response looks like
``{"amount":1.0,"base":"BRL","start_date":…,"end_date":…,"rates":{"YYYY-MM-DD":{"USD":r}}}``.
Responses are parsed on the executors with ``from_json`` into a nested map
and exploded; nothing is parsed on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

# The parts of a response that carry rates.
PAYLOAD_SCHEMA = StructType([
    StructField("base", StringType()),
    StructField("rates", MapType(StringType(), MapType(StringType(), DoubleType()))),
])

# An empty rate table starts loading from this day.
FIRST_RATE_DAY = dt.date(2016, 1, 2)


def rates_json_flatten(payloads: DataFrame, target: str = "USD") -> DataFrame:
    """One row per response and date that has a rate for ``target``.

    Empty responses and dates without ``target`` give nothing; a date in
    several responses gives one row per response.
    """
    parsed = payloads.select("fetch_id", "fetched_at",
                             F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    days = parsed.select("fetch_id", "fetched_at", F.col("p.base").alias("base_currency"),
                         F.explode("p.rates").alias("day", "by_currency"))
    return (days.where(F.map_contains_key("by_currency", F.lit(target)))
            .select("fetch_id", "fetched_at", F.col("day").try_cast("date").alias("rate_date"),
                    "base_currency", F.lit(target).alias("target_currency"),
                    F.col("by_currency")[target].alias("rate")))


def rates_to_append(raw_rates: DataFrame, payloads: DataFrame, today: dt.date,
                    base: str = "BRL", target: str = "USD") -> DataFrame:
    """Rates dated after the raw table's last date through yesterday.

    For each such date the earliest fetched response carrying it wins (ties:
    smaller fetch id). An empty raw table starts at 2016-01-02; an empty
    range yields nothing.
    """
    first = raw_rates.agg(F.coalesce(F.date_add(F.max("rate_date"), 1),
                                     F.lit(FIRST_RATE_DAY))).scalar()
    last = F.date_sub(F.lit(today), 1)
    flat = rates_json_flatten(payloads, target).where(
        (F.col("base_currency") == base) & F.col("rate_date").between(first, last))
    earliest = Window.partitionBy("rate_date").orderBy("fetched_at", "fetch_id")
    return (flat.withColumn("_n", F.row_number().over(earliest)).where("_n = 1")
            .select("rate_date", F.lit(base).alias("base_currency"),
                    F.lit(target).alias("target_currency"), "rate"))


def load_time_after(raw_rates: DataFrame, at: dt.datetime) -> dt.datetime:
    """``at``, or one second after the latest load time if that is later.

    The maximum travels to the driver as epoch microseconds, so the driver's
    own time zone plays no part.
    """
    micros = raw_rates.agg(F.unix_micros(F.max("_loaded_at"))).first()[0]
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    if micros is None:
        return at
    latest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return max(at, latest + dt.timedelta(seconds=1))


def rates_incremental_append(raw_rates_path: str, raw_rates: DataFrame, payloads: DataFrame,
                             today: dt.date, at: dt.datetime, base: str = "BRL",
                             target: str = "USD"):
    """Append rates dated after the raw table's last date through yesterday
    to the raw rate table at ``raw_rates_path``, stamped with a load time
    later than every loaded one.

    Returns the load time used, as a filter on the appended rows, or None
    when the range holds no rate and nothing was written.
    """
    stamp = load_time_after(raw_rates, at)
    rows = rates_to_append(raw_rates, payloads, today, base, target)
    if rows.isEmpty():
        return None
    rows.withColumn("_loaded_at", F.lit(stamp).cast("timestamp")) \
        .write.mode("append").parquet(raw_rates_path)
    return F.col("_loaded_at") == F.lit(stamp).cast("timestamp")
