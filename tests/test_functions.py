"""Scalar functions: lenient parsing, title case, day counts and money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporia.functions import (
    convert_currency,
    day_diff,
    safe_number,
    safe_timestamp,
    safe_whole_number,
    threshold_tier,
    title_case,
)


def _one_column(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_safe_timestamp_keeps_wall_time_and_nulls_bad_text(spark):
    got = _one_column(spark, [
        "2018-01-02T23:04:05-03:00", "2018-01-02 23:04:05", "2018-01-02 23:04:05.123456",
        "2018-01-02", "NaN", "", None, "02/01/2018 23:04", "2018-02-30 00:00:00",
    ], safe_timestamp("v"))
    assert got == [
        dt.datetime(2018, 1, 2, 23, 4, 5), dt.datetime(2018, 1, 2, 23, 4, 5),
        dt.datetime(2018, 1, 2, 23, 4, 5, 123456), dt.datetime(2018, 1, 2),
        None, None, None, None, None,
    ]


def test_safe_number_rounds_half_away_and_rejects_non_numbers(spark):
    assert _one_column(spark, ["40.0", "40.5", "-40.5", "NaN", "", None, "1e5"],
                       safe_whole_number("v")) == [40, 41, -41, None, None, None, None]
    assert _one_column(spark, ["8311.9", "123456789", "1.005"], safe_number("v", 10, 2)) == [
        Decimal("8311.90"), None, Decimal("1.01")]


def test_title_case_starts_words_after_punctuation_but_not_apostrophes(spark):
    got = _one_column(spark, ["SÃO PAULO", "mogi-guacu", "d'oeste", "são joão d'oeste",
                              "MOGI-AÇU", "  rio  de janeiro ", None], title_case("v"))
    assert got == ["São Paulo", "Mogi-Guacu", "D'oeste", "São João D'oeste", "Mogi-Açu",
                   "  Rio  De Janeiro ", None]


def test_day_diff_counts_calendar_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1)),
         (dt.datetime(2018, 1, 1, 0, 0), None)], "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(day_diff("s", "e")).collect()] == [1, None]


def test_convert_currency_is_exact_and_rounds_half_away(spark):
    df = spark.createDataFrame([(Decimal("3.35"), 0.3), (Decimal("126.33"), 0.250514),
                                (Decimal("10.00"), None)], "a decimal(20,2), r double")
    got = [r[0] for r in df.select(convert_currency("a", "r")).collect()]
    assert got == [Decimal("1.01"), Decimal("31.65"), None]


def test_threshold_tier_takes_first_band_and_defaults_nulls(spark):
    df = spark.createDataFrame([(Decimal(x),) if x is not None else (None,)
                                for x in ["1000.00", "999.99", "500.00", "499.99", None]],
                               "v decimal(30,2)")
    tier = threshold_tier("v", ((1000, "High Value"), (500, "Mid Value")), "Low Value")
    assert [r[0] for r in df.select(tier).collect()] == [
        "High Value", "Mid Value", "Mid Value", "Low Value", "Low Value"]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "v string")
    plan = df.select(title_case("v"), safe_timestamp("v"), safe_number("v")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_with_a_final_line_break_is_unreadable(spark):
    row = spark.range(1).select(
        safe_timestamp(F.lit("2018-01-02\n")).alias("day"), safe_number(F.lit("40\n")).alias("number"),
        safe_number(F.lit("40")).alias("good")).first()
    assert (row.day, row.number, int(row.good)) == (None, None, 40)
