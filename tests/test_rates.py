"""Rate-service payloads: flattening and the incremental append range."""

from __future__ import annotations

import datetime as dt

from emporia.sources import rates

UTC = dt.timezone.utc
PAYLOADS = "fetch_id long, fetched_at timestamp, payload string"


def _payloads(spark):
    # made up for the test: overlapping fetches, an empty response, EUR only
    rows = [
        (1, dt.datetime(2018, 9, 4, 1, tzinfo=UTC),
         '{"amount":1.0,"base":"BRL","rates":{"2018-09-03":{"USD":0.25}}}'),
        (2, dt.datetime(2018, 9, 5, 1, tzinfo=UTC), '{}'),
        (3, dt.datetime(2018, 9, 6, 1, tzinfo=UTC),
         '{"amount":1.0,"base":"BRL","rates":{"2018-09-03":{"USD":0.99},'
         '"2018-09-05":{"USD":0.26,"EUR":0.22},"2018-09-06":{"EUR":0.21}}}'),
    ]
    return spark.createDataFrame(rows, PAYLOADS)


def test_flatten_gives_one_row_per_response_and_date(spark):
    got = sorted((r["fetch_id"], r["rate_date"], r["rate"])
                 for r in rates.rates_json_flatten(_payloads(spark)).collect())
    assert got == [(1, dt.date(2018, 9, 3), 0.25), (3, dt.date(2018, 9, 3), 0.99),
                   (3, dt.date(2018, 9, 5), 0.26)]


def test_append_range_takes_earliest_fetch_and_respects_bounds(spark):
    raw = spark.createDataFrame([(dt.date(2018, 8, 31), "BRL", "USD", 0.2,
                                  dt.datetime(2018, 9, 1, tzinfo=UTC))],
                                "rate_date date, base_currency string, target_currency string, "
                                "rate double, _loaded_at timestamp")
    got = sorted(tuple(r) for r in
                 rates.rates_to_append(raw, _payloads(spark), dt.date(2018, 9, 6)).collect())
    assert got == [(dt.date(2018, 9, 3), "BRL", "USD", 0.25),
                   (dt.date(2018, 9, 5), "BRL", "USD", 0.26)]
    assert rates.rates_to_append(raw, _payloads(spark), dt.date(2018, 9, 1)).count() == 0


def test_empty_rate_table_starts_on_the_first_day(spark):
    empty = spark.createDataFrame([], "rate_date date, base_currency string, "
                                      "target_currency string, rate double, "
                                      "_loaded_at timestamp")
    payloads = spark.createDataFrame(
        [(1, dt.datetime(2016, 1, 5, tzinfo=UTC),
          '{"base":"BRL","rates":{"2016-01-01":{"USD":0.3},"2016-01-02":{"USD":0.31}}}')],
        PAYLOADS)
    got = [r["rate_date"] for r in rates.rates_to_append(empty, payloads,
                                                         dt.date(2016, 1, 5)).collect()]
    assert got == [dt.date(2016, 1, 2)]


def test_load_time_after_is_later_than_every_load(spark):
    raw = spark.createDataFrame([(dt.datetime(2030, 1, 1, tzinfo=UTC),)], "_loaded_at timestamp")
    at = dt.datetime(2019, 1, 2, tzinfo=UTC)
    assert rates.load_time_after(raw, at) == dt.datetime(2030, 1, 1, 0, 0, 1, tzinfo=UTC)
