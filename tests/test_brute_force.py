"""Rules without a SQL counterpart, checked against plain Python versions."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporia.functions import title_case
from emporia.operators import latest_per_key


def _title_case(text: str) -> str:
    out, start = [], True
    for ch in text.lower():
        out.append(ch.upper() if start else ch)
        start = (ch.isspace() or unicodedata.category(ch).startswith(("P", "Z"))) and ch != "'"
    return "".join(out)


def test_title_case_matches_python_on_every_city_spelling(spark, small_dir):
    cities = set()
    for sf in ["sf0.001", "sf0.01", "odd"]:
        folder = os.path.join(os.path.dirname(small_dir), sf)
        for feed, col in [("customer_feed", "customer_city"), ("seller_feed", "seller_city")]:
            cities |= set(pq.read_table(os.path.join(folder, f"{feed}.parquet"),
                                        columns=[col]).column(0).to_pylist())
    cities.discard(None)
    # made up for the test: delimiters the feeds may not carry
    cities |= {"a.b(c)d", "são\tjoão", "x y", "o'neil-da silva", "rio  de  janeiro"}
    df = spark.createDataFrame([(c,) for c in sorted(cities)], "c string")
    got = {r[0]: r[1] for r in df.select("c", title_case("c")).collect()}
    assert {c: _title_case(c) for c in cities} == got


_VERSIONS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.sampled_from(["f1", "f2"])),
              st.integers(0, 2)),
    min_size=1, max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_VERSIONS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, f string, v int")
    got = sorted(latest_per_key(df, ["k"], ["t", "f", "v"]).collect(),
                 key=lambda r: (r["k"] is None, r["k"] or ""))

    def rank(row):
        # descending with NULL greatest, column by column
        return tuple((x is None, x if x is not None else 0) for x in row[1:])

    want = {}
    for row in rows:
        if row[0] not in want or rank(row) > rank(want[row[0]]):
            want[row[0]] = row
    expected = sorted(want.values(), key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == expected
