"""Physical plans: every model stays in the JVM, and hot keys are pre-reduced."""

from __future__ import annotations

import datetime as dt

import pytest

from emporia import jobs
from emporia.entities import ENTITIES
from emporia.plans import gold, quality, silver
from emporia.plans.bronze import stage
from emporia.sources.feeds import read_feed

AT = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_objects(spark, small_dir):
    raw = {e: read_feed(spark, small_dir, ENTITIES[e].feed) for e in ENTITIES}
    cur = {e: silver.silver_model(e, raw[e], AT) for e in ENTITIES}
    fact = gold.fact_orders(cur["orders"], cur["customers"], cur["order_payments"],
                            cur["order_items"], AT)
    objects = {f"stg_{e}": stage(e, raw[e]) for e in ENTITIES}
    objects.update({f"silver_{e}": cur[e] for e in ENTITIES})
    objects.update({
        "fact_orders": fact,
        "dim_customers": gold.dim_customers(cur["customers"], fact, AT),
        "fact_product_performance": gold.fact_product_performance(
            cur["products"], cur["order_items"], cur["order_reviews"], AT),
        "fact_revenue_usd": gold.fact_revenue_usd(cur["orders"], cur["order_payments"],
                                                  cur["exchange_rates"], AT),
    })
    return objects


def test_no_model_evaluates_python(spark, small_dir):
    objects = _lazy_objects(spark, small_dir)
    plans = {name: _plan(df) for name, df in objects.items()}
    plans["quality_report"] = _plan(quality.quality_report(objects))
    for name, plan in plans.items():
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("entity", ["orders", "order_items"])
def test_latest_row_is_limited_before_the_shuffle(spark, small_dir, entity):
    df = silver.silver_model(entity, read_feed(spark, small_dir, ENTITIES[entity].feed), AT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_review_means_never_read_review_texts(spark, small_dir):
    plan = _plan(jobs.review_rollup(spark, small_dir))
    assert "review_score" in plan and "review_comment" not in plan
