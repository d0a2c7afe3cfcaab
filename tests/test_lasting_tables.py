"""Tables kept in one folder over several runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.entities import ENTITIES
from emporia.plans import medallion, quality, silver
from emporia.plans.incremental import DEFAULT_CUTOFF, loaded_by
from emporia.session import large_run_conf
from emporia.sources.feeds import read_feed
from emporia.sources.keyed import KeyedTable
from emporia.sources.tables import TableStore
from tests.helpers import as_bag


def test_later_runs_upsert_and_never_delete(spark, small_dir, scratch_dir):
    feed = read_feed(spark, small_dir, "order_item_feed")
    early, root = f"{scratch_dir}/early", f"{scratch_dir}/tables"
    loaded_by(feed, "order_items", DEFAULT_CUTOFF).write.parquet(f"{early}/order_item_feed.parquet")
    # as a run on the cut-off day would have left the table
    earlier = medallion.Medallion(spark, TableStore(spark, root), early, DEFAULT_CUTOFF)
    first = earlier.silver("order_items").count()
    second = jobs.silver_order_items(spark, small_dir, root).drop("_silver_loaded_at")
    whole = jobs.silver_order_items(spark, small_dir).drop("_silver_loaded_at")
    assert 0 < first < second.count()
    assert as_bag(second.collect()) == as_bag(whole.collect())
    again = jobs.silver_order_items(spark, early, root).drop("_silver_loaded_at")
    assert as_bag(again.collect()) == as_bag(whole.collect())


def test_a_mart_built_twice_is_replaced(spark, small_dir, scratch_dir):
    once = jobs.fact_revenue_usd(spark, small_dir, scratch_dir).count()
    jobs.fact_revenue_usd(spark, small_dir, scratch_dir)
    assert TableStore(spark, scratch_dir).read(medallion.GOLD, "fact_revenue_usd").count() == once


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _table(spark, folder: str, null_safe: bool = True, **options) -> KeyedTable:
    return KeyedTable(TableStore(spark, folder), "silver", "t", ["a", "b"], null_safe, **options)


def test_a_run_writes_only_changed_rows(spark, scratch_dir):
    kind = "a int, b int, v string"
    table = _table(spark, scratch_dir, runs_per_base=2)
    assert table.read() is None and table.stored_values("v") is None
    table.upsert(spark.createDataFrame([(n, None, "old") for n in range(1000)], kind))
    before = _files(scratch_dir)
    table.upsert(spark.createDataFrame([(1, None, "new"), (1, 1, "new")], kind))
    written = _files(scratch_dir) - before
    assert before <= _files(scratch_dir)
    assert as_bag(spark.read.parquet(*written).collect()) == [(1, 1, "new"), (1, None, "new")]
    table.upsert(spark.createDataFrame([(1, 1, "newer")], kind))
    for _ in range(2):  # the second time from a new base
        got = {(r.a, r.b): r.v for r in table.read().collect()}
        assert len(got) == table.read().count() == 1001
        assert (got[1, None], got[1, 1], got[0, None]) == ("new", "newer", "old")
        table.upsert(spark.createDataFrame([], kind))
    assert table.stored_values("v").count() == 1001


def test_a_refresh_with_many_new_rows_leaves_readers_no_join(spark, small_dir, scratch_dir):
    feed, store = read_feed(spark, small_dir, "order_item_feed"), TableStore(spark, scratch_dir)
    silver.refreshed(store, "order_items", loaded_by(feed, "order_items", DEFAULT_CUTOFF), DEFAULT_CUTOFF)
    now = silver.refreshed(store, "order_items", feed)
    assert as_bag(now.collect()) == as_bag(store.read(silver.SILVER, "order_items").collect())
    whole = silver.silver_model("order_items", feed)
    assert as_bag(now.drop("_silver_loaded_at").collect()) == as_bag(whole.drop("_silver_loaded_at").collect())


def test_stored_tables_pack_random_keys(spark, scratch_dir):
    keys = spark.range(20000).selectExpr("uuid(7) as a")
    TableStore(spark, scratch_dir).write(keys.coalesce(1), "silver", "t")
    assert sum(os.path.getsize(f) for f in _files(scratch_dir)) < 20000 * 24


def test_a_run_that_breaks_off_changes_nothing(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    table.upsert(spark.createDataFrame([(1, 1, "old")], "a int, b int, v string"))
    broken = spark.range(4).selectExpr("1 as a", "cast(id as int) as b",
                                       "if(id = 3, raise_error('stopped'), 'new') as v")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(broken)
    assert table.read().collect() == [(1, 1, "old")]
    table.upsert(spark.createDataFrame([(1, 1, "new")], "a int, b int, v string"))
    assert table.read().collect() == [(1, 1, "new")]


@pytest.mark.parametrize("change", ["extra", "missing", "retyped"])
def test_a_refresh_follows_changed_columns(spark, small_dir, scratch_dir, change):
    feed = read_feed(spark, small_dir, "seller_feed")
    early = silver.silver_model("sellers", loaded_by(feed, "sellers", DEFAULT_CUTOFF), DEFAULT_CUTOFF)
    early = {"extra": early.withColumn("rating", F.lit(1)), "missing": early.drop("seller_city"),
             "retyped": early.withColumn("seller_zip_code_prefix", F.lit(1))}[change]
    store = TableStore(spark, scratch_dir)
    silver.silver_table(store, "sellers").upsert(early)
    now = silver.refreshed(store, "sellers", feed)
    whole = silver.silver_model("sellers", feed)
    assert now.dtypes == whole.dtypes and now.count() == whole.count()
    later = now.where(F.col("_silver_loaded_at") > F.lit(DEFAULT_CUTOFF).cast("timestamp"))
    assert 0 < later.count() == later.drop("_silver_loaded_at").intersect(whole.drop("_silver_loaded_at")).count()


def test_three_runs_on_one_root(spark, small_dir, scratch_dir):
    rows = jobs.refresh_lasting_tables(spark, small_dir, root=scratch_dir).collect()
    assert len(rows) == len({(r.run, r.table_name) for r in rows}) == 36
    count = {(r.run, r.table_name): (r.rows_written, r.row_count) for r in rows}
    m = medallion.Medallion(spark, TableStore(spark, scratch_dir), small_dir)
    for (run, name), (written, held) in count.items():
        if run == 1 or name.startswith(("fact", "dim")):
            assert written == held
        else:
            assert held >= count[run - 1, name][1] and written >= held - count[run - 1, name][1]
        if run == 3:
            assert m.table(name).count() == held
    two_runs = jobs.silver_order_payments_incremental(spark, small_dir).count()
    assert count[3, "silver_order_payments"][1] == two_runs


def test_marts_read_what_the_stored_tables_hold(spark, small_dir, scratch_dir):
    # a refresh leaves out reviews that arrive late, so the stored table holds less than raw
    early = f"{scratch_dir}/early"
    for entity in medallion.ENTITY_ORDER:
        feed = ENTITIES[entity].feed
        loaded_by(read_feed(spark, small_dir, feed), entity, DEFAULT_CUTOFF).write.parquet(f"{early}/{feed}.parquet")
    found = []
    for name in ["alone", "full"]:
        store = TableStore(spark, f"{scratch_dir}/{name}")
        medallion.Medallion(spark, store, early, DEFAULT_CUTOFF).build()
        later = medallion.Medallion(spark, store, small_dir)
        if name == "full":
            later.build()
        found.append(as_bag(later.gold("fact_product_performance").drop("_gold_loaded_at").collect()))
    assert found[0] == found[1]


def test_failed_checks_raise_after_the_marts_are_stored(spark, small_dir, scratch_dir):
    # the small feeds hold order rows without a status
    with pytest.raises(quality.QualityCheckFailed):
        jobs.refresh_medallion(spark, small_dir, root=scratch_dir)
    store = TableStore(spark, scratch_dir)
    assert all(store.exists(medallion.GOLD, mart) for mart in medallion.MARTS)


def test_previewed_rows_come_from_the_view(spark, small_dir):
    rows = as_bag(jobs.preview_rows(spark, small_dir).collect())
    assert len(rows) == 5
    assert set(rows) <= set(as_bag(jobs.stg_orders(spark, small_dir).collect()))


def test_shuffle_partitions_follow_the_input():
    assert large_run_conf(100 << 40)["spark.sql.shuffle.partitions"] == "819200"
    assert large_run_conf(1)["spark.sql.shuffle.partitions"] == "200"
