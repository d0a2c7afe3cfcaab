"""Change-feed folding: any batching and arrival order gives the batch result;
replays and restarts change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emporia.entities import ENTITIES, FEED_SCHEMAS
from emporia.plans.silver import latest_versions
from emporia.sources.feeds import read_feed
from emporia.sources.tables import TableStore
from emporia.streaming import cdc
from tests.helpers import as_bag


def _split_feed(spark, small_dir, feed, folder, parts):
    """Write the feed as ``parts`` files, newest rows first (out of order)."""
    rows = read_feed(spark, small_dir, feed).withColumn("_part", F.abs(F.hash("_stg_file_name"))
                                                        % parts)
    for p in range(parts):
        (rows.where(F.col("_part") == parts - 1 - p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"batch={p:02d}")))
    return [os.path.join(folder, f"batch={p:02d}") for p in range(parts)]


def _stream_fold(spark, entity, source_folder, store, checkpoint):
    changes = (spark.readStream.schema(FEED_SCHEMAS[ENTITIES[entity].feed])
               .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
               .parquet(source_folder))
    cdc.stream_cdc_upsert(spark, changes, entity, store, checkpoint).awaitTermination()
    return cdc.StateTable(spark, store, entity).current()


def _batch_result(entity, feed):
    return cdc.cleaned_state(entity, latest_versions(entity, feed))


def test_fold_in_batches_equals_whole_feed_and_survives_restart(spark, small_dir, scratch_dir):
    for name in ["orders", "order_items", "customers"]:
        entity = ENTITIES[name]
        landing = os.path.join(scratch_dir, name, "landing")
        _split_feed(spark, small_dir, entity.feed, landing, 4)
        store = TableStore(spark, os.path.join(scratch_dir, name, "store"))
        checkpoint = os.path.join(scratch_dir, name, "checkpoint")
        want = as_bag(_batch_result(entity, read_feed(spark, small_dir, entity.feed)).collect())
        for _ in range(2):
            got = _stream_fold(spark, name, landing, store, checkpoint)
            assert as_bag(got.collect()) == want
            assert list(cdc.StateTable(spark, store, name).folders("changes")) == [0, 1, 2, 3]


def test_bases_and_replays_leave_the_state_unchanged(spark, small_dir, scratch_dir):
    entity = ENTITIES["orders"]
    feed = read_feed(spark, small_dir, entity.feed)
    table = cdc.StateTable(spark, TableStore(spark, scratch_dir), entity, batches_per_base=2)
    parts = [feed.where(F.abs(F.hash("_stg_file_name")) % 5 == n) for n in range(5)]
    for n, part in enumerate(parts):
        table.add(part, n)
        if n in (1, 3, 4):
            table.add(part, n)
    assert list(table.folders("base")) == [1, 3]
    assert {f.split("/state/orders/")[1] for f in table.covered_folders()} == {
        "base/000000001", *[f"changes/{n:09d}" for n in range(4)]}
    assert as_bag(table.current().collect()) == as_bag(_batch_result(entity, feed).collect())


def test_a_batch_writes_its_own_keys_and_ties_are_judged_as_landed(spark, scratch_dir):
    # made up for the test: two versions of one order that differ in how a time is written
    entity = ENTITIES["orders"]
    rows = [("o1", "c", "shipped", "2018-01-01 09:00:00", approved, None, None, None, None, "f", None)
            for approved in ("2018-01-01 11:00:00", "02/01/2018 11:00")]
    other = ("o2", *rows[0][1:])
    frame = lambda *r: spark.createDataFrame(r, FEED_SCHEMAS["order_feed"])
    want = as_bag(_batch_result(entity, frame(*rows, other)).collect())
    for n, batches in enumerate([(rows[0], rows[1]), (rows[1], rows[0])]):
        table = cdc.StateTable(spark, TableStore(spark, f"{scratch_dir}/{n}"), entity)
        table.add(frame(batches[0], other), 0)
        table.add(frame(batches[1]), 1)
        assert as_bag(table.current().collect()) == want
        assert [r["order_id"] for r in
                spark.read.parquet(table.folders("changes")[1]).collect()] == ["o1"]


def test_streamed_customers_and_sellers_equal_the_batch_build(spark, small_dir):
    from emporia import jobs

    for stream_job, batch_job in [(jobs.stream_cdc_upsert_customers, jobs.silver_customers),
                                  (jobs.stream_cdc_upsert_sellers, jobs.silver_sellers)]:
        streamed = stream_job(spark, small_dir).drop("_stg_load_time", "_stg_file_name")
        built = batch_job(spark, small_dir).drop("_silver_loaded_at")
        assert streamed.columns == built.columns
        assert as_bag(streamed.collect()) == as_bag(built.collect())
