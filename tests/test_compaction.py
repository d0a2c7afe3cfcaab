"""Merging landed files: nothing lost or doubled, also when a run breaks off. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from emporia.entities import ENTITIES, FEED_SCHEMAS
from emporia.sources import compaction
from emporia.sources.tables import TableStore
from tests.helpers import as_bag

SELLERS = [ENTITIES["sellers"]]


def _land(spark, root: str, day: int, hour: int, n: int) -> None:
    name = f"sellers/2018/01/{day:02}/{hour:02}/sync.parquet"
    rows = [(f"s{i % 3}" if i else None, "1", "x", "SP", name, dt.datetime(2018, 1, day, hour, 59)) for i in range(n)]
    spark.createDataFrame(rows, FEED_SCHEMAS["seller_feed"]).coalesce(1).write.parquet(f"{root}/{name}")


def _files(folder: str) -> list[str]:
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


def test_every_record_is_merged_once(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", TableStore(spark, f"{scratch_dir}/tables")
    for day, hour in [(1, 0), (1, 1), (1, 23), (2, 0)]:
        _land(spark, landing, day, hour, 5)
    compaction.compact_landed_files(spark, landing, store, SELLERS)
    report = {r.load_date.day: tuple(r)[2:] for r in compaction.compaction_report(store, SELLERS).collect()}
    assert {d: r[:2] for d, r in report.items()} == {1: (15, 3), 2: (5, 1)}
    assert report[1][2] <= 3 and report[2][2] == 1
    before = _files(store.root)
    compaction.compact_landed_files(spark, landing, store, SELLERS)
    assert _files(store.root) == before
    _land(spark, landing, 2, 1, 7)
    compaction.compact_landed_files(spark, landing, store, SELLERS)
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    merged = compaction.compacted_records(store, SELLERS[0]).drop("load_date")
    assert as_bag(merged.collect()) == as_bag(landed.collect()) and merged.count() == 27


def test_a_run_that_breaks_off_is_made_up_for(spark, scratch_dir, monkeypatch):
    landing, store = f"{scratch_dir}/landing", TableStore(spark, f"{scratch_dir}/tables")
    _land(spark, landing, 1, 0, 4)
    _land(spark, landing, 2, 0, 4)
    from pyspark.sql import functions as F

    real = compaction.utc_date
    stop = F.when(F.dayofmonth("_stg_load_time") == 2, F.raise_error(F.lit("stopped")).cast("date"))
    monkeypatch.setattr(compaction, "utc_date", lambda column: stop.otherwise(real(column)))
    with pytest.raises(Exception, match="stopped"):
        compaction.compact_landed_files(spark, landing, store, SELLERS)
    assert compaction.compacted_records(store, SELLERS[0]) is None
    monkeypatch.setattr(compaction, "utc_date", real)
    compaction.compact_landed_files(spark, landing, store, SELLERS)
    assert compaction.compacted_records(store, SELLERS[0]).count() == 8


def test_date_folders_are_not_looked_up_one_task_each(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", TableStore(spark, f"{scratch_dir}/tables")
    start = dt.datetime(2018, 1, 1)
    rows = [("s", "1", "x", "SP", "sellers/all.parquet", start + dt.timedelta(days=n)) for n in range(60)]
    spark.createDataFrame(rows, FEED_SCHEMAS["seller_feed"]).write.parquet(f"{landing}/sellers/all.parquet")
    compaction.compact_landed_files(spark, landing, store, SELLERS)
    spark.sparkContext.setJobGroup("look-up", "")
    try:
        assert compaction.compacted_records(store, SELLERS[0]).count() == 60
    finally:
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("look-up")
              for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
