"""Staging views of the catalog against the staging functions, before and after an append."""

from __future__ import annotations

from emporia.entities import ENTITIES
from emporia.plans import views
from emporia.plans.bronze import stage
from emporia.plans.incremental import DEFAULT_CUTOFF, loaded_by
from emporia.sources.feeds import read_feed


def _differences(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_views_show_the_raw_tables_as_they_are(spark, small_dir, scratch_dir):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS shown LOCATION '{scratch_dir}/shown'")
    feeds = {e: read_feed(spark, small_dir, ENTITIES[e].feed) for e in ENTITIES}
    paths = {e: f"{scratch_dir}/raw/{e}" for e in feeds}
    for entity, feed in feeds.items():
        loaded_by(feed, entity, DEFAULT_CUTOFF).write.parquet(paths[entity])
    for _ in range(2):  # publishing again replaces the views
        views.publish_staging_views(spark, paths, "shown")
    for entity, feed in feeds.items():
        early = loaded_by(feed, entity, DEFAULT_CUTOFF)
        view = spark.table(f"shown.stg_{entity}")
        assert view.dtypes == stage(entity, feed).dtypes
        assert _differences(view, stage(entity, early)) == 0, entity
        feed.exceptAll(early).write.mode("append").parquet(paths[entity])
        assert _differences(spark.table(f"shown.stg_{entity}"), stage(entity, feed)) == 0, entity
    rows = {r.view_name: r.row_count for r in views.view_rows(spark, list(feeds), "shown").collect()}
    assert rows == {f"stg_{e}": feed.count() for e, feed in feeds.items()}
    kinds = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED shown.stg_orders").collect()}
    assert kinds["Type"] == "VIEW"


def test_unreadable_texts_are_null_in_views_too(spark, scratch_dir):
    texts = ["2018-01-02", "2018-01-02T03:04:05.5-03:00", "2018-02-30", "2018-01-02\n", "NaN", "", None,
             "02/01/2018 11:00", "40.5", "-.5", "1e3", "123456789"]
    from emporia.entities import FEED_SCHEMAS

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS odd LOCATION '{scratch_dir}/odd'")
    for entity in ("orders", "products"):
        schema = FEED_SCHEMAS[ENTITIES[entity].feed]
        raw = spark.createDataFrame(
            [tuple(t if f.dataType.typeName() == "string" else None for f in schema) for t in texts], schema)
        path = f"{scratch_dir}/`{entity}"
        raw.write.parquet(path)
        views.publish_staging_views(spark, {entity: path}, "odd")
        assert _differences(spark.table(f"odd.stg_{entity}"), stage(entity, raw)) == 0
