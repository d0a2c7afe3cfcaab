"""Fold an append-only change feed, read as a stream, into current state.

Each micro-batch writes only its own latest version per key, as landed, to a
folder numbered by batch id. Readers take the latest version per key over all
these folders and then clean it. As every choice follows one total order over
landed values, any split into batches and any arrival order give the same
state, and a batch replayed after a failure overwrites its folder with the
same rows.

Every ``BATCHES_PER_BASE`` batches the folders so far are folded into a base,
so that readers open few folders and a row is rewritten once in that many
batches. Folders that a later base covers are left where they are, since
running readers may still use them. ``StateTable.covered_folders`` lists them
for a clean-up; a rule by age alone would remove the live base of a quiet feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emporia.entities import ENTITIES, FEED_SCHEMAS, FILE_NAME, LOAD_TIME, Entity
from emporia.plans.silver import cleaned_columns, latest_versions
from emporia.sources.feeds import feed_path
from emporia.sources.tables import TableStore, HadoopFiles

STATE = "state"
BATCHES_PER_BASE = 50


def state_columns(entity: Entity) -> list[str]:
    """Business columns, then the lineage of the winning row."""
    lineage = [FILE_NAME, LOAD_TIME] if entity.name == "sellers" else [LOAD_TIME, FILE_NAME]
    return _business_output(entity) + lineage


def _business_output(entity: Entity) -> list[str]:
    if entity.name == "products":
        return ["product_id", "product_category_name", "product_name_length",
                "product_description_length", "product_photos_qty", "product_weight_g",
                "product_length_cm", "product_height_cm", "product_width_cm"]
    return list(entity.business_columns)


def latest_changes(entity: Entity, changes: DataFrame) -> DataFrame:
    """The latest landed version per key, uncleaned; rows without a required key go."""
    columns = FEED_SCHEMAS[entity.feed].fieldNames()
    return latest_versions(entity, changes.select(*columns))


class StateTable:
    """An entity's current state, kept as per-batch changes and bases."""

    def __init__(self, spark: SparkSession, store: TableStore, entity: Entity | str,
                 batches_per_base: int = BATCHES_PER_BASE):
        self.spark = spark
        self.entity = ENTITIES[entity] if isinstance(entity, str) else entity
        self.batches_per_base = batches_per_base
        self._path = store.table_path(STATE, self.entity.name)
        self._fs = HadoopFiles(spark)

    def folders(self, kind: str) -> dict[int, str]:
        """Completely written folders of ``kind`` (changes or base) by batch id."""
        names = self._fs.list_names(f"{self._path}/{kind}")
        found = {int(n): f"{self._path}/{kind}/{n}" for n in names if n.isdigit()}
        return {n: f for n, f in sorted(found.items()) if self._fs.exists(f"{f}/_SUCCESS")}

    def _versions(self, before: int | None = None) -> DataFrame | None:
        """Landed versions from the newest base older than ``before`` and all changes since."""
        bases = [n for n in self.folders("base") if before is None or n < before]
        start = bases[-1] if bases else -1
        paths = [f for n, f in self.folders("changes").items() if n > start]
        if bases:
            paths.append(self.folders("base")[start])
        if not paths:
            return None
        return self.spark.read.schema(FEED_SCHEMAS[self.entity.feed]).parquet(*paths)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store a batch's changes; a replay replaces them with the same rows."""
        latest_changes(self.entity, changes).write.mode("overwrite") \
            .parquet(f"{self._path}/changes/{batch_id:09d}")
        if (batch_id + 1) % self.batches_per_base == 0:
            latest_changes(self.entity, self._versions(before=batch_id)).write \
                .mode("overwrite").parquet(f"{self._path}/base/{batch_id:09d}")

    def covered_folders(self) -> list[str]:
        """Folders that no new reader opens, because a newer base holds their rows."""
        bases, changes = self.folders("base"), self.folders("changes")
        newest = max(bases, default=-1)
        return [f for n, f in bases.items() if n < newest] + [f for n, f in changes.items() if n <= newest]

    def current(self) -> DataFrame | None:
        """One cleaned row per key with its lineage, or None before the first batch."""
        versions = self._versions()
        if versions is None:
            return None
        return cleaned_state(self.entity, latest_changes(self.entity, versions))


def cleaned_state(entity: Entity, latest: DataFrame) -> DataFrame:
    """Chosen versions, cleaned, followed by the lineage of each."""
    lineage = [FILE_NAME, LOAD_TIME] if entity.name == "sellers" else [LOAD_TIME, FILE_NAME]
    return latest.select(*cleaned_columns(entity), *lineage)


def stream_cdc_upsert(spark: SparkSession, changes: DataFrame, entity: Entity | str,
                      store: TableStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start folding a streaming change feed into the entity's state table."""
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    writer = (changes.writeStream.foreachBatch(StateTable(spark, store, entity).add)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_feed_stream(spark: SparkSession, source_dir: str, feed: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """A raw feed table read as a stream (a folder, or one file of a folder)."""
    path = feed_path(source_dir, feed)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]) \
        .option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
