"""Merge many small landing files into few larger ones per entity and day.

Landed records carry the file that they came in and their load time. A run
takes the records of all files that no earlier run has merged and writes them
to a folder of its own, by load date. The folder counts once Spark has marked it as
complete. A run that breaks off therefore leaves nothing behind that readers
see, and the next one takes its files again. The landed files stay where they
are; once merged they may be removed, as nothing reads them any more.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from emporia.entities import FEED_SCHEMAS, FILE_NAME, LANDED_ENTITIES, LOAD_TIME, Entity
from emporia.sources.landing import look_up_files_in_few_tasks
from emporia.sources.tables import TableStore

COMPACTED = "compacted"
LOAD_DATE = "load_date"


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def compacted_records(store: TableStore, entity: Entity) -> DataFrame | None:
    """All merged records of an entity with their ``load_date``, or None before the first run."""
    table = store.table_path(COMPACTED, entity.name)
    folders = store.complete_folders(table)
    if not folders:
        return None
    look_up_files_in_few_tasks(store.spark)  # there is a folder per run and date
    schema = StructType([*FEED_SCHEMAS[entity.feed], StructField(LOAD_DATE, DateType())])
    return store.spark.read.schema(schema).option("basePath", table).parquet(*folders) \
        .select(*schema.fieldNames())


def compact_landed_files(spark: SparkSession, landing_root: str, store: TableStore,
                         entities: Sequence[Entity] = LANDED_ENTITIES, threads: int = 4) -> None:
    """Merge the files below ``landing_root`` that ``store`` doesn't hold yet.

    Records are dealt out by ranges of load date and landing file. A date thus
    never has more merged files than landed ones, and a date with very many
    records is written by several tasks. ``threads`` entities are merged at a time.
    """
    def merge(entity: Entity) -> None:
        landed = spark.read.schema(FEED_SCHEMAS[entity.feed]).option("recursiveFileLookup", "true") \
            .parquet(f"{landing_root.rstrip('/')}/{entity.landing_folder}")
        merged = compacted_records(store, entity)
        if merged is not None:
            landed = landed.join(merged.select(FILE_NAME).distinct(), FILE_NAME, "left_anti")
        # opening many small files is what takes time, so they are read only once
        landed = landed.withColumn(LOAD_DATE, utc_date(LOAD_TIME)).persist(StorageLevel.DISK_ONLY)
        try:
            if merged is None or not landed.isEmpty():
                folder = store.next_folder(store.table_path(COMPACTED, entity.name), partition=True)
                landed.repartitionByRange(LOAD_DATE, FILE_NAME).write.partitionBy(LOAD_DATE).parquet(folder)
        finally:
            landed.unpersist()

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(merge, entities))


def compaction_report(store: TableStore, entities: Sequence[Entity] = LANDED_ENTITIES) -> DataFrame:
    """Per entity and load date: records, the files they landed in, and the files that hold them now."""
    parts = []
    for entity in entities:
        records = compacted_records(store, entity)
        if records is not None:
            parts.append(records.withColumn("_path", F.col("_metadata.file_path")).groupBy(LOAD_DATE).agg(
                F.count(F.lit(1)).alias("records"), F.count_distinct(FILE_NAME).alias("landed_files"),
                F.count_distinct("_path").alias("compacted_files"))
                .select(F.lit(entity.landing_folder).alias("entity"), "*"))
    if not parts:
        raise ValueError("nothing has been merged yet")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
