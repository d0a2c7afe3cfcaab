"""Landing folders: change-feed files as they arrive, one folder per entity.

Files sit at ``{root}/{entity folder}/.../{file}.parquet`` (for example
``orders/2018/01/05/13/sync_ab12.parquet`` or
``order_items/resync/2018/03/15/part-00001.parquet``). A record's lineage is
the file's path relative to the root, taken from Spark's ``_metadata``
column, so nothing about the layout is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from emporia.entities import FEED_SCHEMAS, FILE_NAME, LOAD_TIME

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def look_up_files_in_few_tasks(spark: SparkSession) -> None:
    """Spread the look-up of many files or folders over the cluster's cores.

    Spark looks up each file of a stream's batch, and each folder of a partitioned
    table, by default in a task of its own, which takes longer than reading small
    files does. The setting stays, as a running stream reads it anew for every
    batch; a value that the session already has is kept.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def read_small_files_in_few_tasks(spark: SparkSession) -> None:
    """Let a task read up to 256 small files, not 32.

    Spark counts 4 MB for opening a file, far more than a landing file holds, so a
    batch of them became many short tasks, each of which writes a file of its own.
    The setting stays, like that of ``look_up_files_in_few_tasks``.
    """
    if spark.conf.get(_OPEN_COST, None) is None:
        spark.conf.set(_OPEN_COST, str(512 << 10))


def list_nested_folders_in_tasks(spark: SparkSession) -> None:
    """Let tasks list a landing folder's months or days, not the driver alone.

    Files lie in a folder per hour. Spark hands folders to tasks only where more than
    32 lie side by side, which no year, month or day has, so the driver listed them
    all one by one. The setting stays, like that of ``look_up_files_in_few_tasks``.
    """
    if spark.conf.get(_LISTING_THRESHOLD, None) is None:
        spark.conf.set(_LISTING_THRESHOLD, "8")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (as ``_metadata.file_path`` shows it)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def relative_path(spark: SparkSession, root: str, path_col: Column | None = None) -> Column:
    """A file path relative to the landing root."""
    prefix = qualified(spark, root) + "/"
    path = path_col if path_col is not None else F.col("_metadata.file_path")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)) \
        .otherwise(path)


def record_schema(feed: str) -> StructType:
    """Schema of a landed record: the feed's columns without load lineage."""
    return StructType([f for f in FEED_SCHEMAS[feed].fields
                       if f.name not in (FILE_NAME, LOAD_TIME)])


def parquet_scan_with_lineage(spark: SparkSession, root: str, folder: str,
                              schema: StructType,
                              reader: DataFrameReader | DataStreamReader | None = None
                              ) -> DataFrame:
    """Every record of an entity folder, tagged with its file; ``reader`` may be a stream's."""
    rows = ((reader or spark.read).schema(schema).option("recursiveFileLookup", "true")
            .parquet(f"{root.rstrip('/')}/{folder}"))
    return rows.select(*schema.fieldNames(), relative_path(spark, root).alias(FILE_NAME))


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the landing root: relative path, size and modification time.

    Only file metadata is listed; ``binaryFile`` reads no content when the
    ``content`` column is not selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root.rstrip("/")))
    return files.select(relative_path(spark, root, F.col("path")).alias("file_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))
