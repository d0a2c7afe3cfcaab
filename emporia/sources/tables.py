"""Layered Parquet tables under one root folder.

A table lives at ``{root}/{namespace}/{name}``. Every write goes to a new
version folder (``v000001``, ``v000002`` ...) and readers take the newest
version Spark committed (its ``_SUCCESS`` marker is present), so a table can
be rebuilt from its own current contents, as an upsert does, without
overwriting the files it is reading, and a failed write never replaces a
good version. This assumes one writer per table; on a catalog with
row-level operations, ``DataFrame.mergeInto`` takes this class's place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Most stored bytes are keys of random hex digits, which zstd packs to about half.
COMPRESSION = "zstd"

_VERSION = re.compile(r"^(?:run=)?v(\d{6,})$")


class HadoopFiles:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """Versioned Parquet tables grouped into namespaces (bronze, silver, gold)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFiles(spark)

    def table_path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _numbered(self, folder: str) -> list[tuple[int, str]]:
        """The version folders in ``folder``, complete or not, by number."""
        found = ((_VERSION.match(name), name) for name in self._fs.list_names(folder))
        return sorted((int(m[1]), name) for m, name in found if m)

    def complete_folders(self, folder: str) -> list[str]:
        """Paths of the version folders in ``folder`` that Spark committed, oldest first."""
        paths = [f"{folder}/{name}" for _, name in self._numbered(folder)]
        return [p for p in paths if self._fs.exists(f"{p}/_SUCCESS")]

    def next_folder(self, folder: str, partition: bool = False) -> str:
        """A path in ``folder`` for the version after all that are there.

        As a ``partition`` it is named like one (``run=v000001``), so that Spark can
        read many such folders as one table.
        """
        numbers = [n for n, _ in self._numbered(folder)]
        return f"{folder}/{'run=' if partition else ''}v{max(numbers, default=0) + 1:06d}"

    def current_path(self, namespace: str, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        for _, version in reversed(self._numbered(self.table_path(namespace, name))):
            folder = f"{self.table_path(namespace, name)}/{version}"
            if self._fs.exists(f"{folder}/_SUCCESS"):
                return folder
        return None

    def exists(self, namespace: str, name: str) -> bool:
        return self.current_path(namespace, name) is not None

    def read(self, namespace: str, name: str) -> DataFrame | None:
        """The table's current contents, or None before its first write."""
        folder = self.current_path(namespace, name)
        return None if folder is None else self.spark.read.parquet(folder)

    def write(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Store ``df`` as the table's next version and return it read back."""
        folder = self.next_folder(self.table_path(namespace, name))
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(folder)
        return self.spark.read.parquet(folder)
