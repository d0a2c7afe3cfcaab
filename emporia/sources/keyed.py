"""Stored tables with one row per key, whose runs write only the rows they change, unless these are many.

The first run writes the whole table as a base version. Later runs add a
folder with their changed rows beside it, and readers put these in place of
the base's rows with the same keys. A folder counts once Spark has marked it
as complete, so a run's changes appear all at once or, if it breaks off, not
at all. After ``RUNS_PER_BASE`` such runs the next one writes a new base, so
that a row that nobody changes is rewritten once in that many runs.

Every reader has to look up the changed keys in the base. Where they are many,
this shuffles the whole table for each reader, so a run that may change a large
share of the rows writes a new base at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators import latest_per_key, sync_and_upsert, sync_columns
from emporia.sources.tables import COMPRESSION, TableStore

RUNS_PER_BASE = 10
# Changed rows per row of the base above which a run writes a new base.
LARGE_SHARE = 0.1
_RUN = "_changed_in_run"


class KeyedTable:
    """A table of a ``TableStore`` that is refreshed by key.

    NULL key parts match each other if ``null_safe``. One run writes at a time.
    """

    def __init__(self, store: TableStore, namespace: str, name: str, keys: Sequence[str],
                 null_safe: bool = True, runs_per_base: int = RUNS_PER_BASE):
        self.store = store
        self.namespace, self.name = namespace, name
        self.keys, self.null_safe = list(keys), null_safe
        self.runs_per_base = runs_per_base

    def _folders(self) -> tuple[DataFrame | None, str, list[str]]:
        """The base, the folder of the changes to it, and these changes, oldest first."""
        path = self.store.current_path(self.namespace, self.name)
        if path is None:
            return None, "", []
        base, version = self.store.spark.read.parquet(path), path.rsplit("/", 1)[1]
        changes = f"{self.store.table_path(self.namespace, self.name)}/changes/{version}"
        return base, changes, self.store.complete_folders(changes)

    def read(self) -> DataFrame | None:
        """The current rows with the columns of the last run, or None before the first one."""
        base, _, folders = self._folders()
        return base if base is None else self._current(base, folders)

    def _current(self, base: DataFrame, folders: list[str]) -> DataFrame:
        if not folders:
            return base
        runs = [self.store.spark.read.parquet(f) for f in folders]
        changed = runs[-1]
        if len(runs) > 1:
            rows = [sync_columns(run, runs[-1]).withColumn(_RUN, F.lit(n)) for n, run in enumerate(runs)]
            every = rows[0]
            for more in rows[1:]:
                every = every.unionByName(more)
            changed = latest_per_key(every, self.keys, [_RUN]).drop(_RUN)
        return sync_and_upsert(base, changed, self.keys, self.null_safe)

    def stored_values(self, column: str) -> DataFrame | None:
        """``column`` of every stored row, replaced ones included: enough for a greatest value
        that only grows, and cheaper than the current rows."""
        base, _, folders = self._folders()
        if base is None:
            return None
        values = base.select(column)
        for folder in folders:
            values = values.union(self.store.spark.read.parquet(folder).select(column))
        return values

    def upsert(self, rows: DataFrame, most_rows: int = 0) -> DataFrame:
        """Put ``rows`` (one per key) in place of those with equal keys, add the rest, delete none.

        The table takes over the columns of ``rows``: a new one is NULL in
        older rows, a missing one is gone. ``most_rows`` is how many ``rows`` there
        can be, where that is known. Returns the current rows.
        """
        base, changes, folders = self._folders()
        if base is None:
            return self.store.write(rows, self.namespace, self.name)
        if len(folders) >= self.runs_per_base or most_rows > LARGE_SHARE * base.count():
            current = sync_and_upsert(self._current(base, folders), rows, self.keys, self.null_safe)
            return self.store.write(current, self.namespace, self.name)
        rows.write.mode("errorifexists").option("compression", COMPRESSION) \
            .parquet(self.store.next_folder(changes))
        return self.read()
