"""Transactional job state: Parquet tables and metadata (``notes``) that are committed atomically.

Every write goes to a new directory. A transaction commits by publishing a small versioned manifest
that lists each table's directories, so the last committed state stays readable if a job is
interrupted. A store supports one writer at a time and any number of readers::

    <path>/_commits/0000000003.json
    <path>/<table>/write=<random>/part-*.parquet
"""

import json
import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources import filesystem
from earshot.sources.bucketed import read_bucketed, write_bucketed

# A DataFrame read from a store stays valid for at least this many commits.
RETAINED_COMMITS = 8

_log = logging.getLogger(__name__)


class Snapshot:
    """A point-in-time view of a store's tables and ``notes`` (small JSON metadata values)."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self._spark = spark
        self._path = path
        self._tables: dict[str, dict] = deepcopy(manifest["tables"])
        self.notes: dict = deepcopy(manifest["notes"])

    def has(self, table: str) -> bool:
        """Return whether the table exists in this snapshot."""
        return table in self._tables

    def folders(self, table: str | None = None) -> list[str]:
        """Return the data directories of one table, or of all tables if none is given."""
        return [
            f"{self._path}/{name}/{folder}"
            for name, entry in self._tables.items()
            if table in (None, name)
            for folder in entry["folders"]
        ]

    def read(self, table: str, empty_schema: str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``empty_schema`` is set, return an empty DataFrame."""
        if self.has(table):
            return self._scan(table, self.folders(table))
        if empty_schema is None:
            raise FileNotFoundError(f"{self._path} holds no complete table {table!r}")
        return self._spark.createDataFrame([], empty_schema).limit(0)

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if buckets := self._tables[table].get("buckets"):
            return read_bucketed(self._spark, folders[0], schema, *buckets)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/{table}"
        )
        return reader.parquet(*folders).select(*schema.names)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        super().__init__(spark, path, manifest)
        self.written: list[filesystem.OwnedFolder] = []

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and return the written rows.

        Appending an empty DataFrame does not add a directory to an existing table.
        """
        previous_entry = self._tables.get(table)
        appended_df = self._write(
            table, df, previous_entry["folders"] if previous_entry else [], partition_by
        )
        if previous_entry and appended_df.isEmpty():
            self._tables[table] = previous_entry
            return appended_df.limit(0)
        return appended_df

    def replace(
        self, table: str, df: DataFrame, buckets: tuple[str, int] | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may read from it, and return the written rows.

        Pass ``buckets`` as ``(key, num_buckets)`` to avoid shuffling the table in joins on that
        key. Bucketed tables should not be appended to.
        """
        return self._write(table, df, [], buckets=buckets)

    def merge_newest(
        self,
        table: str,
        num_folders: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Compact a table's latest ``num_folders`` directories into one, applying ``merge_fn``."""
        merged_df = merge_fn(self._scan(table, self.folders(table)[-num_folders:]))
        self._write(
            table,
            merged_df,
            self._tables[table]["folders"][:-num_folders],
            partition_by,
        )

    def clear(self) -> None:
        """Drop all tables and notes without deleting the files of earlier commits."""
        self._tables.clear()
        self.notes.clear()

    def manifest(self) -> dict:
        """Return the manifest to publish on commit."""
        return {"tables": self._tables, "notes": self.notes}

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained_folders: list[str],
        partition_by: Sequence[str] = (),
        buckets: tuple[str, int] | None = None,
    ) -> DataFrame:
        _log.info("Saving %s in %s", table, self._path)
        folder = filesystem.OwnedFolder(self._spark, f"{self._path}/{table}/write=")
        if buckets:
            write_bucketed(df, folder.path, *buckets)
        elif partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rebalanced_df = df.hint("rebalance", *partition_by)
            rebalanced_df.write.parquet(folder.path, partitionBy=list(partition_by))
        else:
            df.write.parquet(folder.path)
        self.written.append(folder)
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": [*retained_folders, folder.path.rpartition("/")[2]],
            "buckets": buckets,
        }
        return self._scan(table, [folder.path])


class TableStore:
    """A directory-backed store that persists a job's state between runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._version = 0
        self._written: list[filesystem.OwnedFolder] = []
        self._recent_folders: deque[list[str]] = deque(maxlen=RETAINED_COMMITS + 1)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, which is empty for a new store."""
        return Snapshot(self.spark, self.path, self._latest_manifest())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block, or none if it raises."""
        base_manifest = self._latest_manifest()
        version = self._version + 1
        txn = Transaction(self.spark, self.path, base_manifest)
        yield txn
        if txn.manifest() != base_manifest:
            manifest = json.dumps(txn.manifest()).encode()
            filesystem.write_atomically(
                self.spark, self._manifest_path(version), manifest
            )
            self._recent_folders.append(txn.folders())
        self._remove_superseded(txn)

    def stage(self, table: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and persist a table once. Later calls, in any run, read the persisted table."""
        with self.transaction() as txn:
            return txn.read(table) if txn.has(table) else txn.replace(table, build_fn())

    def unused_folders(self) -> list[str]:
        """List data directories not in the latest commit, safe to delete while no job is running."""
        data_folders = {
            f"{self.path}/{table}/{folder}"
            for table in filesystem.list_names(self.spark, self.path)
            for folder in filesystem.list_names(self.spark, f"{self.path}/{table}")
            if folder.startswith("write=")
        }
        return sorted(data_folders.difference(self.latest().folders()))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _latest_manifest(self) -> dict:
        # Commit versions are contiguous, so an exponential search finds the latest one.
        step = 1
        while step:
            if filesystem.exists(self.spark, self._manifest_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        if not self._version:
            return {"tables": {}, "notes": {}}
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(self._version))
        )

    def _remove_superseded(self, txn: Transaction) -> None:
        """Delete expired directories to bound storage use. Never deletes those of other runs."""
        referenced_paths = set().union(*self._recent_folders)
        owned_folders = self._written + txn.written
        self._written = [
            folder for folder in owned_folders if folder.path in referenced_paths
        ]
        for folder in owned_folders:
            if folder.path not in referenced_paths:
                folder.remove()
