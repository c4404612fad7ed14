"""Base class and helpers for incrementally updating tables from batches or streams."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from earshot.operators.joins import join_lookup
from earshot.sources import filesystem
from earshot.sources.store import Snapshot, TableStore, Transaction
from earshot.sources.workspace import materialize, scratch_scope

# Each update appends one part. Small parts are compacted once a table has this many parts.
MAX_PARTS = 32
# Number of hash partitions in a HashPartitionedLog.
LOG_PARTITIONS = 32


class IncrementalJob(ABC):
    """Incrementally maintains the tables at ``path``. Each update is committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Merge a batch of raw rows into the tables."""

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and clean up intermediate tables on exit."""
        with scratch_scope(), self.store.transaction() as txn:
            yield txn

    def add(self, batch_df: DataFrame) -> None:
        """Apply a batch unconditionally. Prefer ``add_once`` if a replay would double-count."""
        with self.update() as txn:
            self.apply(txn, batch_df)

    def add_once(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply a batch idempotently, skipping it if ``load_id`` is already committed."""
        with self.update() as txn:
            committed_load_ids = txn.notes.setdefault("loads", [])
            if load_id not in committed_load_ids:
                self.apply(txn, batch_df)
                committed_load_ids.append(load_id)

    def add_files(
        self, df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Parse and apply the rows from unprocessed files. ``df`` must contain complete files.

        Files are identified by ``file_path``, or by ``file_name`` if that column is absent.
        """
        key = "file_path" if "file_path" in df.columns else "file_name"
        with self.update() as txn:
            processed_files = txn.read("merged_files", "file_name string").toDF(key)
            new_files = materialize(
                df.select(key).distinct().join(processed_files, key, "left_anti")
            )
            if not new_files.isEmpty():
                self.apply(txn, parse_fn(join_lookup(df, new_files, key, "left_semi")))
                append_part(txn, "merged_files", new_files.toDF("file_name"))


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of a materialized batch that are not in the larger ``existing_df``.

    If the batch is small, ``existing_df`` is scanned without a shuffle.
    """
    matched_df = join_lookup(existing_df, batch_df, batch_df.columns, "left_semi")
    return batch_df.join(matched_df, batch_df.columns, "left_anti")


def append_part(
    txn: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda parts: parts,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append ``df`` and return the written rows, compacting first if ``MAX_PARTS`` is reached.

    Compaction starts with the two newest parts and includes an older part only if the newer ones
    combined are at least as large. Most of the table therefore stays in place, and write
    amplification is logarithmic.
    """
    if len(txn.folders(table)) >= MAX_PARTS:
        sizes = [
            filesystem.size(df.sparkSession, folder) for folder in txn.folders(table)
        ]
        merge_count = 2
        while merge_count < len(sizes) and sizes[-merge_count - 1] <= sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        txn.merge_newest(table, merge_count, merge_fn, partition_by)
    return txn.append(table, df, partition_by)


@dataclass(frozen=True)
class HashPartitionedLog:
    """An append-only table, hash-partitioned by ``key`` so that lookups can prune partitions."""

    table: str
    schema: str
    key: str

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the full table, or only the partitions that the keys in ``keys_df`` hash to."""
        df = snapshot.read(self.table, f"{self.schema}, key_hash int")
        if keys_df is not None:
            key_hashes = [
                row[0] for row in keys_df.select(self._hash()).distinct().collect()
            ]
            df = df.filter(col("key_hash").isin(key_hashes))
        return df.drop("key_hash")

    def append(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        hashed_df = df.withColumn("key_hash", self._hash())
        return append_part(txn, self.table, hashed_df, partition_by=["key_hash"]).drop(
            "key_hash"
        )

    def _hash(self) -> Column:
        return pmod(F.hash(self.key), LOG_PARTITIONS)


@dataclass(frozen=True)
class IncrementalTotals:
    """A table of per-key sums, stored as one set of deltas per update.

    Deltas are aggregated on read, so update cost scales with batch size rather than table size.
    """

    table: str
    schema: str
    keys: tuple[str, ...]

    def parts(self, snapshot: Snapshot) -> DataFrame:
        """Return the stored deltas, in which a key appears once per part that contains it."""
        return snapshot.read(self.table, self.schema)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the aggregated totals, one row per key."""
        parts = self.parts(snapshot)
        return self._sum(parts) if len(snapshot.folders(self.table)) > 1 else parts

    def add(self, txn: Transaction, deltas: DataFrame) -> DataFrame:
        """Append ``deltas``, which must have one row per key, and return the written rows."""
        return append_part(txn, self.table, deltas, self._sum)

    def _sum(self, parts: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in parts.columns if name not in self.keys
        )
        return parts.groupBy(*self.keys).agg(*sum_exprs)
