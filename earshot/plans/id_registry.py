"""Persistent integer indexes for users and songs that stay stable as new IDs are added."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from earshot.concurrency import map_concurrently
from earshot.operators.cleaning import clean_plays
from earshot.operators.indexing import ENTITY_TYPES, count_partners, assign_indexes
from earshot.operators.listening import play_counts
from earshot.plans.incremental import IncrementalJob, append_part
from earshot.sources.store import Transaction
from earshot.sources.workspace import materialize

_INDEX_SCHEMA = "id string, id_index int, is_new boolean"


class IdRegistry(IncrementalJob):
    """Assigns integer indexes to the user and song IDs in batches of plays.

    Indexes for the first batch match those of a model trained on it. New IDs in later batches
    continue the sequence and are flagged ``is_new``; existing IDs are skipped.
    """

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        counts = materialize(play_counts(clean_plays(batch_df)))

        def extend_index(entity_type: str) -> None:
            table = f"{entity_type}_index"
            id_column = f"{entity_type}_id"
            existing_ids = txn.read(table, _INDEX_SCHEMA).select(
                col("id").alias(id_column)
            )
            new_ids = count_partners(counts, entity_type).join(
                existing_ids, id_column, "left_anti"
            )
            new_entries = assign_indexes(
                new_ids, entity_type, start=existing_ids.count()
            ).select(
                col(id_column).alias("id"),
                col(table).alias("id_index"),
                lit(txn.has(table)).alias("is_new"),
            )
            append_part(txn, table, new_entries)

        map_concurrently(self.store.spark, extend_index, ENTITY_TYPES)

    def read(self) -> DataFrame:
        """Return the user and song indexes as ``kind, id, id_index, is_new``."""
        snapshot = self.store.latest()
        indexes = (
            snapshot.read(f"{entity_type}_index", _INDEX_SCHEMA).select(
                lit(entity_type).alias("kind"), "*"
            )
            for entity_type in ENTITY_TYPES
        )
        return reduce(DataFrame.unionByName, indexes)
