"""Assign shingle sets to blocking cells so that every similar pair shares at least one cell.

Similar sets differ in a bounded number of shingles, the *slack*. If shingles are hashed into more
groups than that, at least one group is identical in both sets and has the same *signature*. A set
with more exclusive signatures than its slack cannot have a match, which prunes most of a corpus.
Each remaining set only needs its ``slack + 1`` rarest signatures as blocking keys (prefix
filtering), so common passages do not create oversized cells.

The number of groups depends on the set's size range, or *band*. A set is placed in its own band
and in every lower band that could contain a match.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    xxhash64,
)
from xxhash import xxh3_128_digest

from earshot.llm.batches import runs_to_list_array, map_text_batches, sum_runs
from earshot.llm.count_tree import SimilaritySettings
from earshot.llm.documents import (
    ROW_KEY,
    row_key,
    prefilter_by_keys,
    select_documents_by_key,
)
from earshot.llm.words import splitmix64_finalize, build_shingle_sets, split_words
from earshot.operators.joins import join_lookup
from earshot.sources.workspace import materialize, materialized

# Maximum set size of each band.
_BAND_UPPER_BOUNDS = sorted({int(1.5**step) for step in range(54)})
# Use more than the required slack + 1 groups so that a set can skip empty and frequent ones.
_GROUPS_PER_SLACK, _SPARE_GROUPS = 1.3, 8

_SKETCHES_SCHEMA = (
    f"row_key {ROW_KEY}, set_id binary, size bigint, "
    "bands array<struct<slack: bigint, signatures: array<bigint>>>"
)


@cache
def _compute_group_layout(top: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower hash bound and a distinct salt for each group in a band."""
    group_ids = np.arange(
        int(slack * _GROUPS_PER_SLACK) + _SPARE_GROUPS, dtype=np.uint64
    )
    return group_ids * (2**64 // len(group_ids)), splitmix64_finalize(
        group_ids + (top << 32)
    )


def iter_band_signatures(
    shingles: np.ndarray, similarity: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a sorted set's slack and signatures for each band that may hold a non-identical match."""
    size, percent = len(shingles), similarity.percent
    min_match_size = -(-size * percent // 100)
    first_band, last_band = (
        bisect_left(_BAND_UPPER_BOUNDS, value) for value in (min_match_size, size)
    )
    for upper_bound in _BAND_UPPER_BOUNDS[first_band : last_band + 1]:
        if slack := min(size, upper_bound) * (100 - percent) // percent:
            group_bounds, salts = _compute_group_layout(
                upper_bound, upper_bound * (100 - percent) // percent
            )
            group_sizes = np.diff(np.searchsorted(shingles, group_bounds), append=size)
            yield slack, sum_runs(shingles, group_sizes) + salts


def _to_hash_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return runs_to_list_array(
        values, np.array([len(array) for array in arrays], np.int64)
    )


def sketch_documents(
    docs: DataFrame, similarity: SimilaritySettings, with_shingles: bool
) -> DataFrame:
    """Return ``row_key, set_id, size, bands[, shingles]`` per row. Equal sets share a ``set_id``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict[str, object]:
        shingle_sets = build_shingle_sets(split_words(batch["text"]), similarity.width)
        bands_per_set = [
            list(iter_band_signatures(shingles, similarity))
            for shingles in shingle_sets
        ]
        slacks = pa.array(
            [slack for bands in bands_per_set for slack, _ in bands], pa.int64()
        )
        signatures = _to_hash_list_array(
            [signatures for bands in bands_per_set for _, signatures in bands]
        )
        bands = pa.StructArray.from_arrays(
            [slacks, signatures], ["slack", "signatures"]
        )
        columns = {
            "row_key": batch["row_key"],
            "set_id": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "bands": runs_to_list_array(
                bands, np.array([len(bands) for bands in bands_per_set])
            ),
        }
        return columns | (
            {"shingles": _to_hash_list_array(shingle_sets)} if with_shingles else {}
        )

    schema = (
        f"{_SKETCHES_SCHEMA}, shingles array<bigint>"
        if with_shingles
        else _SKETCHES_SCHEMA
    )
    return map_text_batches(docs.select(row_key(), "text"), sketch_batch, schema)


def count_exclusive_items(df: DataFrame, key_col: str, items_col: str) -> DataFrame:
    """Count the distinct items exclusive to each key as ``unshared``, omitting keys with none."""
    grouped_by_item = df.select(key_col, explode(items_col).alias("item")).groupBy(
        "item"
    )
    key_ranges = grouped_by_item.agg(
        F.min(key_col).alias(key_col), F.max(key_col).alias("last")
    )
    exclusive_items = key_ranges.filter(col(key_col) == col("last"))
    return exclusive_items.groupBy(key_col).agg(count("*").alias("unshared"))


def _explode_bands(sketches: DataFrame, field: str) -> DataFrame:
    """Explode one field of ``bands``, adding an ``entry`` id for each (set, band) pair."""
    bands = posexplode(f"bands.{field}").alias("number", field)
    entry_id = xxhash64("set_id", "number").alias("entry")
    return sketches.select("row_key", "set_id", bands).select(
        "row_key", "set_id", entry_id, field
    )


@materialized
def suspect_sets(
    docs: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a sketch with ``shingles`` and a ``node`` id for each set that may have a match."""
    exclusive_counts = materialize(
        count_exclusive_items(
            _explode_bands(sketches, "signatures"), "entry", "signatures"
        )
    )
    entries = _explode_bands(sketches, "slack").groupBy("set_id", "entry", "slack")
    entry_stats = entries.agg(F.min("row_key").alias("row_key")).join(
        exclusive_counts, "entry", "left"
    )
    candidates = entry_stats.filter(coalesce("unshared", lit(0)) <= col("slack"))
    candidate_keys = materialize(
        candidates.select("row_key", lit(1).alias("copies")).distinct()
    )
    filtered_docs = prefilter_by_keys(
        docs.select("doc_id", "text"), row_key(), candidate_keys.select("row_key")
    )
    candidate_sets = sketch_documents(
        select_documents_by_key(filtered_docs, candidate_keys),
        similarity,
        with_shingles=True,
    )
    return candidate_sets.withColumn("node", monotonically_increasing_id())


def assign_blocking_cells(candidate_sets: DataFrame) -> DataFrame:
    """Return ``cell, node``, grouping nodes that share a blocking key under their minimum node id.

    Near-duplicates share many signatures but few distinct minimum ids, so each lands in few cells.
    """
    bands = candidate_sets.select("node", posexplode("bands").alias("number", "band"))
    signatures = bands.select(
        "node", "number", "band.slack", explode("band.signatures").alias("key")
    )
    frequencies = signatures.groupBy("key").agg(count("*").alias("frequency"))
    with_frequency = join_lookup(
        signatures, frequencies.filter(col("frequency") > 1), "key", "left"
    )
    frequency_window = Window.partitionBy("node", "number").orderBy(
        asc_nulls_first("frequency"), "key"
    )
    ranked = with_frequency.withColumn("rank", row_number().over(frequency_window))
    is_blocking_key = (col("rank") <= col("slack") + 1) & col("frequency").isNotNull()
    blocking_keys = materialize(ranked.filter(is_blocking_key).select("node", "key"))
    cells_by_key = blocking_keys.groupBy("key").agg(
        F.min("node").alias("cell"), count("*").alias("guests")
    )
    assignments = join_lookup(
        blocking_keys, cells_by_key.filter(col("guests") > 1), "key"
    )
    return assignments.select("cell", "node").distinct()
