"""Exact top-k BM25 batch search over a sharded inverted index.

Shards are built within the input partitions, so no text is shuffled. Document frequencies and the
average document length are aggregated globally, which makes scores comparable across shards. Query
blocks are cross-joined with the shards, each pair runs block-max WAND (see ``wand``), and the
per-shard top-k results are merged.

Shards are searched in batches, each several times larger than all previous ones combined. A query's
current k-th best score is its initial threshold for the next batch, so later shards prune more and
return very few hits. The merge cost is therefore logarithmic in the number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    log1p,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh32_intdigest

from earshot.llm.batches import (
    Batches,
    runs_to_list_array,
    map_batches,
    map_text_batches,
    slice_text_batches,
)
from earshot.llm.wand import Bm25, Searcher, Shard, count_terms
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import top_per_group
from earshot.sources.workspace import IterationCheckpoint, materialize, materialized

# Approximate target sizes. A task holds one shard and one query block in memory at a time.
POSTINGS_PER_SHARD = 2_000_000
TERMS_PER_QUERY_BLOCK = 1_500_000
_SHARD_BATCH_GROWTH_FACTOR = 8

_SHARDS_SCHEMA = (
    "draw bigint, documents bigint, length bigint, "
    "terms array<bigint>, list_sizes array<int>, postings binary"
)
_QUERY_BLOCKS_SCHEMA = (
    "query_ids array<bigint>, floors array<double>, sizes array<int>, "
    "codes binary, vocabulary binary, idfs binary"
)
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"
_HIT_TYPE = pa.struct(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class InvertedIndex:
    """An index stored as one row per shard. It can be saved, reloaded and unioned with others."""

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, postings_per_shard: int = POSTINGS_PER_SHARD
    ) -> "InvertedIndex":
        """Index the full ``text`` of every row with a non-null ``doc_id``, including duplicates.

        Terms are lowercased runs of letters and digits. Null or empty text counts as a document
        of length 0 and matches no query. Other columns are ignored.
        """

        def build_shards(batches: Batches) -> Batches:
            parts, shard_size = [], 0
            for batch in slice_text_batches(batches):
                term_hashes, *term_stats = count_terms(batch["text"])
                parts.append((np.array(batch["doc_id"]), term_hashes, *term_stats))
                shard_size += len(term_hashes) + len(batch)
                if shard_size >= postings_per_shard:
                    yield _build_shard_row(parts)
                    parts, shard_size = [], 0
            if parts:
                yield _build_shard_row(parts)

        valid_docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        return cls(materialize(map_batches(valid_docs, build_shards, _SHARDS_SCHEMA)))

    def document_frequencies(self) -> DataFrame:
        """Return ``term, holders``: each term hash and its document frequency."""
        shard_terms = self.shards.select(inline(arrays_zip("terms", "list_sizes")))
        return shard_terms.groupBy(col("terms").alias("term")).agg(
            F.sum("list_sizes").alias("holders")
        )


def _build_shard_row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    shard = Shard.invert(parts)
    return pa.record_batch(
        {
            "draw": [xxh32_intdigest(shard.doc_ids)],
            "documents": [len(shard.doc_ids)],
            "length": [shard.lengths.sum()],
            "terms": [shard.terms],
            "list_sizes": [shard.list_sizes.astype(np.int32)],
            "postings": [shard.to_bytes()],
        }
    )


def _weight_query_terms(
    queries: DataFrame, index: InvertedIndex, doc_count: int
) -> DataFrame:
    """Return ``query_id, terms``: each query's distinct indexed terms with their ``idf``."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> dict[str, object]:
        term_hashes, _, term_counts, _ = count_terms(batch["text"])
        return {
            "query_id": batch["query_id"],
            "terms": runs_to_list_array(term_hashes, term_counts),
        }

    valid_queries = queries.select(col("query_id").cast("bigint"), "text").dropna()
    tokenized = map_text_batches(
        valid_queries, extract_distinct_terms, "query_id bigint, terms array<bigint>"
    )
    terms = tokenized.select("query_id", explode("terms").alias("term"))
    idf = log1p((doc_count - col("holders") + 0.5) / (col("holders") + 0.5)).alias(
        "idf"
    )
    matched_terms = join_lookup(terms, index.document_frequencies(), "term")
    return matched_terms.groupBy("query_id").agg(
        collect_set(struct("term", idf)).alias("terms")
    )


def _pack_query_blocks(queries: DataFrame, block_count: int) -> DataFrame:
    """Hash-partition queries and their score thresholds (``floor``) into ``block_count`` blocks.

    Each non-empty block becomes one row, with terms dictionary-encoded against its own vocabulary.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        term_lists = table["terms"].combine_chunks()
        terms, idfs = (field.to_numpy() for field in term_lists.flatten().flatten())
        vocabulary, first_indices, codes = np.unique(
            terms, return_index=True, return_inverse=True
        )
        return pa.table(
            {
                "query_ids": [table["query_id"].to_numpy()],
                "floors": [table["floor"].fill_null(0).to_numpy()],
                "sizes": [term_lists.value_lengths().to_numpy()],
                "codes": [codes.astype(np.int32).tobytes()],
                "vocabulary": [vocabulary.tobytes()],
                "idfs": [idfs[first_indices].tobytes()],
            }
        )

    bucketed_queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), block_count)
    )
    return bucketed_queries.groupBy("block").applyInArrow(
        pack_block, _QUERY_BLOCKS_SCHEMA
    )


def _search_shards(
    shard_block_pairs: DataFrame, k: int, avg_doc_length: float, bm25: Bm25
) -> DataFrame:
    """Return the top ``k`` hits per query for each (shard, query block) pair."""

    def search_shard(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
        codes, vocabulary, idfs = (
            np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in (
                ("codes", np.int32),
                ("vocabulary", np.int64),
                ("idfs", np.float64),
            )
        )
        shard = Shard.from_bytes(row["postings"].as_buffer())
        searcher = Searcher(shard, vocabulary, idfs, avg_doc_length, bm25)
        results = searcher.search(
            codes, row["sizes"].values.to_numpy(), row["floors"].as_py(), k
        )
        query_results = zip(row["query_ids"].as_py(), results)
        hits = [
            (query_id, *hit) for query_id, top_hits in query_results for hit in top_hits
        ]
        return pa.RecordBatch.from_struct_array(pa.array(hits, _HIT_TYPE))

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for values in zip(*batch.columns):
                yield search_shard(dict(zip(batch.column_names, values)))

    return map_batches(shard_block_pairs, search_partition, _HITS_SCHEMA)


def _iter_shard_batches(shards: DataFrame, shard_count: int) -> Iterator[DataFrame]:
    """Yield the shards that contain terms, in pseudorandom batches of increasing size."""
    quantiles = [1.0]
    while quantiles[0] * shard_count > _SHARD_BATCH_GROWTH_FACTOR:
        quantiles.insert(0, quantiles[0] / _SHARD_BATCH_GROWTH_FACTOR)
    for low, high in pairwise(
        [-1, *shards.approxQuantile("draw", quantiles, quantiles[0] / 100)]
    ):
        in_batch = (col("draw") > low) & (col("draw") <= high)
        yield shards.filter(in_batch & (col("length") > 0)).select("postings")


@materialized
def search(
    queries: DataFrame,
    index: InvertedIndex,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = TERMS_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents per ``query_id, text`` as ``query_id, rank, doc_id, score``.

    Each distinct query term counts once, with ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))``. Scores
    are rounded to six decimals and ties are broken by ascending ``doc_id``. Only documents that
    share a term with the query match, so a null or empty query or index produces no rows. Queries
    with a null id are ignored, and rows with the same id are merged into one query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    top_hits = queries.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, place int"
    ).limit(0)
    agg_exprs = count("*"), F.sum("documents"), F.sum("length")
    shard_count, doc_count, total_length = index.shards.agg(*agg_exprs).first()
    if total_length:
        weighted_queries = materialize(_weight_query_terms(queries, index, doc_count))
        term_count = weighted_queries.agg(F.sum(array_size("terms"))).first()[0] or 0
        block_count = term_count // block_terms + 1
        hits_checkpoint = IterationCheckpoint()
        blocks_checkpoint = IterationCheckpoint()
        for shards in _iter_shard_batches(index.shards, shard_count):
            thresholds = top_hits.filter(col("place") == k).selectExpr(
                "query_id", "score AS floor"
            )
            blocks = _pack_query_blocks(
                weighted_queries.join(thresholds, "query_id", "left"), block_count
            )
            # Both sides are materialized with bounded row sizes, so tasks read them without a shuffle.
            shard_block_pairs = shards.join(
                blocks_checkpoint.rewrite(blocks).hint("shuffle_replicate_nl")
            )
            hits = _search_shards(
                shard_block_pairs, k, total_length / doc_count, bm25
            ).union(top_hits.drop("place"))
            ranked_hits = top_per_group(
                hits, ["query_id"], [desc("score"), "doc_id"], k
            )
            top_hits = hits_checkpoint.rewrite(ranked_hits)
    return top_hits.select("query_id", col("place").alias("rank"), "doc_id", "score")
