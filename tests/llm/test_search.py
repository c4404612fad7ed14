"""Test pruned, sharded search against brute-force BM25 scoring of every query-document pair."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from earshot.llm import queries
from earshot.llm.search import InvertedIndex, search
from earshot.llm.wand import Bm25, Searcher, Shard, count_terms
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder


def reference_terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def search_by_brute_force(
    query_rows: list[tuple], rows: list[tuple], k: int, bm25=Bm25()
) -> list:
    doc_terms = [
        (row[0], Counter(reference_terms(row[1]))) for row in rows if row[0] is not None
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in doc_terms) / len(doc_terms)
    query_terms, results = defaultdict(set), []
    for query_id, text, *_ in query_rows:
        query_terms[query_id].update(reference_terms(text))
    query_terms.pop(None, None)
    for query_id, terms in query_terms.items():
        hits = []
        for doc_id, counts in doc_terms:
            length_norm = bm25.k1 * (
                1 - bm25.b + bm25.b * counts.total() / avg_doc_length
            )
            term_scores = [
                math.log1p(
                    (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (counts[term] * (bm25.k1 + 1) / (counts[term] + length_norm))
                for term in terms & counts.keys()
            ]
            hits += [(-round(sum(term_scores), 6), doc_id)] if term_scores else []
        ranked = enumerate(sorted(hits)[:k], 1)
        results += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in ranked
        ]
    return results


def make_skewed_texts(count: int, seed: int, length_limit: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = generate_text(0, 2000).split()
    weights = np.cumsum(1 / np.arange(1, 2001)).tolist()
    lengths = (rng.randrange(1, length_limit) for _ in range(count))
    texts = (
        " ".join(rng.choices(vocabulary, cum_weights=weights, k=n)) for n in lengths
    )
    return list(enumerate(texts))


def make_queries_df(spark, rows: list[tuple]):
    return with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "doc_id", "query_id"
    )


def test_sample_search_matches_brute_force(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = search_by_brute_force(
        [row for row in rows if row[0] % 20 == 0], rows, 10
    )
    assert_rows(queries.bm25_search(spark, sample), expected)


@pytest.mark.parametrize(("shards", "k"), [(1, 3), (20, 10), (70, 1)])
def test_results_and_tie_breaking_are_independent_of_shards_and_blocks(
    spark, no_broadcasts, shards, k
):
    base_rows = make_skewed_texts(700, 1, 80)
    bm25 = Bm25(k1=0.9, b=0.4)
    rows = base_rows + [(1000 + n, base_rows[n % 3][1]) for n in range(300)]
    query_rows = make_skewed_texts(60, 2, 5) + [
        (100 + n, text) for n, text in base_rows[:20]
    ]
    index = InvertedIndex.build(documents(spark, rows, shards))
    assert index.shards.count() == shards
    result = search(make_queries_df(spark, query_rows), index, k, bm25, block_terms=400)
    assert_rows(result, search_by_brute_force(query_rows, rows, k, bm25))


def test_handles_edge_case_documents_and_queries(spark):
    rows = make_edge_case_documents()
    index = InvertedIndex.build(
        with_conflicting_columns(documents(spark, rows, partitions=18))
    )
    assert_rows(
        search(make_queries_df(spark, rows), index),
        search_by_brute_force(rows, rows, 10),
    )


@pytest.mark.parametrize(
    ("asked", "rows"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, None)]),
        ([(1, "a")], [(1, "b")]),
    ],
)
def test_returns_no_results_without_matching_terms(spark, asked, rows):
    assert search(
        make_queries_df(spark, asked), InvertedIndex.build(documents(spark, rows))
    ).isEmpty()


def test_pruning_skips_full_scoring_for_most_documents():
    doc_ids, texts = zip(
        *read_rows(sample_folder("sf0.1"), "documents", "doc_id", "text")
    )
    shard = Shard.invert([(np.array(doc_ids), *count_terms(pa.array(texts)))])
    shard = Shard.from_bytes(shard.to_bytes())
    idfs = np.log(len(texts) / shard.list_sizes)
    searcher = Searcher(shard, shard.terms, idfs, shard.lengths.mean(), Bm25())
    terms, _, sizes, _ = count_terms(pa.array(texts[:50]))
    assert all(
        searcher.search(np.searchsorted(shard.terms, terms), sizes, [0.0] * 50, k=10)
    )
    assert searcher.fully_scored < 0.1 * 50 * len(texts)
