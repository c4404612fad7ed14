"""Test that MinHash fingerprints give unbiased estimates of Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from earshot.llm.documents import Corpus
from earshot.llm.fingerprints import MinHash, to_hex, fingerprint_documents
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    reference_shingles,
    with_conflicting_columns,
)


def compute_estimation_errors(
    spark, minhash: MinHash, num_words: int, shared: float
) -> np.ndarray:
    num_shared = round(num_words * shared)
    pairs = [
        (
            generate_text(seed, num_words),
            f"{generate_text(seed, num_shared)} {generate_text(seed + 1000, num_words - num_shared)}",
        )
        for seed in range(200)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(pairs_df[name]).alias(name) for name in pairs_df.columns)
    )
    estimates = np.ravel(
        fingerprints_df.select(
            minhash.likeness(fingerprints_df.one, fingerprints_df.other)
        ).collect()
    )
    shingle_sets = [
        [reference_shingles(text, minhash.shingle_words) for text in pair]
        for pair in pairs
    ]
    return estimates - [len(a & b) / len(a | b) for a, b in shingle_sets]


@pytest.mark.parametrize("words", [8, 40, 300, 2000])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, words):
    errors = compute_estimation_errors(spark, MinHash(), words, shared=0.75)
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 0.045


@pytest.mark.parametrize("bits", [1, 2, 8, 16])
def test_corrects_for_b_bit_hash_collisions(spark, bits):
    errors = compute_estimation_errors(
        spark, MinHash(bins=512, bits=bits), 400, shared=0.5
    )
    assert abs(errors.mean()) < 0.01


def test_short_unrelated_texts_have_low_similarity(spark):
    assert compute_estimation_errors(spark, MinHash(), 2, shared=0).max() < 0.1


def test_edge_case_rows_have_valid_fingerprints(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    fingerprints_df = fingerprint_documents(docs_df)
    assert len(fingerprints_df.columns) == len(docs_df.columns)

    rows = fingerprints_df.select("text", to_hex(col("fingerprint"))).collect()
    assert {len(fingerprint) for _, fingerprint in rows} == {256}
    pairs = {(reference_shingles(text, 5), fingerprint) for text, fingerprint in rows}
    # The only fingerprint collision is between the two long texts, which differ by one word.
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) + 1


def test_empty_input_returns_empty_output(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_rejects_invalid_settings():
    for overrides in ({"bits": 3}, {"bins": 100}, {"bins": 8}):
        with pytest.raises(ValueError):
            MinHash(**overrides)


def test_fingerprinting_uses_no_shuffles_or_python_udfs(spark, sample, plans_of):
    plan = plans_of(lambda: fingerprint_documents(Corpus(spark, sample).documents()))
    for forbidden_node in ("Python", "Arrow", "Pandas", "Exchange"):
        assert forbidden_node not in plan
