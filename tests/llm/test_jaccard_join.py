"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.count_tree import GROUPS, CountTree, SimilaritySettings
from earshot.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from earshot.llm.set_blocking import iter_band_signatures
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_rows,
    reference_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows


def links_by_brute_force(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, a), (right, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def components_by_brute_force(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.width) for doc_id, text in rows
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in links_by_brute_force(shingle_sets, similarity.percent):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicate_documents() -> list[tuple]:
    """Generate star, chain and prefix near-duplicates around each threshold, plus small-vocabulary texts."""
    rng, texts = random.Random(0), []
    for seed, num_words in enumerate((12, 30, 60, 100, 170, 400)):
        base = chained = generate_text(seed, num_words)
        for i in range(20):
            chained = apply_random_edits(chained, 1 + num_words // 150, 100 * seed + i)
            prefix = " ".join(base.split()[: num_words - i * (1 + num_words // 100)])
            texts += [apply_random_edits(base, i % 5, i), chained, prefix]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(120)]
    texts += [
        f"{generate_text(99, 80)} {generate_text(i, i % 14)}" for i in range(100, 160)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "tile_sets"),
    [
        (SimilaritySettings(3, 90), 256),
        (SimilaritySettings(3, 90), 4),
        (SimilaritySettings(5, 80), 4),
    ],
    ids=["whole cells", "small tiles", "five words"],
)
def test_components_match_brute_force(spark, no_broadcasts, similarity, tile_sets):
    result = jaccard_components(
        documents(spark, make_near_duplicate_documents()), similarity, tile_sets
    )
    expected = components_by_brute_force(make_near_duplicate_documents(), similarity)
    assert_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_finds_all_links_between_distinct_shingle_sets(spark):
    first_doc_ids, expected = {}, []
    for doc_id, text in make_near_duplicate_documents():
        if (shingles := reference_shingles(text, 2)) and first_doc_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected.append((first_doc_ids[shingles], doc_id, True))
    distinct_sets = {doc_id: shingles for shingles, doc_id in first_doc_ids.items()}
    expected += [(*link, False) for link in links_by_brute_force(distinct_sets, 60)]
    assert_rows(
        jaccard_links(
            documents(spark, make_near_duplicate_documents()),
            SimilaritySettings(2, 60),
            8,
        ),
        expected,
    )


def test_sample_groups_match_brute_force(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = components_by_brute_force(rows, SimilaritySettings(3, 90))
    assert_rows(queries.jaccard_groups(spark, sample), expected)


def test_large_near_duplicate_cluster_forms_one_component(spark):
    base = generate_text(0, 200)
    rows = [
        (n, apply_random_edits(base, n % 2, n) if n % 3 else generate_text(n + 1, 200))
        for n in range(6000)
    ]
    result = jaccard_components(documents(spark, rows)).select("doc_id", "component_id")
    assert_rows(result, [(n, 1 if n % 3 else n) for n in range(6000)])


def test_components_for_edge_case_rows(spark):
    result = jaccard_components(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    expected = [
        *((1, 36, 1), (1, 36, 1), (5, 36, 1), (None, 36, 1), (None, 26, None)),
        *(
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (None, 0, None),
            (6, 21, 6),
            (6, 21, 6),
            (9, 3, 9),
        ),
        *((7, 1, 7), (8, 1, 7), (-20, 1, -20), (2**62, 1, -20), (40, 59_996, 40)),
        (41, len(reference_shingles(make_edge_case_documents()[-1][1], 5)), 40),
    ]
    assert_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_links_for_edge_case_rows(spark):
    expected = [
        (1, 5, True),
        (1, None, True),
        (7, 8, True),
        (-20, 2**62, True),
        (40, 41, False),
    ]
    assert_rows(
        jaccard_links(documents(spark, make_edge_case_documents()), tile_sets=1),
        expected,
    )


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id"),
        zip([1, 2, 3, 4, None, None, 6, 6, 7, 9, -20, 40]),
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(0)
    similarity = SimilaritySettings()
    vectors = rng.poisson(2, (20, GROUPS)).repeat(30, axis=0) + rng.poisson(
        0.3, (600, GROUPS)
    )
    sizes = vectors.sum(axis=1)
    tree = CountTree(vectors, sizes)
    for vector, size in zip(vectors[::7], sizes[::7]):
        within_bound = similarity.reached(
            np.minimum(vectors, vector).sum(axis=1), sizes + size
        )
        assert (
            sorted(tree.search(vector, size, similarity))
            == np.flatnonzero(within_bound).tolist()
        )
        assert within_bound.sum() <= 30


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_set_and_smallest_matching_subset_share_a_band_within_slack(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilaritySettings(1, percent)
    for size in range(10, 700):
        full_set = np.sort(rng.integers(0, 2**64, size, np.uint64))
        subset = np.sort(rng.choice(full_set, -(-size * percent // 100), replace=False))
        assert any(
            len(left) == len(right)
            and (left != right).sum() <= min(left_slack, right_slack) < len(left)
            for left_slack, left in iter_band_signatures(full_set, similarity)
            for right_slack, right in iter_band_signatures(subset, similarity)
        )
