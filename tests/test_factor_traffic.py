"""Test ALS shuffle volume and shuffle file cleanup."""

import time

import numpy as np
import pyarrow as pa
import pytest

from earshot.learning import als
from earshot.learning.settings import ModelSettings
from earshot.sources.workspace import materialize
from tests.traffic import list_shuffle_files, measure_shuffle_bytes

NUM_IDS = 20_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate synthetic ratings, two per user and two per song."""
    columns = (
        f"int(id % {NUM_IDS}) user_index",
        "int(id div 2) song_index",
        "1 + id % 7 frequency",
    )
    return materialize(spark.range(2 * NUM_IDS).selectExpr(*columns))


def test_normal_equations_are_not_shuffled(spark, ratings):
    settings = ModelSettings(factor_iterations=1)
    normal_equation_bytes = 2 * NUM_IDS * 66 * 8
    assert (
        measure_shuffle_bytes(spark, lambda: als.alternate(ratings, settings)[0])
        < normal_equation_bytes
    )


def test_training_cleans_up_shuffle_files(spark, ratings):
    blocked_ratings = als.BlockedRatings(ratings)
    files_before = list_shuffle_files(spark)
    blocked_ratings.alternate(ModelSettings(factor_iterations=1))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before


@pytest.mark.parametrize("implicit", [False, True])
def test_checkpointing_every_iteration_preserves_factors(ratings, implicit):
    blocked_ratings = als.BlockedRatings(ratings)
    settings = ModelSettings(rank=3, factor_iterations=3, implicit=implicit)
    baseline, checkpointed = (
        sorted(blocked_ratings.alternate(settings, size)[0].collect())
        for size in (2**40, 1)
    )
    assert len(baseline) == NUM_IDS
    np.testing.assert_allclose(
        [r[1] for r in baseline], [r[1] for r in checkpointed], rtol=1e-6, atol=1e-9
    )


def test_factor_replication_is_bounded_when_blocks_fit_in_memory(spark):
    columns = "int(id % 800) user_index", "int(id div 800) song_index", "1 frequency"
    dense_ratings_df = materialize(spark.range(800 * 800).selectExpr(*columns))
    assert als.BlockedRatings(dense_ratings_df)._copies <= 4 * 1600


def test_factor_lookup_does_not_copy_arrow_batches():
    rng = np.random.default_rng(0)
    ids = rng.permutation(3000) * 2
    vectors = rng.normal(size=(3000, 3))
    parts = [als._build_messages(0, ids[n::3], vectors[n::3]) for n in range(3)]
    gram = als._build_messages(0, als._GRAM, np.ones((1, 6)))
    messages = pa.concat_tables(
        [pa.concat_tables([gram, p]).combine_chunks() for p in parts]
    )
    bytes_before = pa.total_allocated_bytes()
    lookup_factors = als._build_factor_lookup(messages, 3)
    assert pa.total_allocated_bytes() - bytes_before < vectors.nbytes / 4
    np.testing.assert_array_equal(lookup_factors(ids // 2), vectors)


def test_factors_are_shuffled_directly_to_destination_blocks(spark, ratings):
    blocked_ratings = als.BlockedRatings(ratings)

    def measure_training_shuffle(iterations: int) -> int:
        settings = ModelSettings(factor_iterations=iterations)
        return measure_shuffle_bytes(
            spark, lambda: blocked_ratings.alternate(settings, 1)[0]
        )

    assert measure_training_shuffle(3) - measure_training_shuffle(
        2
    ) < 1.1 * blocked_ratings._copies * (10 * 8 + 4)


def test_partial_sum_merge_is_order_independent():
    rng = np.random.default_rng(0)
    settings = ModelSettings(rank=1)
    partial_sums = [
        als._pack_partial_sums(block, rng.lognormal(0, 5, (1, 3)), 0.0, 1)
        for block in range(20)
    ]
    messages = pa.concat_tables(
        als._build_messages(0, 7, partial_sum) for partial_sum in partial_sums
    )
    merged = [
        als._solve_split_factors(messages.take(rng.permutation(20)), settings)
        for _ in range(20)
    ]
    assert len({(ids.item(), vectors.item()) for ids, vectors in merged}) == 1
