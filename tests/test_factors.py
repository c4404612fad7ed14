"""Test matrix factorization models and their recommendations."""

import re
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from earshot.learning.factors import RatingMatrix, learn_factors
from earshot.learning.settings import EXPLICIT_SETTINGS, ModelSettings
from earshot.operators.indexing import ENTITY_TYPES
from earshot.queries.preparation_sql import PLAY_COUNTS
from earshot.sources.store import TableStore
from earshot.sources.workspace import materialize
from tests.support import (
    solve_user_factors,
    ratings_by_user,
    fetch_sql_rows,
    vectors_by_id,
)


def split_user_song_factors(factors_df) -> tuple[dict, dict]:
    rows = factors_df.collect()
    users, songs = (
        [row[1:] for row in rows if row.kind == kind] for kind in ("user", "song")
    )
    assert len(dict(users)) + len(dict(songs)) == len(rows)
    return vectors_by_id(users), vectors_by_id(songs)


def assert_factor_quality(factors_df, folder: str, settings: ModelSettings) -> None:
    user_factors, song_factors = split_user_song_factors(factors_df)
    counts = fetch_sql_rows(folder, PLAY_COUNTS)
    assert user_factors.keys() == {user for user, _, _ in counts}
    assert song_factors.keys() == {song for _, song, _ in counts}
    for user, expected in solve_user_factors(
        ratings_by_user(counts), song_factors, settings
    ).items():
        np.testing.assert_allclose(user_factors[user], expected, rtol=1e-3, atol=1e-3)

    frequencies = np.array([frequency for _, _, frequency in counts])
    scores = np.array(
        [user_factors[user] @ song_factors[song] for user, song, _ in counts]
    )
    if settings.implicit:
        random_songs = np.random.default_rng(0).choice(
            sorted(song_factors), len(counts)
        )
        baseline_scores = [
            user_factors[user] @ song_factors[song]
            for (user, _, _), song in zip(counts, random_songs)
        ]
        assert np.mean(scores > baseline_scores) >= 0.75
    else:
        assert np.mean((scores - frequencies) ** 2) < frequencies.var()


@pytest.mark.parametrize("plays", [10**9, 3 * 10**11])
def test_user_factors_stay_optimal_with_outlier_play_count(spark, sample, plays):
    counts = fetch_sql_rows(sample, PLAY_COUNTS)
    outlier_user, outlier_song, _ = top_row = max(counts, key=lambda row: row[2])
    counts.remove(top_row)
    rows = [*counts, (outlier_user, outlier_song, plays)]
    counts_df = spark.createDataFrame(
        rows, "user_id string, song_id string, frequency bigint"
    )
    user_factors, song_factors = split_user_song_factors(
        learn_factors(RatingMatrix.from_counts(counts_df), EXPLICIT_SETTINGS).stacked()
    )

    def compute_loss(vectors: dict) -> float:
        errors = (
            (vectors[user] @ song_factors[song] - count) ** 2
            for user, song, count in rows
        )
        return sum(errors) + 0.01 * sum(
            vectors[user] @ vectors[user] for user, _, _ in rows
        )

    assert compute_loss(user_factors) <= 1.01 * compute_loss(
        solve_user_factors(ratings_by_user(rows), song_factors, EXPLICIT_SETTINGS)
    )
    assert user_factors[outlier_user] @ song_factors[outlier_song] == pytest.approx(
        plays, rel=1e-3
    )


def test_outlier_play_count_does_not_degrade_other_predictions(spark, odd):
    counts = [
        *fetch_sql_rows(odd, PLAY_COUNTS),
        ("looper", "loop", 3 * 10**11),
        ("once", "loop", 1),
    ]
    counts_df = spark.createDataFrame(
        counts, "user_id string, song_id string, frequency bigint"
    )
    user_factors, song_factors = split_user_song_factors(
        learn_factors(RatingMatrix.from_counts(counts_df), EXPLICIT_SETTINGS).stacked()
    )

    assert np.isfinite([*user_factors.values(), *song_factors.values()]).all()
    assert user_factors["looper"] @ song_factors["loop"] == pytest.approx(
        3e11, rel=1e-3
    )
    errors = [
        user_factors[user] @ song_factors[song] - frequency
        for user, song, frequency in counts[:-2]
    ]
    assert np.mean(np.square(errors)) < np.var(
        [frequency for _, _, frequency in counts[:-2]]
    )


def test_rejects_invalid_settings():
    for overrides in ({"rank": 0}, {"regularisation": 0}, {"cohorts": 1}):
        with pytest.raises(ValueError):
            replace(EXPLICIT_SETTINGS, **overrides)


def read_saved_vectors(spark, path) -> list[dict]:
    snapshot = TableStore(spark, str(path)).latest()
    return [
        vectors_by_id(snapshot.read(f"{kind}_factors").collect())
        for kind in ENTITY_TYPES
    ]


def recommended_by_brute_force(
    user_factors: dict, song_factors: dict, played_by_user: dict
) -> list[tuple]:
    song_ids = sorted(song_factors)
    matrix = np.array([song_factors[song] for song in song_ids])
    rows = []
    for user, vector in user_factors.items():
        scores = (matrix * vector).sum(axis=1)
        unplayed = [
            n
            for n in np.argsort(-scores, kind="stable")
            if song_ids[n] not in played_by_user[user]
        ]
        rows += [
            (user, rank, song_ids[n], scores[n])
            for rank, n in enumerate(unplayed[:10], 1)
        ]
    return rows
