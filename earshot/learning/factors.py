"""Latent user and song factors, trained with alternating least squares (ALS)."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, lit

from earshot.functions.vectors import dot, outer_product_sum, vector_sum
from earshot.learning.als import alternate
from earshot.learning.kernels import solve_ridge, to_list_array, to_matrix
from earshot.learning.settings import ModelSettings
from earshot.operators.indexing import ENTITY_TYPES, index_users_and_songs, with_indexes
from earshot.operators.joins import gather, join_lookup
from earshot.sources.workspace import (
    IterationCheckpoint,
    materialize,
    releasing_shuffles,
    scratch_scope,
)


@dataclass(frozen=True)
class RatingMatrix:
    """Play counts and their user and song index tables, all materialized."""

    counts: DataFrame
    users: DataFrame
    songs: DataFrame

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Self:
        """Materialize ``user_id, song_id, frequency`` in the workspace and index the ids."""
        with releasing_shuffles(counts.sparkSession):
            counts = materialize(counts)
            return cls(counts, *index_users_and_songs(counts))

    def indexed(self) -> DataFrame:
        """Return the counts with ``user_index`` and ``song_index`` added."""
        return with_indexes(self.counts, self.users, self.songs)


@dataclass(frozen=True)
class Factors:
    """User and song ``factors`` tables, keyed by either id or index."""

    users: DataFrame
    songs: DataFrame

    def stacked(self) -> DataFrame:
        """Union both tables as ``kind, id, factors``."""
        users, songs = (
            df.toDF("id", "factors").select(lit(kind).alias("kind"), "*")
            for kind, df in zip(ENTITY_TYPES, (self.users, self.songs))
        )
        return users.unionByName(songs)

    def predict(self, pairs: DataFrame, rank: int) -> DataFrame:
        """Add a ``prediction`` to each pair, dropping pairs whose user or song has no factors."""
        joined = pairs
        for name, df in (("of_user", self.users), ("of_song", self.songs)):
            joined = join_lookup(
                joined, df.withColumnRenamed("factors", name), df.columns[0]
            )
        return joined.select(
            *pairs.columns, dot("of_user", "of_song", rank).alias("prediction")
        )


def learn_factors(
    matrix: RatingMatrix,
    settings: ModelSettings,
    blocks: int | None = None,
    save: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Factors:
    """Train factors for every ``user_id`` and ``song_id``. Results do not depend on ``blocks``.

    Both factor tables are materialized, and intermediate tables and shuffle files are released.
    Output goes to the workspace unless ``save(kind, df)`` is given to write and return each table.
    """
    checkpoints = {kind: IterationCheckpoint() for kind in ENTITY_TYPES}
    save = save or (lambda kind, df: checkpoints[kind].rewrite(df))
    with scratch_scope(), releasing_shuffles(matrix.counts.sparkSession):
        ratings = materialize(matrix.indexed().drop("user_id", "song_id"))
        users, songs = alternate(ratings, settings, blocks)
        return Factors(
            save(
                "user",
                matrix.users.join(users, "user_index").select("user_id", "factors"),
            ),
            save(
                "song",
                matrix.songs.join(songs, "song_index").select("song_id", "factors"),
            ),
        )


def compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Return the ``rank`` by ``rank`` Gram matrix, the sum of outer products of ``factors``."""
    triangle = vectors.agg(outer_product_sum("factors", rank)).first()[0]
    gram, (rows, columns) = np.empty((rank, rank)), np.triu_indices(rank)
    gram[rows, columns] = gram[columns, rows] = [value or 0.0 for value in triangle]
    return gram


def fold_in_factors(
    counts: DataFrame, id_column: str, fixed_factors: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Solve for user ``factors`` with the song factors held fixed, or vice versa.

    This is a standalone ALS half-iteration for unindexed ids that do not justify a block layout.
    Ids with no match in ``fixed_factors`` are omitted. The normal equations are sums, so Spark can
    partially aggregate them however many ratings an id has; Python solves one small system per id.
    """
    rank = settings.rank
    regularisation = settings.regularisation
    weight, target, base_gram = "1", "frequency", 0.0
    if settings.implicit:
        weight, target = "frequency", "frequency + 1"
        base_gram = compute_gram_matrix(fixed_factors, rank)[np.triu_indices(rank)]

    @arrow_udf("array<float>")
    def solve(
        triangles: pa.Array, moments: pa.Array, rating_counts: pa.Array
    ) -> pa.Array:
        penalties = regularisation * np.asarray(rating_counts)
        solutions = solve_ridge(
            to_matrix(triangles) + base_gram, to_matrix(moments), penalties
        )
        return to_list_array(solutions.astype(np.float32))

    # Co-locate the narrow rating rows first so the much wider sums combine before their shuffle.
    ratings = gather(
        join_lookup(counts, fixed_factors, fixed_factors.columns[0]), id_column
    )
    equations = ratings.groupBy(id_column).agg(
        outer_product_sum("factors", rank, weight).alias("triangle"),
        vector_sum("factors", rank, target).alias("moments"),
        count("*").alias("ratings"),
    )
    return equations.select(
        id_column, solve("triangle", "moments", "ratings").alias("factors")
    )
