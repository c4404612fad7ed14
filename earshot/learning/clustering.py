"""Euclidean k-means over a ``features`` array column.

Centres are a ``k`` by dimension matrix. That is all that is collected or sent to the tasks, and it
does not grow with the data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
)

from earshot.concurrency import map_concurrently
from earshot.functions.rates import null_to_zero
from earshot.functions.vectors import array_literal, squared_distance
from earshot.learning.kernels import nearest, to_list_array, to_matrix
from earshot.learning.settings import ModelSettings

TOLERANCE = 1e-4

POINTS_PER_PARTITION = 500_000

_KMEANS_COLUMN_PARAMS = {"featuresCol": "vector", "predictionCol": "cluster_id"}


@dataclass(frozen=True)
class Clustering:
    """Learned ``centres``, and as ``members`` the points with their nearest ``cluster_id``."""

    centres: np.ndarray
    members: DataFrame

    def describe(self) -> DataFrame:
        """One row of ``user_count``, ``cost``, and the clusters' ``sizes`` and ``centres``."""
        centres = centres_literal(self.centres)
        distance = squared_distance("features", "centre", self.centres.shape[1])
        per_cluster = (
            self.members.withColumn("centre", get(centres, "cluster_id"))
            .groupBy("cluster_id")
            .agg(F.count("*").alias("size"), F.sum(distance).alias("cost"))
        )
        totals = per_cluster.agg(
            null_to_zero(F.sum("size")).alias("user_count"),
            null_to_zero(F.sum("cost")).alias("cost"),
            map_from_entries(collect_list(struct("cluster_id", "size"))).alias(
                "size_of"
            ),
            centres.alias("centres"),
        )
        sizes = transform(
            "centres", lambda _, cluster: null_to_zero(col("size_of")[cluster])
        )
        return totals.select("user_count", "cost", sizes.alias("sizes"), "centres")

    def silhouette(self) -> float | None:
        """The mean silhouette under squared distance, from -1 to 1; None without two clusters."""
        if len(self.centres) < 2:
            return None
        return ClusteringEvaluator(**_KMEANS_COLUMN_PARAMS).evaluate(
            _with_vector(self.members)
        )


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("vector", array_to_vector(col("features")))


def _repartition_points(points: DataFrame, count: int) -> DataFrame:
    """The points with their ``vector``, dealt and sorted by the columns that identify them.

    MLlib draws its start partition by partition, and no setting of the cluster may pick cohorts.
    """
    partitions = math.ceil(max(count / POINTS_PER_PARTITION, math.sqrt(count) / 20))
    keys = points.drop("features").columns
    return _with_vector(
        points.repartition(partitions, *keys).sortWithinPartitions(*keys)
    )


def _fit_kmeans(
    points: DataFrame, dealt: DataFrame, settings: ModelSettings
) -> Clustering:
    model = KMeans(
        k=settings.cohorts,
        maxIter=settings.cluster_iterations,
        tol=TOLERANCE,
        seed=settings.seed,
        # The block solver, which MLlib may otherwise choose, fails on fewer centres than k.
        solver="row",
        **_KMEANS_COLUMN_PARAMS,
    ).fit(dealt)
    members = model.transform(_with_vector(points)).drop("vector")
    return Clustering(np.array(model.clusterCenters()), members)


def fit_clusters(points: DataFrame, settings: ModelSettings) -> Clustering:
    """At most ``settings.cohorts`` clusters, fewer if there are fewer distinct points."""
    return fit_candidates(points, settings, [settings.cohorts])[settings.cohorts]


def fit_candidates(
    points: DataFrame, settings: ModelSettings, cohort_counts: Sequence[int]
) -> dict[int, Clustering]:
    """A clustering for each candidate number of cohorts. The points are dealt once for all."""
    if not (count := points.count()):
        none = Clustering(
            np.empty((0, settings.rank)), points.withColumn("cluster_id", lit(0))
        )
        return dict.fromkeys(cohort_counts, none)
    dealt = _repartition_points(points, count).select("vector").persist()
    try:
        dealt.count()
        fitted = map_concurrently(
            points.sparkSession,
            lambda k: _fit_kmeans(points, dealt, replace(settings, cohorts=k)),
            cohort_counts,
        )
    finally:
        dealt.unpersist()
    return dict(zip(cohort_counts, fitted))


def assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """The points with the ``cluster_id`` of the nearest centre and their ``squared_distance``."""

    @arrow_udf("cluster_id int, squared_distance double")
    def locate(features: pa.Array) -> pa.Array:
        found = nearest(to_matrix(features), centres)
        return pa.StructArray.from_arrays(
            found, names=["cluster_id", "squared_distance"]
        )

    return points.withColumn("nearest", locate("features")).select(
        *points.columns, "nearest.*"
    )


def centres_literal(centres: np.ndarray) -> Column:
    """The centres as a constant array of arrays."""
    return array_literal(centres.tolist(), "array<double>")


def compute_cluster_sums(
    parts: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Per ``cluster_id``, the sum of ``features`` and the sum of ``weight``."""
    values = array_append("features", col("weight").cast("double"))
    cells = (
        parts.select("cluster_id", posexplode(values).alias("position", "value"))
        .groupBy("cluster_id", "position")
        .agg(F.sum("value"))
        .toArrow()
    )
    clusters, positions, totals = (column.to_numpy() for column in cells.columns)
    sums = np.zeros((shape[0], shape[1] + 1))
    sums[clusters, positions] = totals
    return sums[:, :-1], sums[:, -1]


def update_centres(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Each centre at the mean of its members. A centre without members stays."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _compute_partial_sums(points: DataFrame, centres: np.ndarray) -> DataFrame:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centres)
        sizes = np.zeros(len(centres), dtype=np.int64)
        for batch in batches:
            matrix = to_matrix(batch["features"])
            clusters, _ = nearest(matrix, centres)
            np.add.at(sums, clusters, matrix)
            sizes += np.bincount(clusters, minlength=len(centres))
        yield pa.record_batch(
            {
                "cluster_id": np.arange(len(centres)),
                "features": to_list_array(sums),
                "weight": sizes,
            }
        )

    schema = "cluster_id bigint, features array<double>, weight bigint"
    return points.select("features").mapInArrow(add_up, schema)


def refine_centres(points: DataFrame, start: np.ndarray, iterations: int) -> np.ndarray:
    """Lloyd's algorithm from given centres, which MLlib's DataFrame k-means cannot start from.

    It stops early once no centre moves by more than ``TOLERANCE``.
    """
    centres = start
    for _ in range(iterations if len(start) else 0):
        sums, sizes = compute_cluster_sums(
            _compute_partial_sums(points, centres), centres.shape
        )
        previous = centres
        centres = update_centres(centres, sums, sizes)
        if np.linalg.norm(centres - previous, axis=1).max() <= TOLERANCE:
            break
    return centres


def fit_deterministic_clusters(
    points: DataFrame, id_column: str, settings: ModelSettings
) -> DataFrame:
    """Cluster without chance: the centres start as the points with the smallest ids."""
    cached = points.persist()
    try:
        first = cached.orderBy(id_column).limit(settings.cohorts).collect()
        start = np.array([row["features"] for row in first], dtype=np.float64)
        centres = refine_centres(cached, start, settings.cluster_iterations)
    finally:
        cached.unpersist()
    return assign_clusters(points, centres)
