"""Cost and silhouette of a clustering under squared Euclidean distance.

A point's mean squared distance to the members of a cluster is its squared distance to their mean
plus their variance. The exact silhouette therefore needs no pairwise distances.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from earshot.learning.kernels import nearest, to_matrix
from earshot.operators.joins import join_lookup
from earshot.sources.workspace import materialize

# Maximum number of cluster summaries collected to the driver and sent to tasks per pass.
CLUSTERS_PER_PASS = 20_000


def _summarise_clusters(points: DataFrame, label: str) -> DataFrame:
    """Compute each cluster's ``member_count``, ``mean`` vector and total ``variance``."""
    return (
        points.select(label, posexplode("features").alias("position", "x"))
        .groupBy(label, "position")
        .agg(
            count("*").alias("count"),
            avg("x").alias("mean"),
            var_pop("x").alias("spread"),
        )
        .groupBy(label)
        .agg(
            F.max("count").alias("member_count"),
            sort_array(collect_list(struct("position", "mean")))["mean"].alias("mean"),
            F.sum("spread").alias("variance"),
        )
    )


def _mean_squared_distances(clusters: pa.Table, label: str) -> Column:
    """Compute the mean squared distance to a point's ``own`` and nearest ``other`` cluster.

    A distance is infinite if ``clusters`` contains no such cluster.
    """
    labels = clusters[label].combine_chunks()
    means = to_matrix(clusters["mean"].combine_chunks())
    variances = clusters["variance"].to_numpy()

    @arrow_udf("own double, other double")
    def compute_distances(point_labels: pa.Array, features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        own_indices = np.asarray(pc.index_in(point_labels, labels).fill_null(-1))
        own_distances = ((matrix - means[own_indices]) ** 2).sum(axis=1) + variances[
            own_indices
        ]
        _, other = nearest(matrix, means, variances, own_indices)
        own = np.where(own_indices >= 0, own_distances, np.inf)
        return pa.StructArray.from_arrays([own, other], names=["own", "other"])

    return compute_distances(label, "features")


def evaluate_clusters(
    points: DataFrame, label: str, clusters_per_pass: int = CLUSTERS_PER_PASS
) -> DataFrame:
    """Compute ``member_count, cost, silhouette`` per cluster.

    The silhouette is null if there is only one cluster.
    """
    points = points.select(label, "features").filter(col(label).isNotNull())
    clusters = materialize(_summarise_clusters(points, label))
    infinity = lit(float("inf"))
    distances = points.withColumns({"own": infinity, "other": infinity})
    remaining = clusters
    while page := remaining.orderBy(label).limit(clusters_per_pass).toArrow():
        distances = distances.withColumn(
            "found", _mean_squared_distances(page, label)
        ).select(
            *points.columns,
            least("own", "found.own").alias("own"),
            least("other", "found.other").alias("other"),
        )
        if len(page) < clusters_per_pass:
            break
        distances = materialize(distances)
        remaining = clusters.filter(col(label) > page[label][-1].as_py())

    size = col("member_count")
    within = try_divide(col("own") * size, size - 1)
    between = col("other")
    score = coalesce(try_divide(between - within, greatest(within, between)), lit(0.0))
    return (
        join_lookup(distances, clusters.drop("mean"), label)
        .groupBy(label, "member_count", (size * col("variance")).alias("cost"))
        .agg(avg(when(between < infinity, score)).alias("silhouette"))
    )
