"""Standalone scaling and clustering queries for precomputed feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from earshot.functions.vectors import is_finite_vector
from earshot.learning import clustering, scaling, silhouette
from earshot.learning.settings import ModelSettings
from earshot.sources.tables import Tables

DIMENSIONS = 64
# Squared distances below this threshold are floating-point error and are reported as 0.
NEGLIGIBLE = 1e-9


def _read_valid_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the complete, finite embeddings and cast them to double precision."""
    valid_df = (
        Tables(spark, folder)
        .embeddings()
        .filter(is_finite_vector("embedding", DIMENSIONS))
    )
    features = col("embedding").cast("array<double>").alias("features")
    return valid_df.select("vec_id", features, "label")


def standardize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each vector dimension to mean 0 and sample standard deviation 1."""
    return scaling.standardize(
        _read_valid_vectors(spark, folder).drop("label"), "features"
    )


def kmeans_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assign vectors to 240 clusters, using deterministic initialization for reproducibility."""
    vectors_df = _read_valid_vectors(spark, folder).drop("label")
    clustered_df = clustering.fit_deterministic_clusters(
        vectors_df, "vec_id", ModelSettings()
    )
    distance = col("squared_distance")
    thresholded = (
        when(distance < NEGLIGIBLE, 0.0).otherwise(distance).alias("squared_distance")
    )
    return clustered_df.select("vec_id", "cluster_id", thresholded)


def cluster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost and mean silhouette per cluster, using labels as cluster assignments."""
    return silhouette.evaluate_clusters(_read_valid_vectors(spark, folder), "label")
