"""Test shuffle reuse across the candidate models in a cluster count sweep."""

from earshot.learning.clustering import fit_candidates
from earshot.learning.settings import ModelSettings
from earshot.sources.workspace import materialize
from tests.traffic import measure_shuffle_bytes


def test_fit_candidates_shuffles_points_once(spark):
    columns = "md5(string(id)) user_id", "array(sin(id), cos(3 * id)) features"
    points_df = materialize(spark.range(5000).selectExpr(*columns))
    settings = ModelSettings(rank=2, cluster_iterations=2)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: points_df.repartition("user_id")
    )
    sweep_bytes = measure_shuffle_bytes(
        spark, lambda: fit_candidates(points_df, settings, [2, 3])[3].members
    )
    assert sweep_bytes < 1.5 * baseline_bytes
