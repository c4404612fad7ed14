"""Test that training and scoring jobs retain temporary files only for the current step."""

from earshot.learning import als
from earshot.learning.settings import ModelSettings
from earshot.sources import filesystem
from earshot.sources.workspace import (
    IterationCheckpoint,
    materialize,
    get_checkpoint_root,
)
from tests.traffic import measure_shuffle_bytes


def list_scratch_tables(spark) -> set[str]:
    names = filesystem.list_names(spark, f"{get_checkpoint_root(spark)}/earshot")
    return {name for name in names if name.startswith("scratch-")}


def test_large_als_fit_checkpoints_each_half_iteration_but_shuffles_ratings_once(
    spark, monkeypatch
):
    # Synthetic ratings with few users and songs, so they are much larger than the factor vectors.
    id_exprs = "int(id % 300) user_index", "int(id div 300) song_index"
    ratings = materialize(
        spark.range(300 * 300).selectExpr(*id_exprs, "pmod(hash(id), 999) frequency")
    )
    blocked = als.BlockedRatings(ratings)
    settings = ModelSettings(rank=2, factor_iterations=3)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: blocked.alternate(settings)[0]
    )
    checkpointed_dfs = []

    def record_rewrite(checkpoint, df, original_rewrite=IterationCheckpoint.rewrite):
        checkpointed_dfs.append(df)
        return original_rewrite(checkpoint, df)

    monkeypatch.setattr(IterationCheckpoint, "rewrite", record_rewrite)
    assert (
        measure_shuffle_bytes(spark, lambda: blocked.alternate(settings, 1)[0])
        < 1.3 * baseline_bytes
    )
    assert len(checkpointed_dfs) == 5
