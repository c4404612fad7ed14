"""Test the query plan properties needed to scale to large, skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, spark_partition_id

from earshot.learning import als
from earshot.learning.factors import fold_in_factors
from earshot.learning.settings import ModelSettings
from earshot.operators.joins import join_lookup, join_members
from earshot.operators.listening import ROWS_PER_PIECE, explode_play_counts
from earshot.sources.workspace import IterationCheckpoint, materialize
from tests.support import assert_rows, settings

NUM_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def hot_counts(spark, no_broadcasts):
    """Yield play counts where one user has a third of the rows, with AQE thresholds scaled down."""
    aqe_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, aqe_conf):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 3000) AS user_id", "id AS song_id", "1 AS frequency"
        )


def test_skew_join_applies_between_aggregations_on_join_key(hot_counts, plan_of):
    totals_df = hot_counts.groupBy("user_id").count()
    joined_df = join_lookup(hot_counts, totals_df, "user_id")
    assert "skew=true" in plan_of(
        joined_df.groupBy("user_id", "count").agg(F.max("song_id"))
    )


def test_int_and_bigint_join_keys_match_without_broadcast(spark, no_broadcasts):
    int_df = spark.createDataFrame([(1,), (2,)], "segment_id int")
    bigint_df = spark.createDataFrame([(1,), (2**40,)], "segment_id bigint")
    assert_rows(join_lookup(int_df, bigint_df, "segment_id"), [(1,)])
    assert_rows(join_lookup(bigint_df, int_df, "segment_id"), [(1,)])


def test_fold_in_uses_partial_aggregation_for_heavy_user(spark, hot_counts, plan_of):
    song_factors_df = spark.range(NUM_ROWS).selectExpr(
        "id AS song_id", "array(float(1)) AS factors"
    )
    user_factors_df = fold_in_factors(
        hot_counts, "user_id", song_factors_df, ModelSettings(rank=1, regularisation=1)
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        post_join_plan = plan_of(user_factors_df).partition("Join")[0]
    assert "skewed" in post_join_plan
    assert_rows(user_factors_df.select("factors").distinct(), [([0.5],)])


def test_als_splits_heavy_user_and_shuffles_ratings_once(
    hot_counts, plan_of, monkeypatch
):
    ratings_df = materialize(
        hot_counts.selectExpr(
            "int(user_id) user_index", "int(song_id) song_index", "frequency"
        )
    )
    layouts, plans = [], []

    def capture_layout(layout, *args, per_block=als._per_block):
        layouts.append(layout)
        return per_block(layout, *args)

    def capture_plan(checkpoint, df, rewrite=IterationCheckpoint.rewrite):
        plans.append(plan_of(df))
        return rewrite(checkpoint, df)

    monkeypatch.setattr(als, "_per_block", capture_layout)
    monkeypatch.setattr(IterationCheckpoint, "rewrite", capture_plan)
    als.alternate(ratings_df, ModelSettings(rank=1, factor_iterations=3), blocks=30)

    block_sizes_df = layouts[2].groupBy("block").agg(F.sum(array_size("ids")))
    sizes = [size for _, size in block_sizes_df.collect()]
    assert sum(sizes) == NUM_ROWS and max(sizes) < NUM_ROWS / 15
    # The last three of five half-iterations reuse the exchanges for both layouts of their side.
    assert plans[0].count("ReusedExchange") >= 6


def test_join_members_distributes_large_segment_across_tasks(spark, no_broadcasts):
    segments_df = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS user_id", "id * 0 AS segment_id"
    )
    targets_df = spark.range(3).selectExpr(
        "id AS segment_id", "string(id) AS artist_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            join_members(segments_df, targets_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < 0.6 * NUM_ROWS


def test_explode_distributes_large_play_count_across_tasks(spark):
    counts = [
        ("once", 1),
        ("a piece", ROWS_PER_PIECE),
        ("huge", 50 * ROWS_PER_PIECE + 1),
    ]
    plays_df = explode_play_counts(
        spark.createDataFrame(counts, "song_id string, frequency bigint")
    )
    assert_rows(plays_df.groupBy("song_id").count(), counts)
    partition_counts = plays_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 20 * ROWS_PER_PIECE
