"""Test the shuffle volume of play operators on data with long user IDs."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from earshot.operators import audience, habits, listening
from earshot.sources.workspace import materialize
from tests.support import assert_rows, settings
from tests.traffic import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture(scope="module")
def plays(spark):
    """Generate synthetic plays for 2,000 users, each playing 40 distinct songs consecutively."""
    user_expr = "md5(string(id div 40)) user_id"
    song_expr = "string(id % 97) song_id"
    timestamp_expr = "string(1677000000 + id) play_ts"
    return materialize(
        spark.range(80_000).selectExpr(user_expr, song_expr, timestamp_expr)
    )


@pytest.fixture(scope="module")
def credits(spark):
    return spark.range(1, 97).selectExpr(
        "string(id) song_id", "'a' artist_id", "1 credits"
    )


@pytest.fixture(scope="module")
def segments(plays):
    return materialize(plays.select("user_id", lit(0).alias("segment_id")).distinct())


@pytest.fixture
def shuffles_of(spark, plays):
    """Return a function that measures shuffle bytes relative to repartitioning plays by user."""
    baseline_bytes = measure_shuffle_bytes(spark, lambda: plays.repartition("user_id"))
    return lambda query: measure_shuffle_bytes(spark, query) / baseline_bytes


def test_segment_listen_counts_shuffle_plays_once(
    plays, credits, segments, shuffles_of
):
    assert (
        shuffles_of(
            lambda: listening.count_segment_artist_listens(plays, credits, segments)
        )
        < 1.3
    )


def test_play_counts_are_contiguous_per_user(plays):
    users = [row.user_id for row in listening.play_counts(plays).collect()]
    assert (
        sum(previous != current for previous, current in zip(users, users[1:]))
        == 2000 - 1
    )


def test_heavy_user_aggregation_is_distributed_across_tasks(
    spark, plays, credits, monkeypatch
):
    monkeypatch.setattr(listening, "BUSY_ROWS", 10_000)
    skewed_df = materialize(plays.withColumn("user_id", lit("shared")))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = (
            listening.play_counts(skewed_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len({row.task for row in counts}) > 4
    assert_rows(
        listening.count_plays(skewed_df, "user_id", "song_id"),
        [row[:3] for row in counts],
    )
    listens_df = listening.count_user_artist_listens(skewed_df, credits)
    assert_rows(listens_df, [("shared", "a", sum(n % 97 > 0 for n in range(80_000)))])


def test_targeting_limits_shuffle_when_first_song_matches(
    spark, plays, segments, shuffles_of
):
    credits_df = spark.range(97).selectExpr(
        "string(id) song_id", "'a' artist_id", "1 credits"
    )
    targets_df = spark.createDataFrame([(0, "a")], "segment_id int, artist_id string")
    assert (
        shuffles_of(
            lambda: audience.get_targeted_listeners(
                targets_df, segments, plays, credits_df
            )
        )
        < 2
    )


def test_targeting_includes_listener_with_uncredited_first_song(spark, credits):
    rows = [
        ("first", "1"),
        ("later", "0"),
        ("later", "5"),
        ("later", "6"),
        ("never", "0"),
    ]
    plays_df = spark.createDataFrame(rows, "user_id string, song_id string")
    segments_df = plays_df.select("user_id", lit(0).alias("segment_id")).distinct()
    targets_df = spark.createDataFrame([(0, "a")], "segment_id int, artist_id string")
    listeners_df = audience.get_targeted_listeners(
        targets_df, segments_df, plays_df, credits
    )
    assert_rows(listeners_df, [(0, "a", "first"), (0, "a", "later")])


def test_sessionization_shuffles_plays_once(plays, shuffles_of):
    assert shuffles_of(lambda: habits.sessionize_plays(plays)) < 1.3


def test_heavy_user_skew_handling_preserves_sessions(plays, monkeypatch):
    user_expr = when(col("user_id") < "8", "shared").otherwise(col("user_id"))
    skewed_df = plays.withColumn("user_id", user_expr)
    expected = habits.sessionize_plays(skewed_df, 41).collect()
    monkeypatch.setattr(listening, "BUSY_ROWS", 10_000)
    heavy_user_df = skewed_df.filter(listening.is_heavy_user(skewed_df))
    assert_rows(heavy_user_df.select("user_id").distinct(), [("shared",)])
    assert sorted(habits.sessionize_plays(skewed_df, 41).collect()) == sorted(expected)


def test_interleaved_plays_are_grouped_by_user_before_shuffle(spark):
    # Synthetic plays interleaved across 5,000 users.
    columns = "md5(string(id % 5000)) user_id", "string(id % 97) song_id"
    interleaved_df = materialize(
        spark.range(200_000, numPartitions=1).selectExpr(*columns)
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: interleaved_df.repartition("user_id")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: listening.play_counts(interleaved_df))
        < baseline_bytes / 2
    )
