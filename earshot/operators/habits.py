"""Listening behaviour: sessionization and weekly retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from earshot.functions.dates import calendar_day, epoch_instant, week_start
from earshot.operators.cleaning import with_parsed
from earshot.operators.joins import join_lookup
from earshot.operators.listening import is_heavy_user
from earshot.sources.workspace import materialize

SESSION_GAP_SECONDS = 1800


def sessionize_plays(
    plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each user's plays into sessions, splitting on gaps longer than ``gap_seconds``.

    Returns ``user_id, session_start, session_end, play_count, song_count``. Except for heavy
    users, plays are shuffled once by user and sessionized within each partition.
    """
    is_heavy = is_heavy_user(plays)
    epoch_seconds = unix_seconds(epoch_instant("play_ts"))
    regular_plays, heavy_plays = (
        with_parsed(plays.filter(cond), "second", epoch_seconds)
        for cond in (~is_heavy, is_heavy)
    )
    regular_sessions = _sessionize_by_plays(regular_plays, gap_seconds)
    return regular_sessions.unionByName(
        _sessionize_by_time_buckets(heavy_plays, gap_seconds)
    )


def _sessionize_by_plays(plays: DataFrame, gap_seconds: int) -> DataFrame:
    second = col("second")
    user_window = Window.partitionBy("user_id").orderBy("second")
    gaps = plays.withColumn(
        "after_gap", second - lag(second).over(user_window) > gap_seconds
    )
    sessionized = gaps.withColumn("session", count_if("after_gap").over(user_window))
    return _aggregate_sessions(
        sessionized.withColumns({"first": second, "last": second, "n": lit(1)})
    )


def _sessionize_by_time_buckets(plays: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize plays without shuffling all of a user's rows to one partition.

    Produces the same sessions as ``_sessionize_by_plays``. Plays are pre-aggregated into time
    buckets too short to contain a session gap, and only the buckets are sorted. The window thus
    sees one row per bucket regardless of play volume, even for an account shared by thousands.
    """
    bucket = expr(f"second div {gap_seconds + 1}").alias("span")
    aggs = (
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("n"),
    )
    song_stats = materialize(plays.groupBy("user_id", bucket, "song_id").agg(*aggs))
    buckets = song_stats.groupBy("user_id", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("span")
    gaps = buckets.withColumn(
        "after_gap", col("first") - lag("last").over(user_window) > gap_seconds
    )
    session_id = count_if("after_gap").over(user_window).alias("session")
    bucket_sessions = gaps.select("user_id", "span", session_id)
    return _aggregate_sessions(
        join_lookup(song_stats, bucket_sessions, ["user_id", "span"])
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy("user_id", "session")
        .agg(
            timestamp_seconds(F.min("first")).alias("session_start"),
            timestamp_seconds(F.max("last")).alias("session_end"),
            F.sum("n").alias("play_count"),
            count_distinct("song_id").alias("song_count"),
        )
        .drop("session")
    )


def compute_weekly_retention(plays: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute weekly retention for users grouped by segment and first active week.

    Users without a segment are grouped under a null ``segment_id``. The partitions of both windows
    hold at most one row per week.
    """
    weekly_plays = with_parsed(
        plays, "week_start", week_start(calendar_day("play_date"))
    )
    first_week = F.min("week_start").over(Window.partitionBy("user_id"))
    active_counts = (
        weekly_plays.select("user_id", "week_start")
        .distinct()
        .withColumn("first_week", first_week)
        .join(segments, "user_id", "left")
        .groupBy("segment_id", "first_week", "week_start")
        .count()
    )
    # All members of a group are active in its first week, so the max count is the group size.
    group_users = F.max("count").over(Window.partitionBy("segment_id", "first_week"))
    return active_counts.select(
        "segment_id",
        "first_week",
        "week_start",
        group_users.alias("group_users"),
        col("count").alias("active_users"),
        (col("count") / group_users).alias("retention"),
    )
