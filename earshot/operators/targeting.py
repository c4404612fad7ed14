"""Select the target artist that each segment is notified about.

In this module, ``listens`` has the schema ``segment_id, artist_id, listens``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    min_by,
    sort_array,
    struct,
    when,
)

from earshot.functions.dates import week_start
from earshot.functions.rates import null_to_zero
from earshot.operators.cleaning import filter_to_announced_artists, with_day
from earshot.operators.joins import join_lookup
from earshot.operators.listening import (
    select_top_artist,
    count_segment_artist_listens,
    sum_listens,
)
from earshot.operators.ranking import first_per_group, top_per_group
from earshot.sources.workspace import materialize


def count_segment_users(segments: DataFrame) -> DataFrame:
    """Count users per segment, as ``segment_id, user_count``."""
    return segments.groupBy("segment_id").agg(count("*").alias("user_count"))


def choose_targets(listens: DataFrame) -> DataFrame:
    """Select each segment's top artist by listens. Several segments may share an artist."""
    return select_top_artist(listens, "segment_id")


def choose_targets_with_margin(listens: DataFrame) -> DataFrame:
    """Select each segment's top artist, with its ``margin`` in listens over the runner-up."""
    top_two = top_per_group(listens, ["segment_id"], [desc("listens"), "artist_id"], 2)
    runner_up_listens = null_to_zero(F.max(when(col("place") == 2, col("listens"))))
    return top_two.groupBy("segment_id").agg(
        min_by("artist_id", "place").alias("artist_id"),
        F.max("listens").alias("listens"),
        (F.max("listens") - runner_up_listens).alias("margin"),
    )


def keep_one_segment_per_artist(targets: DataFrame) -> DataFrame:
    """Keep the segment with the most listens per artist, and count the ``dropped_segments``."""
    return targets.groupBy("artist_id").agg(
        min_by("segment_id", struct(-col("listens"), "segment_id")).alias("segment_id"),
        F.max("listens").alias("listens"),
        (count("*") - 1).alias("dropped_segments"),
    )


def merge_segments_by_artist(targets: DataFrame, segments: DataFrame) -> DataFrame:
    """Merge each artist's segments into one row of ``segment_ids, user_count, listens``."""
    return (
        targets.join(count_segment_users(segments), "segment_id")
        .groupBy("artist_id")
        .agg(
            sort_array(collect_list("segment_id")).alias("segment_ids"),
            F.sum("user_count").alias("user_count"),
            F.sum("listens").alias("listens"),
        )
    )


def find_most_targeted_artist(targets: DataFrame) -> str | None:
    """Return the artist targeted by the most segments, or None if there are no targets."""
    top_artist = (
        targets.groupBy("artist_id").count().orderBy(desc("count"), "artist_id").first()
    )
    return top_artist["artist_id"] if top_artist else None


def _with_total(
    df: DataFrame, listens: DataFrame, key: str, output_column: str
) -> DataFrame:
    return join_lookup(df, sum_listens(listens, key, output_column), key)


def choose_distinctive_targets(listens: DataFrame) -> DataFrame:
    """Select the artist whose listens most exceed ``expected_listens`` in each segment.

    Expected listens assume that the segment follows the overall distribution of artists.
    """
    listens = materialize(listens)
    totals = _with_total(listens, listens, "segment_id", "segment_total")
    totals = _with_total(totals, listens, "artist_id", "artist_total")
    totals = totals.withColumn("total", listens.agg(F.sum("listens")).scalar())
    # Compare integers scaled by the grand total, so floating-point error cannot affect ties.
    expected = col("segment_total").cast("decimal(18,0)") * col("artist_total")
    actual = col("listens").cast("decimal(18,0)") * col("total")
    targets = first_per_group(totals, ["segment_id"], [expected - actual, "artist_id"])
    expected_listens = (expected.cast("double") / col("total")).alias(
        "expected_listens"
    )
    return targets.select("segment_id", "artist_id", "listens", expected_listens)


def find_untargeted_artists(listens: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return announced artists that no segment targets.

    Each artist's ``fallback_segment_id`` is the segment where its share of listens is highest.
    """
    listens = materialize(listens)
    untargeted = (
        subjects.groupBy("artist_id")
        .agg(count("*").alias("notifications"))
        .join(choose_targets(listens), "artist_id", "left_anti")
    )
    announced_listens = filter_to_announced_artists(listens, subjects)
    share_sort_key = struct(-col("listens") / col("segment_total"), "segment_id")
    fallbacks = (
        _with_total(announced_listens, listens, "segment_id", "segment_total")
        .groupBy("artist_id")
        .agg(
            F.sum("listens").alias("listens"),
            min_by("segment_id", share_sort_key).alias("fallback_segment_id"),
        )
    )
    return untargeted.join(fallbacks, "artist_id", "left").withColumn(
        "listens", null_to_zero("listens")
    )


def choose_weekly_targets(
    plays: DataFrame, credits: DataFrame, segments: DataFrame
) -> DataFrame:
    """Select each segment's top artist per ``week_start``, with the ``previous_artist_id``."""
    weekly_plays = with_day(plays, "play_date").withColumn(
        "week_start", week_start(col("day"))
    )
    listens = count_segment_artist_listens(
        weekly_plays, credits, segments, "week_start"
    )
    segment_window = Window.partitionBy("segment_id").orderBy("week_start")
    return select_top_artist(listens, "segment_id", "week_start").withColumn(
        "previous_artist_id", lag("artist_id").over(segment_window)
    )


def build_target_history(
    plays: DataFrame, credits: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build the history of each segment's top artist by cumulative listens.

    Returns ``segment_id, artist_id, since, until``. A row is valid from the end of day ``since``
    to the end of day ``until``, which is null for the current row. Running totals never decrease,
    so the top artist on a day has the highest total reached on or before it, and no dense
    artist-by-day table is needed. Each window partition holds at most one row per calendar day.
    """
    daily_listens = count_segment_artist_listens(
        with_day(plays, "play_date"), credits, segments, "day"
    )
    running_total = F.sum("listens").over(
        Window.partitionBy("segment_id", "artist_id").orderBy("day")
    )
    daily_top = select_top_artist(
        daily_listens.withColumn("listens", running_total), "segment_id", "day"
    )
    segment_window = Window.partitionBy("segment_id").orderBy("day")
    top_artist = min_by("artist_id", struct(-col("listens"), "artist_id")).over(
        segment_window
    )
    changes = (
        daily_top.select("segment_id", "day", top_artist.alias("artist_id"))
        .withColumn("previous", lag("artist_id").over(segment_window))
        .filter(~col("artist_id").eqNullSafe(col("previous")))
    )
    until = lead("day").over(segment_window).alias("until")
    return changes.select("segment_id", "artist_id", col("day").alias("since"), until)
