"""Filters that drop invalid rows without modifying the remaining ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, count, explode, sort_array

from earshot.functions.dates import calendar_day
from earshot.functions.text import all_non_empty
from earshot.operators.joins import join_lookup


def drop_incomplete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null or empty value in any of the given string columns (default: all)."""
    return df.filter(all_non_empty(*(columns or df.columns)))


def clean_plays(plays: DataFrame) -> DataFrame:
    """Drop plays missing a user or song id. The time and date are not validated."""
    return drop_incomplete(plays, "user_id", "song_id")


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks missing a notification or user id. The date is not validated."""
    return drop_incomplete(clicks, "notify_id", "user_id")


def filter_dated_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks missing a notification id, user id or date. The date may still be invalid."""
    return drop_incomplete(clicks, "notify_id", "user_id", "click_date")


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as column ``name`` and drop rows where it is null."""
    # The explode blocks predicate pushdown, which would evaluate the expression a second time.
    parsed = df.withColumn(name, expr).withColumn(name, explode(array(name)))
    return parsed.filter(col(name).isNotNull())


def with_day(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into a ``day`` column and drop rows without a valid date."""
    return with_parsed(df, "day", calendar_day(column))


def get_notification_artist_pairs(notification_artists: DataFrame) -> DataFrame:
    """Return distinct ``notify_id, artist_id`` pairs where both ids are non-empty."""
    return drop_incomplete(
        notification_artists.select("notify_id", "artist_id")
    ).distinct()


def collect_notification_artists(notification_artists: DataFrame) -> DataFrame:
    """Return sorted, distinct ``artist_ids`` and a ``row_count`` per notification.

    The count includes duplicate rows.
    """
    return (
        drop_incomplete(notification_artists, "notify_id", "artist_id")
        .groupBy("notify_id")
        .agg(
            sort_array(collect_set("artist_id")).alias("artist_ids"),
            count("*").alias("row_count"),
        )
    )


def get_known_notifications(subjects: DataFrame) -> DataFrame:
    """Return the distinct ``notify_id`` values that have at least one artist."""
    return subjects.select("notify_id").distinct()


def filter_to_known_notifications(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keep rows with a known ``notify_id``, without fan-out for multi-artist notifications."""
    return join_lookup(df, get_known_notifications(subjects), "notify_id", "left_semi")


def filter_to_announced_artists(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keep rows whose ``artist_id`` appears in at least one notification."""
    return join_lookup(
        df, subjects.select("artist_id").distinct(), "artist_id", "left_semi"
    )


def get_valid_clicks(clicks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return ``notify_id, user_id`` for every complete click on a known notification."""
    return filter_to_known_notifications(
        filter_dated_clicks(clicks).select("notify_id", "user_id"), subjects
    )
