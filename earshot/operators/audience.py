"""Notification routing. Audiences are planned per cohort and expanded to users only for sending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot.functions.rates import null_to_zero
from earshot.operators.joins import join_lookup, join_members
from earshot.operators.listening import (
    filter_credited_plays,
    listen_rows,
    count_user_artist_listens,
)
from earshot.sources.workspace import materialize


def route_notifications(subjects: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each notification to every cohort whose target artist it references."""
    return subjects.join(targets, "artist_id").select(
        "notify_id", "segment_id", "artist_id"
    )


def route_with_unmatched(subjects: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct ``notify_id, segment_id`` routes.

    A notification also gets one row with a null ``segment_id`` if any of its artists has no cohort.
    """
    return (
        subjects.join(targets, "artist_id", "left")
        .select("notify_id", "segment_id")
        .distinct()
    )


def _get_unmatched_notifications(routes: DataFrame) -> DataFrame:
    return routes.filter(col("segment_id").isNull()).select("notify_id")


def get_recipients(routes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each notification's recipients. A user has one cohort, so there are no duplicates."""
    return join_members(segments, routes).select(
        "notify_id", "user_id", "segment_id", "artist_id"
    )


def get_recipients_with_unmatched(routes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return recipients for ``route_with_unmatched``, plus a null-user row per unmatched route."""
    routes = materialize(routes)
    members = join_members(segments, routes).select(
        "notify_id", "segment_id", "user_id"
    )
    return members.unionByName(
        _get_unmatched_notifications(routes), allowMissingColumns=True
    )


def get_recipient_listens(
    routes: DataFrame, segments: DataFrame, plays: DataFrame, credit_rows: DataFrame
) -> DataFrame:
    """Return one ``notify_id, user_id, artist_id`` row per listen by a recipient.

    An unmatched route from ``route_with_unmatched`` produces one row with a null user and artist.
    The result is as large as the recipients' listening history, so filter ``routes`` to the
    relevant notifications first.
    """
    routes = materialize(routes)
    listeners = materialize(
        join_members(segments, routes).select("notify_id", "user_id")
    )
    listens = listen_rows(plays, credit_rows, listeners).select(
        "notify_id", "user_id", "artist_id"
    )
    return listens.unionByName(
        _get_unmatched_notifications(routes), allowMissingColumns=True
    )


def get_targeted_listeners(
    targets: DataFrame, segments: DataFrame, plays: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return ``segment_id, artist_id, user_id`` for targeted cohort members with any listen.

    Checking one song per member matches most of them. Only the rest have all their plays looked up.
    """
    members = materialize(
        join_members(segments, targets.select("segment_id", "artist_id"))
    )
    credited_songs = (
        credits.select("song_id").distinct().withColumn("is_credited", lit(True))
    )
    song_per_user = plays.groupBy("user_id").agg(F.min("song_id").alias("song_id"))
    song_per_member = song_per_user.join(members, "user_id", "left_semi")
    first_pass = materialize(
        join_lookup(song_per_member, credited_songs, "song_id", "left").drop("song_id")
    )
    unmatched_users = materialize(
        first_pass.filter(col("is_credited").isNull()).select("user_id")
    )
    fallback_plays = filter_credited_plays(
        join_lookup(plays, unmatched_users, "user_id", "left_semi"), credits
    )
    matched_users = first_pass.filter("is_credited").select("user_id")
    listeners = matched_users.union(fallback_plays.select("user_id").distinct())
    return members.join(listeners, "user_id").select(
        "segment_id", "artist_id", "user_id"
    )


def get_artist_audience(
    artist_id: str | None,
    targets: DataFrame,
    segments: DataFrame,
    plays: DataFrame,
    credits: DataFrame,
) -> DataFrame:
    """Return the members of an artist's cohorts with their ``own_listens`` count for the artist."""
    is_artist = col("artist_id") == lit(artist_id)
    members = join_members(
        segments, targets.filter(is_artist).select("segment_id", "artist_id")
    )
    credits = materialize(credits.filter(is_artist))
    listens = count_user_artist_listens(
        filter_credited_plays(plays, credits), credits
    ).drop("artist_id")
    return members.join(listens, "user_id", "left").select(
        "user_id",
        "artist_id",
        "segment_id",
        null_to_zero("listens").alias("own_listens"),
    )


def get_release_recipients(
    new_credits: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return ``song_id, user_id, artist_id``: each new song's recipients and the matched artist."""
    song_routes = new_credits.join(targets, "artist_id").select(
        "song_id", "segment_id", "artist_id"
    )
    return join_members(segments, song_routes).select("song_id", "user_id", "artist_id")


def filter_to_audience(
    df: DataFrame, routes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Keep ``notify_id, user_id`` rows whose user is a recipient, and add the route columns."""
    return join_lookup(
        join_lookup(df, segments, "user_id"), routes, ["notify_id", "segment_id"]
    )
