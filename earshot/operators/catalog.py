"""Song catalog and release announcement transformations.

Each catalog line contains a song followed by its artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    get,
    sort_array,
    unix_micros,
    when,
)

from earshot.functions.text import split_comma_fields, all_non_empty
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import first_per_group


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse lines into ``song_id, artist_ids``, skipping those without a song id.

    Every comma is a delimiter. Duplicate lines, duplicate artists and inner empty fields are kept.
    """
    fields = lines.filter(all_non_empty("line") & ~col("line").startswith(",")).select(
        split_comma_fields("line").alias("fields")
    )
    return fields.select(
        get("fields", 0).alias("song_id"),
        F.slice("fields", 2, array_size("fields")).alias("artist_ids"),
    )


def explode_credits(catalog: DataFrame) -> DataFrame:
    """Return one ``song_id, artist_id`` row per credit, including duplicates."""
    return catalog.select("song_id", explode("artist_ids").alias("artist_id"))


def count_credits(catalog: DataFrame) -> DataFrame:
    """Count credits per song and artist, so duplicate credits do not cause join fan-out."""
    return (
        explode_credits(catalog)
        .groupBy("song_id", "artist_id")
        .agg(count("*").alias("credits"))
    )


def collect_distinct_artists(df: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's ``artist_ids`` arrays into one sorted array of distinct, non-empty ids."""
    artists = df.select(*keys, explode_outer("artist_ids").alias("artist_id"))
    distinct_ids = collect_set(when(all_non_empty("artist_id"), col("artist_id")))
    return artists.groupBy(*keys).agg(sort_array(distinct_ids).alias("artist_ids"))


def get_latest_announcements(releases: DataFrame) -> DataFrame:
    """Return ``song_id, announced_at, artist_ids`` for each song's latest announcement.

    Null timestamps count as the earliest, and announcements with the same timestamp are merged.
    """
    merged = collect_distinct_artists(
        releases.filter(all_non_empty("song_id")), "song_id", "announced_at"
    )
    latest_first = [col("announced_at").isNull(), -unix_micros("announced_at")]
    return first_per_group(merged, ["song_id"], latest_first)


def get_new_song_credits(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct ``song_id, artist_id`` pairs for announced songs not in the catalog."""
    credits = explode_credits(releases).filter(all_non_empty("song_id", "artist_id"))
    return join_lookup(
        credits.distinct(), catalog.select("song_id").distinct(), "song_id", "left_anti"
    )
