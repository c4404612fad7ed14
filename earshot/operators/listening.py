"""Aggregate plays into listen counts. Most of the data reduction happens here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from earshot.operators.joins import fits_broadcast, join_lookup
from earshot.operators.ranking import first_per_group, top_per_group

# Maximum chunk size when exploding a count back into rows.
ROWS_PER_PIECE = 100_000
# Approximate row count above which a user is split across several tasks.
BUSY_ROWS = 200_000
_SAMPLED_SHARE = 0.001


def is_heavy_user(plays: DataFrame) -> Column:
    """Return a predicate for users with over ``BUSY_ROWS`` rows, estimated eagerly from a sample.

    Use it only to decide how work is distributed; results must never depend on it.
    """
    sampled = plays.select("user_id").dropna().sample(_SAMPLED_SHARE, seed=0)
    heavy_users = (
        sampled.groupBy("user_id")
        .count()
        .filter(col("count") > BUSY_ROWS * _SAMPLED_SHARE)
    )
    return (
        col("user_id")
        .isin([user_id for user_id, _ in heavy_users.collect()])
        .eqNullSafe(True)
    )


def _aggregate_per_user(
    df: DataFrame, key: str, agg_expr: Column, is_heavy: Column
) -> DataFrame:
    """Compute ``agg_expr`` per user and key, with the output clustered by user.

    ``user_id`` makes up most of a row's size. Partitioning by user alone lets it compress in this
    shuffle, in materialized tables and in later shuffles by user. Heavy users are also partitioned
    by key. Partitions are sorted first, since repeated ids compress only when close together.
    """
    partition_key = F.hash("user_id", when(is_heavy, col(key)))
    # Spark eliminates a sort separated from a count only by projections; the explode prevents that.
    presorted = df.sortWithinPartitions("user_id", key).withColumn(
        "piece", explode(array(partition_key))
    )
    totals = (
        presorted.repartition("piece").groupBy("piece", "user_id", key).agg(agg_expr)
    )
    return totals.drop("piece").sortWithinPartitions("user_id")


def _frequency_agg(plays: DataFrame) -> Column:
    return (F.sum("frequency") if "frequency" in plays.columns else F.count("*")).alias(
        "frequency"
    )


def _listens_agg() -> Column:
    return F.sum(col("frequency") * col("credits")).alias("listens")


def count_plays(plays: DataFrame, *keys: str) -> DataFrame:
    """Count plays per key as ``frequency``, from raw plays or pre-aggregated counts."""
    return plays.groupBy(*keys).agg(_frequency_agg(plays))


def play_counts(plays: DataFrame) -> DataFrame:
    """Return ``user_id, song_id, frequency``, the ratings used to train the factor model."""
    if fits_broadcast(plays):
        return count_plays(plays, "user_id", "song_id")
    return _aggregate_per_user(
        plays, "song_id", _frequency_agg(plays), is_heavy_user(plays)
    )


def _ensure_play_counts(plays: DataFrame, *keys: str) -> DataFrame:
    """Count plays per key, skipping the shuffle if ``plays`` is already at that grain."""
    return (
        plays
        if set(plays.columns) == {*keys, "frequency"}
        else count_plays(plays, *keys)
    )


def count_artist_listens(plays: DataFrame, credits: DataFrame, *keys: str) -> DataFrame:
    """Count ``listens`` per key and artist. A play counts in full for every credit on its song.

    Plays are aggregated before the catalog join, so a popular song contributes one row per key.
    """
    return (
        _ensure_play_counts(plays, *keys, "song_id")
        .join(credits, "song_id")
        .groupBy(*keys, "artist_id")
        .agg(_listens_agg())
    )


def count_user_artist_listens(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Count listens per user and artist, as ``user_id, artist_id, listens``."""
    if fits_broadcast(plays):
        return count_artist_listens(plays, credits, "user_id")
    is_heavy = is_heavy_user(plays)
    if "frequency" not in plays.columns:
        plays = _aggregate_per_user(plays, "song_id", _frequency_agg(plays), is_heavy)
    return _aggregate_per_user(
        join_lookup(plays, credits, "song_id"), "artist_id", _listens_agg(), is_heavy
    )


def count_segment_artist_listens(
    plays: DataFrame, credits: DataFrame, segments: DataFrame, *keys: str
) -> DataFrame:
    """Count ``listens`` per segment, ``keys`` and artist, dropping users without a segment.

    User ids are shuffled at most once. That shuffle partitions plays by user in input order, so
    runs of the same id compress, and it splits a shared account across several tasks.
    """
    if fits_broadcast(segments):
        segment_plays = plays.join(broadcast(segments), "user_id")
    else:
        segment_plays = join_lookup(plays, segments, "user_id")
    return count_artist_listens(segment_plays, credits, "segment_id", *keys)


def explode_play_counts(plays: DataFrame) -> DataFrame:
    """Return one row per play. Large counts are chunked and repartitioned before exploding."""
    if "frequency" not in plays.columns:
        return plays
    remaining = explode(sequence("frequency", lit(1), lit(-ROWS_PER_PIECE)))
    num_partitions = plays.sparkSession.sparkContext.defaultParallelism
    chunks = plays.withColumn("frequency", remaining).repartition(
        num_partitions, *plays.columns
    )
    play_index = explode(sequence(lit(1), least("frequency", lit(ROWS_PER_PIECE))))
    return chunks.withColumn("frequency", play_index).drop("frequency")


def listen_rows(
    plays: DataFrame, exploded_credits: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Return one row per listen and matching ``listeners`` row, with the credited ``artist_id``."""
    listener_plays = explode_play_counts(join_lookup(plays, listeners, "user_id"))
    return join_lookup(listener_plays, exploded_credits, "song_id")


def filter_credited_plays(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Filter plays to songs in ``credits``, pre-aggregating them if the join needs a shuffle."""
    songs = credits.select("song_id").distinct()
    if not fits_broadcast(songs):
        plays = _ensure_play_counts(plays, "user_id", "song_id")
    return join_lookup(plays, songs, "song_id", "left_semi")


def sum_listens(listens: DataFrame, key: str, name: str = "total") -> DataFrame:
    """Sum ``listens`` per key."""
    return listens.groupBy(key).agg(F.sum("listens").alias(name))


def rank_user_artists(user_listens: DataFrame, count: int) -> DataFrame:
    """Return each user's top artists with their rank (``place``) and the user's ``total`` listens."""
    top_artists = top_per_group(
        user_listens, ["user_id"], [desc("listens"), "artist_id"], count
    )
    return top_artists.join(sum_listens(user_listens, "user_id"), "user_id")


def select_top_artist(listens: DataFrame, *keys: str) -> DataFrame:
    """Return the row of the artist with the most listens for each key."""
    return first_per_group(listens, keys, [-col("listens"), "artist_id"])
