"""Map string ids to dense integer indexes for the factor model, without collecting the ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from earshot.concurrency import map_concurrently
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import add_row_positions

ENTITY_TYPES = ("user", "song")
MAX_INDEX = 2**31 - 1


def count_partners(play_counts: DataFrame, entity_type: str) -> DataFrame:
    """Count distinct songs per user or users per song, as ``<entity_type>_id, partners``."""
    return play_counts.groupBy(f"{entity_type}_id").agg(count("*").alias("partners"))


def assign_indexes(ids: DataFrame, entity_type: str, start: int = 0) -> DataFrame:
    """Add ``<entity_type>_index``, numbered from ``start`` in descending order of ``partners``.

    Raises ``OverflowError`` if an index would not fit in a signed 32-bit integer.
    """
    id_column = f"{entity_type}_id"
    numbered, id_count = add_row_positions(ids, [desc("partners"), id_column])
    if start + id_count - 1 > MAX_INDEX:
        raise OverflowError(
            f"{start + id_count:,} {entity_type} ids do not fit a 32-bit index"
        )
    index = (col("position") + start).cast("int")
    return numbered.select(id_column, "partners", index.alias(f"{entity_type}_index"))


def build_id_index(play_counts: DataFrame, entity_type: str) -> DataFrame:
    """Build the user or song index, as ``<entity_type>_id, partners, <entity_type>_index``."""
    return assign_indexes(count_partners(play_counts, entity_type), entity_type)


def index_users_and_songs(play_counts: DataFrame) -> list[DataFrame]:
    """Build the user and song indexes. ``play_counts`` is read twice, so materialize it first."""
    return map_concurrently(
        play_counts.sparkSession,
        lambda entity_type: build_id_index(play_counts, entity_type),
        ENTITY_TYPES,
    )


def with_indexes(
    play_counts: DataFrame, user_index: DataFrame, song_index: DataFrame
) -> DataFrame:
    """Add ``user_index`` and ``song_index`` to the play counts to form the rating matrix."""
    with_user_index = join_lookup(
        play_counts, user_index.select("user_id", "user_index"), "user_id"
    )
    indexed = join_lookup(
        with_user_index, song_index.select("song_id", "song_index"), "song_id"
    )
    return indexed.select(*play_counts.columns, "user_index", "song_index")
