"""Artist similarity based on shared fans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, desc, lit

from earshot.operators.cleaning import get_known_notifications
from earshot.operators.components import connected_components
from earshot.operators.ctr import clickers
from earshot.operators.joins import join_lookup
from earshot.operators.listening import sum_listens
from earshot.operators.ranking import top_per_group
from earshot.sources.workspace import materialize

# A user is a fan of any artist that accounts for at least 1/10 of their listens.
FAN_SHARE_DENOMINATOR = 10
# Minimum number of shared fans for two artists to be related.
MIN_SHARED_FANS = 2
# An edge in the community graph requires a Jaccard similarity of at least 1/20.
LINK_SIMILARITY_DENOMINATOR = 20
SIMILAR_ARTIST_COUNT = 5


def find_fans(user_listens: DataFrame) -> DataFrame:
    """Return a materialized table of ``user_id, artist_id`` pairs where the user is a fan."""
    with_totals = join_lookup(
        user_listens, sum_listens(user_listens, "user_id"), "user_id"
    )
    fans = with_totals.filter(col("listens") * FAN_SHARE_DENOMINATOR >= col("total"))
    return materialize(fans.select("user_id", "artist_id"))


def compute_fan_overlaps(fans: DataFrame) -> DataFrame:
    """Return ``artist_id, other_id, shared_fans, either_fans`` for related artists.

    Each pair appears in both directions. The self-join is keyed by user rather than artist, and a
    user can be a fan of at most ``FAN_SHARE_DENOMINATOR`` artists, so the cost is linear in the
    number of users regardless of how many fans an artist has.
    """
    other_fans = fans.withColumnRenamed("artist_id", "other_id")
    pairs = (
        fans.join(other_fans, "user_id")
        .filter(col("artist_id") != col("other_id"))
        .groupBy("artist_id", "other_id")
        .agg(count("*").alias("shared_fans"))
        .filter(col("shared_fans") >= MIN_SHARED_FANS)
    )
    fan_counts = fans.groupBy("artist_id").count()
    pairs = join_lookup(pairs, fan_counts.toDF("artist_id", "own_fans"), "artist_id")
    pairs = join_lookup(pairs, fan_counts.toDF("other_id", "other_fans"), "other_id")
    union_size = col("own_fans") + col("other_fans") - col("shared_fans")
    return pairs.select(
        "artist_id", "other_id", "shared_fans", union_size.alias("either_fans")
    )


def find_similar_artists(
    fans: DataFrame, top_n: int = SIMILAR_ARTIST_COUNT
) -> DataFrame:
    """Return each artist's most similar artists by the Jaccard ``similarity`` of their fans."""
    scored = compute_fan_overlaps(fans).select(
        "artist_id",
        col("other_id").alias("similar_artist_id"),
        "shared_fans",
        (col("shared_fans") / col("either_fans")).alias("similarity"),
    )
    top_similar = top_per_group(
        scored, ["artist_id"], [desc("similarity"), "similar_artist_id"], top_n
    )
    return top_similar.select(
        "artist_id", "place", "similar_artist_id", "shared_fans", "similarity"
    )


def find_artist_communities(fans: DataFrame) -> DataFrame:
    """Assign each artist with fans to a connected component, keyed by its smallest ``artist_id``."""
    edges = compute_fan_overlaps(fans).filter(
        (col("artist_id") < col("other_id"))
        & (col("shared_fans") * LINK_SIMILARITY_DENOMINATOR >= col("either_fans"))
    )
    roots = connected_components(edges, "artist_id", "other_id").toDF(
        "artist_id", "root"
    )
    members = (
        fans.select("artist_id")
        .distinct()
        .join(roots, "artist_id", "left")
        .select("artist_id", coalesce("root", "artist_id").alias("community_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("community_id")).count()
    size = (coalesce("count", lit(0)) + 1).alias("community_size")
    return join_lookup(members, non_root_counts, "community_id", "left").select(
        *members.columns, size
    )


def measure_audience_expansion(
    fans: DataFrame, subjects: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Count users and clickers among fans of each notification's own and similar artists."""
    similar_artists = subjects.join(find_similar_artists(fans), "artist_id").select(
        "notify_id",
        col("similar_artist_id").alias("artist_id"),
        lit(False).alias("own"),
    )
    artists = materialize(
        subjects.withColumn("own", lit(True))
        .unionByName(similar_artists)
        .groupBy("notify_id", "artist_id")
        .agg(bool_or("own").alias("own"))
    )

    def count_distinct_users(fan_matches: DataFrame, suffix: str) -> DataFrame:
        is_own = col("own")
        return (
            fan_matches.groupBy("notify_id", "user_id")
            .agg(bool_or(is_own).alias("own"))
            .groupBy("notify_id")
            .agg(
                count_if(is_own).alias(f"own_{suffix}"),
                count_if(~is_own).alias(f"added_{suffix}"),
            )
        )

    # Repartition fans by user before the join to avoid shuffling the much larger send list.
    sent = join_lookup(fans.repartition("user_id"), artists, "artist_id")
    clicking_fans = join_lookup(clickers(clicks), fans, "user_id")
    clicked = join_lookup(clicking_fans, artists, ["notify_id", "artist_id"])
    return (
        get_known_notifications(subjects)
        .join(count_distinct_users(sent, "users"), "notify_id", "left")
        .join(count_distinct_users(clicked, "clickers"), "notify_id", "left")
        .select(
            "notify_id", "own_users", "own_clickers", "added_users", "added_clickers"
        )
        .fillna(0)
    )
