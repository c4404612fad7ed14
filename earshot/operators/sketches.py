"""Approximate aggregates from bounded-size sketches, where exact results need a large shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from earshot.functions.rates import null_to_zero
from earshot.operators.listening import play_counts
from earshot.sources.workspace import materialize

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The rank error of an approximate percentile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.002


def build_listener_sketches(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute exact ``listens`` and a HyperLogLog sketch of ``listeners`` per artist.

    Plays are aggregated per song before the catalog join, so a popular song is a single row.
    """
    song_sketches = plays.groupBy("song_id").agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners"),
    )
    return (
        song_sketches.join(credits, "song_id")
        .groupBy("artist_id")
        .agg(
            F.sum(col("plays") * col("credits")).alias("listens"),
            hll_union_agg("listeners").alias("listeners"),
        )
    )


def estimate_artist_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist, as ``artist_id, listens, approx_listeners``."""
    estimate = hll_sketch_estimate("listeners").alias("approx_listeners")
    return sketches.select("artist_id", "listens", estimate)


def estimate_notification_reach(sketches: DataFrame, subjects: DataFrame) -> DataFrame:
    """Estimate the distinct listeners across all of each notification's artists."""
    estimate = hll_sketch_estimate(hll_union_agg("listeners"))
    return (
        subjects.join(sketches, "artist_id", "left")
        .groupBy("notify_id")
        .agg(
            count("*").alias("artist_count"),
            null_to_zero(estimate).alias("approx_listeners"),
        )
    )


def estimate_activity_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of plays per user-song pair, songs per user and users per song."""
    counts = materialize(play_counts(plays))
    pair_count = count("*").alias("value")
    measures = {
        "plays_per_pair": counts.select(col("frequency").alias("value")),
        "songs_per_user": counts.groupBy("user_id").agg(pair_count),
        "users_per_song": counts.groupBy("song_id").agg(pair_count),
    }

    def estimate_percentiles(measure: str, values: DataFrame) -> DataFrame:
        estimates = percentile_approx(
            "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        return (
            values.agg(count("*").alias("value_count"), estimates.alias("estimates"))
            .select(
                "*", posexplode(lit(list(percentiles))).alias("position", "percentile")
            )
            .select(
                lit(measure).alias("measure"),
                "percentile",
                "value_count",
                get("estimates", "position").alias("approx_value"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (estimate_percentiles(*measure) for measure in measures.items()),
    )


def find_heavy_hitters(
    plays: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``kind, id, approx_plays`` for songs and users with at least ``min_share`` of plays.

    A frequent-items pass keeps at most ``2 / min_share`` candidates per kind, with no false
    negatives. A second pass counts the candidates and groups all other ids under null.
    """
    ids = plays.select(col("song_id").alias("song"), col("user_id").alias("user"))
    frequent_items = ids.stat.freqItems(ids.columns, min_share / 2)
    candidates = frequent_items.select(
        explode(array_union(*frequent_items.columns)).alias("id")
    )
    return (
        ids.unpivot([], ids.columns, "kind", "value")
        .join(broadcast(candidates), col("value") == col("id"), "left")
        .groupBy("kind", "id")
        .agg(count("*").alias("approx_plays"))
        .withColumn("total", F.sum("approx_plays").over(Window.partitionBy("kind")))
        .filter(
            col("id").isNotNull() & (col("approx_plays") >= min_share * col("total"))
        )
        .drop("total")
    )
