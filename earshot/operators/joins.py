"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if no adjacent operator relies on the
same partitioning. Shuffling on a hash of the key, which no other operator uses, allows the split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from earshot.sources.workspace import materialize

_DIGEST_COLUMN = "key_digest"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planned size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is within the broadcast threshold. Otherwise skewed keys are
    split across several tasks.
    """
    join_keys = [on] if isinstance(on, str) else on
    # Align the key types: equal numbers have equal hashes only if their types match.
    mismatched_types = dict(set(df.dtypes) - set(lookup.dtypes))
    key_hash = F.hash(
        *(
            col(k).try_cast(mismatched_types[k]) if k in mismatched_types else k
            for k in join_keys
        )
    )
    df, lookup = (side.withColumn(_DIGEST_COLUMN, key_hash) for side in (df, lookup))
    return df.join(lookup, [*join_keys, _DIGEST_COLUMN], how).drop(_DIGEST_COLUMN)


def gather(df: DataFrame, key: str) -> DataFrame:
    """Rebalance by ``key``, co-locating each key's rows but allowing skewed keys to be split."""
    return (
        df.withColumn(_DIGEST_COLUMN, F.hash(key))
        .hint("rebalance", _DIGEST_COLUMN)
        .drop(_DIGEST_COLUMN)
    )


def join_members(
    segments: DataFrame, segment_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each segment member to that segment's rows in ``segment_lookup``.

    Segments are few and some are huge, so members are never shuffled by ``segment_id`` alone.
    Unless the lookup is known to be small, it is materialized to determine its size. It is
    broadcast if it fits; otherwise the join key is salted into ``defaultParallelism`` buckets.
    """
    if not fits_broadcast(segment_lookup):
        segment_lookup = materialize(segment_lookup)
    if fits_broadcast(segment_lookup):
        return segments.join(broadcast(segment_lookup), "segment_id", how)
    num_salts = segments.sparkSession.sparkContext.defaultParallelism
    salted = segments.withColumn("salt", pmod(F.hash("user_id"), lit(num_salts)))
    replicated = join_lookup(
        segment_lookup, salted.select("segment_id", "salt").distinct(), "segment_id"
    )
    return salted.join(replicated, ["segment_id", "salt"], how).drop("salt")
