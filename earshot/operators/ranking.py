"""Ranking operators that avoid sorting a whole table or skewed group in a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from earshot.functions.vectors import array_literal
from earshot.sources.workspace import materialize

Order = Sequence[Column | str]


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the smallest ``order_by`` values in each group.

    Negate a column for descending order. Partial aggregation means that each task shuffles only
    one row per group.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("first")).select(*keys, "first.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def add_row_positions(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Add each row's 0-based ``position`` in a total order; return the result and the row count.

    Range partitions are sorted and numbered in parallel, then materialized so that executor loss
    cannot renumber them. Only one row per partition is collected, to compute its offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("range").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["range"] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = total_rows - min_serial
        total_rows += row_count
    position = col("serial") + get(array_literal(offsets, "bigint"), "range")
    return partitioned.select(*df.columns, position.alias("position")), total_rows


def add_prefix_sums(
    df: DataFrame, order_by: Order, **amounts: Column | str
) -> DataFrame:
    """Add an exclusive prefix sum of each integer column in ``amounts``, named by its keyword.

    Range partitions are summed in parallel and materialized, as in ``add_row_positions``.
    Ties are ordered arbitrarily. Amounts must not be null.
    """
    preceding_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: coalesce(F.sum(amount).over(preceding_window), lit(0))
        for name, amount in amounts.items()
    }
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    with_local_sums = materialize(materialize(partitioned).withColumns(local_sums))
    totals = (
        with_local_sums.groupBy("range").agg(*map(F.sum, amounts.values())).collect()
    )
    partition_sums = np.zeros(
        (max((row["range"] for row in totals), default=0) + 1, len(amounts)), np.int64
    )
    for partition_id, *sums in totals:
        partition_sums[partition_id] = sums
    global_sums = (
        (col(name) + get(array_literal(offsets.tolist(), "bigint"), "range")).alias(
            name
        )
        for name, offsets in zip(
            amounts, (partition_sums.cumsum(axis=0) - partition_sums).T
        )
    )
    return with_local_sums.select(*df.columns, *global_sums)
