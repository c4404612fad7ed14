"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never increases. Each step is an aggregation and a join, so no task holds a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from earshot.operators.joins import join_lookup
from earshot.sources.workspace import IterationCheckpoint


def _get_min_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parent(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    is_min_parent = col("parent") == col("smallest")
    child = when(is_min_parent, col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, _get_min_parent(edges), "node")
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``node, root`` for every non-root node. The root is the component's minimum node."""
    checkpoint = IterationCheckpoint()
    edges = checkpoint.rewrite(
        input_edges.filter(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint.rewrite(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
