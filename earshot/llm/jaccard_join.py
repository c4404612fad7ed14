"""Exact Jaccard self-join of documents on word shingles, and its connected components.

``set_blocking`` assigns the distinct shingle sets to blocking cells. Cells are split into bounded
tiles, and within each tile a count-vector R-tree (``count_tree``) finds and verifies the pairs.

Large clusters of near-duplicates are connected without enumerating their pairs. First, each cell's
most representative member, the pivot, probes every tile, which links nearly all members. Only the
members still disconnected from the pivot probe every tile in a second pass. Tiles emit label merges
rather than pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from earshot.llm.batches import find_run_starts
from earshot.llm.count_tree import SimilaritySettings, Tile
from earshot.llm.documents import select_documents_by_key
from earshot.llm.set_blocking import (
    assign_blocking_cells,
    count_exclusive_items,
    sketch_documents,
    suspect_sets,
)
from earshot.operators.components import connected_components
from earshot.operators.joins import join_lookup
from earshot.sources.workspace import materialize, materialized

# On average a tile holds at most this many sets, and fewer if they are larger than usual.
SETS_PER_TILE = 64
_TYPICAL_SHINGLE_COUNT = 2048

Edges = tuple[np.ndarray, np.ndarray]
TileJoin = Callable[[Tile, np.ndarray, np.ndarray], Edges]


def _tile_count(tile_sets: int) -> Column:
    """Return an aggregate expression for the number of tiles a group of sets needs."""
    weight = F.sum(greatest("size", lit(_TYPICAL_SHINGLE_COUNT)))
    return least(ceil(weight / (tile_sets * _TYPICAL_SHINGLE_COUNT)), count("*"))


@materialized
def _get_candidate_members(
    sets: DataFrame, similarity: SimilaritySettings, tile_sets: int
) -> DataFrame:
    """Return ``cell, node, size, pivot, tiles`` for sets that could match another in their cell."""
    exclusive_counts = count_exclusive_items(sets, "node", "shingles")
    sizes = (
        sets.select("node", "size")
        .join(exclusive_counts, "node", "left")
        .fillna(0, "unshared")
    )
    members = materialize(assign_blocking_cells(sets).join(sizes, "node"))
    cells = members.groupBy("cell").agg(
        F.min("size").alias("smallest"),
        min_by("node", struct(col("unshared") / col("size"), "node")).alias("pivot"),
        _tile_count(tile_sets).alias("tiles"),
    )
    max_overlap = col("size") - col("unshared")
    is_candidate = similarity.reached(
        max_overlap, col("size") + greatest("smallest", max_overlap)
    )
    candidates = join_lookup(members, cells, "cell").filter(is_candidate)
    return candidates.select("cell", "node", "size", "pivot", "tiles")


def _probe_tiles(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    join_fn: TileJoin,
) -> DataFrame:
    """Match each probe against every tile in its cell using ``join_fn``; return ``left, right``.

    ``members`` needs a ``label``, a probe flag (``visits``) and a probe bucket count (``parties``).
    """

    def assign_tiles(tiles: Column, probe_buckets: Column, is_probe: bool) -> DataFrame:
        selected = members.filter("visits") if is_probe else members
        assigned = selected.withColumn("tile", tiles).withColumn("party", probe_buckets)
        probe = lit(is_probe).alias("probe")
        return assigned.select("cell", "tile", "party", "node", "label", probe)

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def join_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("node", "ascending"), ("probe", "descending")])
        rows = rows.take(find_run_starts(rows["node"].to_numpy()))
        shingles = rows["shingles"].combine_chunks()
        tile = Tile(
            shingles.flatten().to_numpy(),
            shingles.value_lengths().to_numpy(),
            similarity,
        )
        left, right = join_fn(
            tile, rows["label"].to_numpy(), np.flatnonzero(rows["probe"].to_numpy())
        )
        return pa.table({"left": left, "right": right})

    build_side = assign_tiles(
        hash_to_bucket("tiles"), explode_buckets("parties"), False
    )
    probe_side = assign_tiles(explode_buckets("tiles"), hash_to_bucket("parties"), True)
    with_shingles = join_lookup(
        build_side.union(probe_side), sets.select("node", "shingles"), "node"
    )
    tiles = with_shingles.groupBy("cell", "tile", "party")
    return tiles.applyInArrow(join_tile, "left bigint, right bigint").distinct()


def _find_label_merges(tile: Tile, labels: np.ndarray, probes: np.ndarray) -> Edges:
    """Return the old and new label of each set that the probes connect to a smaller label."""
    merged = tile.merge_labels(labels, probes)
    return labels[labels != merged], merged[labels != merged]


def _find_all_label_merges(tile: Tile, labels: np.ndarray, probes: np.ndarray) -> Edges:
    """Find label merges using every set as a probe, starting with ``probes``."""
    return _find_label_merges(
        tile, labels, np.append(probes, np.setdiff1d(np.arange(len(labels)), probes))
    )


def _pairs(tile: Tile, labels: np.ndarray, probes: np.ndarray) -> Edges:
    """Return label pairs linking each probe to every similar set with a larger label."""
    is_linked = np.zeros((len(labels), len(labels)), bool)
    for probe in probes:
        is_linked[probe, tile.partners(probe, labels > labels[probe])] = True
    left, right = is_linked.nonzero()
    return labels[left], labels[right]


@materialized
def _find_set_components(
    sets: DataFrame, similarity: SimilaritySettings, tile_sets: int
) -> DataFrame:
    """Return ``set_id, root``, where ``root`` identifies the set's connected component."""
    members = _get_candidate_members(sets, similarity, tile_sets)
    node = col("node")
    pivot_probe_cols = {
        "label": node,
        "visits": node == col("pivot"),
        "parties": lit(1),
    }
    edges = _probe_tiles(
        members.withColumns(pivot_probe_cols), sets, similarity, _find_all_label_merges
    )
    roots = connected_components(edges, "left", "right")

    multi_tile_members = members.filter(col("tiles") > 1).join(roots, "node", "left")
    multi_tile_members = join_lookup(
        multi_tile_members, roots.toDF("pivot", "pivot_root"), "pivot", "left"
    )
    label = coalesce("root", "node")
    unmatched_probe_cols = {
        "label": label,
        "visits": label != coalesce("pivot_root", "pivot"),
    }
    multi_tile_members = materialize(
        multi_tile_members.withColumns(unmatched_probe_cols)
    )
    if not (unmatched := multi_tile_members.filter("visits")).isEmpty():
        bucket_counts = unmatched.groupBy("cell").agg(
            _tile_count(tile_sets).alias("parties")
        )
        edges = _probe_tiles(
            join_lookup(multi_tile_members, bucket_counts, "cell"),
            sets,
            similarity,
            _find_label_merges,
        )
        roots = connected_components(edges.union(roots), "left", "right")
    return sets.join(roots, "node", "left").select("set_id", label.alias("root"))


@materialized
def jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``row_key, doc_id, n_shingles, component_id, is_first`` for every row.

    Text is split into words on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest ``doc_id`` in the connected component,
    and ``is_first`` flags that document. Shingles are compared by 64-bit hashes.

    Null, empty or blank text has no shingles and matches nothing. Duplicate rows get identical
    results. Rows with a null ``doc_id`` are matched normally, and a component containing only such
    rows has a null id. Other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize(sketch_documents(docs, similarity, with_shingles=False))
    components = _find_set_components(
        suspect_sets(docs, sketches, similarity), similarity, tile_sets
    )
    by_set = sketches.filter(col("size") > 0).groupBy("set_id")
    first_docs = by_set.agg(F.min("row_key").alias("first_of_set")).join(
        components, "set_id", "left"
    )
    # A set without a root forms its own component.
    group_key = struct("root", when(col("root").isNull(), col("set_id"))).alias("group")
    first_docs = materialize(first_docs.select("set_id", "first_of_set", group_key))
    representatives = first_docs.groupBy("group").agg(
        F.min("first_of_set").alias("leader")
    )
    representative_by_set = join_lookup(first_docs, representatives, "group").select(
        "set_id", "leader"
    )
    representative = coalesce("leader", "row_key")
    return join_lookup(
        sketches.drop("bands"), representative_by_set, "set_id", "left"
    ).select(
        "row_key",
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == col("row_key")).alias("is_first"),
    )


@materialized
def jaccard_links(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the self-join as ``doc_id, other_id, same_set``, without pairing all exact duplicates.

    Each shingle set is represented by its first document, which is paired with every later document
    of that set and with the first document of every later similar set. Edge cases are handled as in
    ``jaccard_components``, which is much cheaper when near-duplicates form large clusters.
    """
    sketches = materialize(sketch_documents(docs, similarity, with_shingles=False))
    sets = suspect_sets(docs, sketches, similarity)
    probe_cols = {"label": col("node"), "visits": lit(True), "parties": col("tiles")}
    members = _get_candidate_members(sets, similarity, tile_sets).withColumns(
        probe_cols
    )
    pairs = _probe_tiles(members, sets, similarity, _pairs)
    for side in ("left", "right"):
        pairs = join_lookup(
            pairs, sets.select("node", "row_key").toDF(side, f"{side}_key"), side
        )
    ordered_ids = (
        bound_fn("left_key", "right_key")["doc_id"] for bound_fn in (least, greatest)
    )
    non_empty_docs = (
        sketches.filter(col("size") > 0).select("set_id", "row_key").distinct()
    )
    first_docs = non_empty_docs.groupBy("set_id").agg(F.min("row_key").alias("first"))
    duplicates = join_lookup(non_empty_docs, first_docs, "set_id").filter(
        col("row_key") != col("first")
    )
    same_set_pairs = duplicates.select("first.doc_id", "row_key.doc_id", lit(True))
    return (
        pairs.select(*ordered_ids, lit(False))
        .union(same_set_pairs)
        .toDF("doc_id", "other_id", "same_set")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one copy of the first document in each component, with all its columns."""
    first_docs = jaccard_components(docs, similarity).filter("is_first")
    return select_documents_by_key(
        docs, first_docs.select("row_key", lit(1).alias("copies")).distinct()
    )
