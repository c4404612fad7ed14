"""Block-partitioned alternating least squares (ALS), used for datasets of every size.

For each side (users and songs), ratings are partitioned into blocks once. Skewed ids, such as a hit
song or a shared account, are split across blocks. Each half-iteration sends every block the
distinct factor vectors it needs from the opposite side (its partners), then builds and solves the
normal equations locally. The few split ids send partial sums to every block instead of a vector,
and all blocks merge them identically. The layout is shuffled once for all iterations. Large fits
send vectors directly to the blocks that read them and release shuffle files between query plans.

Entries with the same destination block are packed into array rows of hundreds of entries, which
keeps the number of rows that Spark sorts and converts low, even with many ratings.

Blocking only determines where sums are computed. Initial factors are hashed from the index and the
seed, and all arithmetic is in double precision, so any layout gives the same factors.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from earshot.functions.vectors import outer_product_sum
from earshot.learning.kernels import build_normal_equations, solve_ridge
from earshot.learning.settings import ModelSettings
from earshot.shipping import ship_package
from earshot.sources.workspace import (
    IterationCheckpoint,
    materialized,
    releasing_shuffles,
    scratch_scope,
)

# Approximate maximum number of ratings per block.
BLOCK_RATINGS = 8_000_000
# Datasets that would fit in fewer blocks still use up to this many, for parallelism.
_FEW_BLOCKS = 4
# Only the most active ids are split: this many times the number of blocks.
_SPLIT_IDS_PER_BLOCK = 4
# Approximate number of ratings per batch when a block builds its normal equations.
_SLICE_RATINGS = 2**14
# Maximum number of ratings, vectors or partial sums per packed row.
_PARCEL_ENTRIES = 256
# Number of packed rows of vectors to replicate at a time.
_SLICE_PARCELS = 256
# Checkpoint the factors after this many iterations to keep query plans and lineage short.
_ITERATIONS_PER_PLAN = 5
# Checkpoint sooner if a plan would keep more than this many bytes of factors in shuffle files.
PLAN_BYTES = 2**27

_SIDES = _USERS, _SONGS = "user_index", "song_index"

# Schema of one side's packed ratings, keyed by destination block.
_DEALT = "side string, block int, ids array<int>, partners array<int>, frequencies array<bigint>"
# Each row packs either a side's ratings, or its ids with the opposite-side blocks that read them.
# Partners are stored as local indices into all split ids plus the block's other distinct partners.
_LAYOUT = f"{_DEALT}, readers array<int>"
# Schema of messages to a block: ids with their flattened factor vectors or partial sums.
_MESSAGES = "block int, ids array<int>, factors array<double>"
# Messages keyed by the block that owns their ids, plus each vector's copy count and reader blocks.
_FITTED = f"{_MESSAGES}, copies array<int>, readers array<int>"
# Sentinel id for a side's partial Gram matrices. Each block sums the ones it receives.
_GRAM = -1
# Sentinel destination block for the final factor vectors.
_RESULT = -1


def _pack_by_block(
    blocks: np.ndarray | int,
    columns: dict[str, np.ndarray],
    entries: int = _PARCEL_ENTRIES,
) -> pa.Table:
    """Group values by destination ``block`` and pack them into rows of up to ``entries`` each."""
    blocks = np.full(len(columns["ids"]), blocks, np.int32)
    order = np.argsort(blocks, kind="stable")
    block_starts = np.flatnonzero(np.diff(blocks[order])) + 1
    starts = np.union1d(block_starts, np.arange(0, len(order), entries))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(
            offsets * math.prod(values.shape[1:]), values[order].ravel()
        )
        for name, values in columns.items()
    }
    return pa.table({"block": blocks[order[starts]]} | list_columns)


def _concat_with_sides(side_tables: dict[str, pa.Table]) -> pa.Table:
    tables = [
        t.add_column(0, "side", pa.repeat(side, len(t)))
        for side, t in side_tables.items()
    ]
    return pa.concat_tables(tables, promote_options="default")


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(keys[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def _flatten_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in columns]


def _build_messages(
    blocks: np.ndarray | int,
    ids: np.ndarray | int,
    values: np.ndarray,
    entries: int = _PARCEL_ENTRIES,
) -> pa.Table:
    columns = {"ids": np.full(len(values), ids, np.int32), "factors": values}
    return _pack_by_block(blocks, columns, entries)


def _empty_messages() -> pa.Table:
    return _build_messages(0, 0, np.empty((0, 0)))


def _route_messages(
    messages: pa.Table, wanted: np.ndarray, readers: np.ndarray
) -> pa.Table:
    """Add the ``_FITTED`` routing columns, given sorted ``wanted`` ids and their reader blocks."""
    [ids] = _flatten_columns(messages, "ids")
    starts = np.searchsorted(wanted, ids)
    counts = (np.searchsorted(wanted, ids, "right") - starts).astype(np.int32)
    id_offsets = np.append(0, counts.cumsum())
    dst_blocks = readers[
        np.repeat(starts - id_offsets[:-1], counts) + np.arange(id_offsets[-1])
    ]
    row_offsets = np.append(
        0, pc.list_value_length(messages["ids"]).to_numpy().cumsum()
    )
    table = messages.append_column(
        "copies", pa.ListArray.from_arrays(row_offsets, counts)
    )
    return table.append_column(
        "readers", pa.ListArray.from_arrays(id_offsets[row_offsets], dst_blocks)
    )


def _is_gram_message(messages: pa.Table) -> pa.ChunkedArray:
    return pc.equal(pc.list_element(messages["ids"], 0), _GRAM)


def _sum_partial_grams(messages: pa.Table) -> np.ndarray:
    """Sum the partial Gram matrices, returning 0 if there are none."""
    return np.sum(
        messages["factors"].filter(_is_gram_message(messages)).to_pylist(), axis=0
    )


def _build_partial_gram_messages(
    blocks: np.ndarray | int, vectors: np.ndarray
) -> pa.Table:
    """Build one message per block with the vectors' contribution to the Gram matrix."""
    upper_triangle = (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]
    return _build_messages(blocks, _GRAM, np.tile(upper_triangle, (np.size(blocks), 1)))


def _unpack_messages(
    messages: pa.Table, width: int, *columns: str
) -> tuple[np.ndarray, ...]:
    """Return ids, values and extra columns of non-Gram messages with ``width`` values per id."""
    id_counts, values = (
        pc.list_value_length(messages[name]) for name in ("ids", "factors")
    )
    mask = pc.and_not(
        pc.equal(pc.multiply(id_counts, width), values), _is_gram_message(messages)
    )
    matching = messages if pc.all(mask).as_py() else messages.filter(mask)
    ids, values, *extra_columns = _flatten_columns(matching, "ids", "factors", *columns)
    return ids, values.reshape(-1, width), *extra_columns


def _build_factor_lookup(
    messages: pa.Table, rank: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that looks up received factor vectors by local index, in id order.

    The vectors dominate a block's memory usage, so they stay in their original Arrow batches.
    """
    id_counts, sizes = (
        pc.list_value_length(messages[c]).to_numpy() for c in ("ids", "factors")
    )
    [ids] = _flatten_columns(messages, "ids")
    starts = np.repeat(sizes.cumsum() - rank * id_counts.cumsum(), id_counts)
    starts += np.arange(0, rank * len(ids), rank)
    ids = np.where(np.repeat(sizes == rank * id_counts, id_counts), ids, _GRAM)
    starts = starts[np.argsort(ids)[np.count_nonzero(ids == _GRAM) :]]
    batches = [
        chunk.flatten().to_numpy() for chunk in messages["factors"].chunks if len(chunk)
    ]
    batch_offsets = np.cumsum([0, *map(len, batches)])
    windows = [sliding_window_view(values, rank) for values in batches]

    def lookup_factors(local_indices: np.ndarray) -> np.ndarray:
        offsets = starts.take(local_indices)
        vectors = np.empty((len(local_indices), rank))
        for batch, rows in _group_indices_by_key(
            np.searchsorted(batch_offsets, offsets, "right") - 1
        ):
            vectors[rows] = windows[batch][offsets[rows] - batch_offsets[batch]]
        return vectors

    return lookup_factors


def _iter_rating_batches(layout: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's ids, partners and frequencies in sorted batches that never split an id."""
    rows = np.flatnonzero(layout["ids"].is_valid().to_numpy())
    sort_keys = [
        pc.list_element(layout[c], 0).drop_null().to_numpy()
        for c in ("partners", "ids")
    ]
    columns = _flatten_columns(
        layout.take(rows[np.lexsort(sort_keys)]), "ids", "partners", "frequencies"
    )
    ids = columns[0]
    starts = np.unique(np.searchsorted(ids, ids[::_SLICE_RATINGS]))
    for start, end in pairwise([*starts, len(ids)]):
        yield tuple(column[start:end] for column in columns)


def _build_routing_table(layout: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's (id, reader block) pairs as two parallel arrays sorted by id."""
    requested_ids, readers = _flatten_columns(layout, "wanted", "readers")
    order = np.argsort(requested_ids, kind="stable")
    return requested_ids[order], readers[order]


def _solve_factors(
    sums: np.ndarray, gram: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    upper_triangles, rhs = np.hsplit(sums[:, :-1], [-settings.rank])
    return solve_ridge(
        upper_triangles + gram, rhs, settings.regularisation * sums[:, -1]
    )


def _pack_partial_sums(
    block: int, sums: np.ndarray, gram: np.ndarray, rank: int
) -> np.ndarray:
    """Pack the block number, Gram matrix and partial sums into one row per split id."""
    grams = np.broadcast_to(gram, (len(sums), math.comb(rank + 1, 2)))
    return np.column_stack([np.full(len(sums), block), grams, sums])


def _unpack_partial_sums(messages: pa.Table, rank: int) -> tuple[np.ndarray, ...]:
    return _unpack_messages(messages, 2 * math.comb(rank + 1, 2) + rank + 2)


def _solve_split_factors(
    messages: pa.Table, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial sums and return split ids with their factors, independent of message order."""
    ids, partial_sums = _unpack_partial_sums(messages, settings.rank)
    order = np.lexsort([partial_sums[:, 0], ids])
    ids, group_starts = np.unique(ids[order], return_index=True)
    grams, sums = np.hsplit(partial_sums[order, 1:], [math.comb(settings.rank + 1, 2)])
    return ids, _solve_factors(
        np.add.reduceat(sums, group_starts), grams[group_starts], settings
    )


def _round_to_float32(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float32).astype(np.float64)


def _per_block(
    layout: DataFrame, messages: DataFrame, work: Callable, schema: str
) -> DataFrame:
    cogrouped = layout.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(work, schema)


@materialized
def _build_block_layout(ratings: DataFrame, blocks: int) -> DataFrame:
    """Build and materialize the ``_LAYOUT`` rows for both sides."""

    def partition_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, songs, frequencies = (column.to_numpy() for column in batch.columns)
            side_tables = {}
            for side, ids, partners in ((_USERS, users, songs), (_SONGS, songs, users)):
                # Ids are indexed by descending activity, so the n-th has at most 1/n of all ratings.
                num_splits = np.minimum(
                    np.ceil(_SPLIT_IDS_PER_BLOCK * blocks / (ids + 1.0)), blocks
                )
                columns = {"ids": ids, "partners": partners, "frequencies": frequencies}
                side_tables[side] = _pack_by_block(
                    (ids + partners % num_splits.astype(np.int64)) % blocks, columns
                )
            yield from _concat_with_sides(side_tables).to_batches()

    def build_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        side, block = (part.as_py() for part in key)
        ids, partners, frequencies = _flatten_columns(
            table, "ids", "partners", "frequencies"
        )
        order = np.argsort(ids.astype(np.int64) << 32 | partners)
        split_ids = np.arange(_SPLIT_IDS_PER_BLOCK * blocks, dtype=partners.dtype)
        requested_ids, local_indices = np.unique(
            np.append(partners, split_ids), return_inverse=True
        )
        ids = ids[order]
        local_indices = local_indices.astype(np.int32)[order]
        frequencies = frequencies[order]
        rating_rows = _pack_by_block(
            block, {"ids": ids, "partners": local_indices, "frequencies": frequencies}
        )
        requests = {"ids": requested_ids, "readers": np.full_like(requested_ids, block)}
        other_side = _SONGS if side == _USERS else _USERS
        return _concat_with_sides(
            {
                side: rating_rows,
                other_side: _pack_by_block(requested_ids % blocks, requests),
            }
        )

    partitioned = ratings.select(*_SIDES, col("frequency").cast("bigint")).mapInArrow(
        partition_ratings, _DEALT
    )
    return partitioned.groupBy("side", "block").applyInArrow(build_block, _LAYOUT)


class _SideLayout:
    """Block layout for fitting one side (users or songs) against the other side's factors."""

    def __init__(
        self, layout: DataFrame, key: str, blocks: int, settings: ModelSettings
    ):
        self._key = key
        self._blocks = blocks
        self._settings = settings
        ids = col("ids")
        is_rating_row = col("readers").isNull()
        id_columns = {
            "ids": when(is_rating_row, ids),
            "wanted": when(~is_rating_row, ids),
        }
        self._own = (
            layout.filter(col("side") == key).drop("side").withColumns(id_columns)
        )
        self._layout = self._delivered(self._own.filter(is_rating_row))
        self._readers = self._own.filter(~is_rating_row).select(
            "block", "wanted", "readers"
        )
        self._fit_knows_readers = False

    def _delivered(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per block. Hash partitioning so few keys would cause skew."""
        return df.repartitionById(self._blocks, "block")

    def keep_layout(self, exit_stack: ExitStack) -> None:
        """Cache the partitioned layout, which each new query plan would otherwise reshuffle.

        Routing rows are cached with the ratings, so joining them to the factors needs no shuffle.
        """
        self._layout, self._fit_knows_readers = self._delivered(self._own), True
        exit_stack.callback(
            self._layout.persist(StorageLevel.DISK_ONLY).unpersist, blocking=True
        )
        self._layout.count()

    def start(self, ratings: DataFrame) -> DataFrame:
        """Return messages with random initial factors, generated in the blocks that read them.

        For explicit ratings, a vector's initial norm is about the square root of its id's maximum
        rating. This balances a very large rating across both sides, so neither norm grows enough
        for rounding error to matter.
        """
        key = self._key
        rank = self._settings.rank
        seed = lit(self._settings.seed)
        max_rating = lit(1) if self._settings.implicit else col("highest")
        scale = sqrt(max_rating * 3.0 / rank) / 2.0**63
        factors = array(*(xxhash64(key, seed, lit(i)) * scale for i in range(rank)))
        max_rating_by_id = ratings.groupBy(key).agg(F.max("frequency").alias("highest"))
        request_columns = inline(arrays_zip("wanted", "readers")).alias(key, "block")
        requests = self._readers.select(request_columns)
        if self._settings.implicit:
            all_factors = max_rating_by_id.select(
                factors.alias("factors"), lit(_GRAM).alias(key)
            )
            gram = all_factors.groupBy(key).agg(
                outer_product_sum("factors", rank).alias("gram")
            )
            all_blocks = explode(sequence(lit(0), lit(self._blocks - 1)))
            grams = gram.withColumn("block", all_blocks)
            requests = requests.unionByName(grams, allowMissingColumns=True)
            factors = coalesce("gram", factors)
        else:
            requests = requests.join(max_rating_by_id, key, "left").fillna(0, "highest")
        partitioned = self._delivered(requests)
        return partitioned.select(
            "block", array(key).alias("ids"), factors.alias("factors")
        )

    def fit(
        self, partners: DataFrame, *, first: bool = False, last: bool = False
    ) -> DataFrame:
        """Return ``_FITTED`` rows: factors for unsplit ids and per-block sums for split ids.

        The ``first`` fit has no partial sums to merge, since split ids also have initial factors.
        The ``last`` fit uses the partners' factors rounded to their stored float32 precision.
        """
        blocks = self._blocks
        settings = self._settings
        rank = self._settings.rank
        num_split_ids = _SPLIT_IDS_PER_BLOCK * blocks

        def add_split_factors(block: int, messages: pa.Table) -> pa.Table:
            ids, split_factors = _solve_split_factors(messages, settings)
            vectors = np.zeros((num_split_ids, rank))
            vectors[ids] = _round_to_float32(split_factors) if last else split_factors
            tables = [
                messages,
                _build_messages(block, np.arange(num_split_ids), vectors),
            ]
            if settings.implicit:
                tables.append(_build_partial_gram_messages(block, vectors))
            return pa.concat_tables(table.cast(messages.schema) for table in tables)

        def fit_block(
            key: tuple[pa.Scalar], layout: pa.Table, messages: pa.Table
        ) -> pa.Table:
            block = key[0].as_py()
            routing_table = _build_routing_table(layout)
            messages = messages if first else add_split_factors(block, messages)
            lookup_factors = _build_factor_lookup(messages, rank)
            gram = _sum_partial_grams(messages)
            tables = [_empty_messages()]
            for ids, partner_indices, counts in _iter_rating_batches(layout):
                partner_factors = np.ascontiguousarray(
                    lookup_factors(partner_indices).T
                )
                ids, sums = build_normal_equations(
                    ids, partner_factors, counts, settings.implicit
                )
                split_end = np.searchsorted(ids, num_split_ids)
                partial_sums = _pack_partial_sums(block, sums[:split_end], gram, rank)
                factors = _solve_factors(sums[split_end:], gram, settings)
                for group_ids, values in (
                    (ids[:split_end], partial_sums),
                    (ids[split_end:], factors),
                ):
                    tables.append(
                        _build_messages(group_ids % blocks, group_ids, values)
                    )
            return pa.concat_tables(
                _route_messages(table, *routing_table) for table in tables
            )

        return _per_block(self._layout, partners, fit_block, _FITTED)

    def send(self, fitted: DataFrame, *, last: bool = False) -> DataFrame:
        """Build messages for each opposite-side block: its required factors and all partial sums."""
        blocks = self._blocks
        settings = self._settings
        rank = self._settings.rank

        def replicate_messages(fitted_rows: pa.Table) -> Iterator[pa.Table]:
            ids, vectors, copy_counts, readers = _unpack_messages(
                fitted_rows, rank, "copies", "readers"
            )
            vectors = _round_to_float32(vectors) if last else vectors
            src_indices = np.repeat(np.arange(len(ids)), copy_counts)
            for block, rows in _group_indices_by_key(readers):
                yield _build_messages(
                    block, ids[src_indices[rows]], vectors[src_indices[rows]]
                )
            if settings.implicit:
                yield _build_partial_gram_messages(np.arange(blocks), vectors)
            split_ids, partial_sums = _unpack_partial_sums(fitted_rows, rank)
            if len(split_ids):
                yield from (
                    _build_messages(block, split_ids, partial_sums)
                    for block in range(blocks)
                )

        def replicate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _SLICE_PARCELS):
                    for table in replicate_messages(
                        pa.table(batch.slice(start, _SLICE_PARCELS))
                    ):
                        yield from table.to_batches()

        def route_and_replicate(readers: pa.Table, fitted_rows: pa.Table) -> pa.Table:
            messages = fitted_rows.drop_columns(["copies", "readers"])
            replicas = replicate_messages(
                _route_messages(messages, *_build_routing_table(readers))
            )
            return pa.concat_tables([_empty_messages(), *replicas])

        if self._fit_knows_readers:
            return self._delivered(fitted.mapInArrow(replicate_partition, _MESSAGES))
        readers = self._delivered(self._readers)
        return self._delivered(
            _per_block(readers, self.gather(fitted), route_and_replicate, _MESSAGES)
        )

    def gather(self, fitted: DataFrame) -> DataFrame:
        """Shuffle fitted rows to the blocks that own their ids, co-locating each id's partial sums."""
        return self._delivered(fitted)

    def result(self, gathered: DataFrame) -> DataFrame:
        """Return this side's final float32 factors as ``side, index, factors``."""
        settings = self._settings

        def finalize_block(fitted_rows: pa.Table) -> pa.Table:
            factor_groups = _solve_split_factors(
                fitted_rows, settings
            ), _unpack_messages(fitted_rows, settings.rank)
            return pa.concat_tables(
                _build_messages(_RESULT, *group, entries=1) for group in factor_groups
            )

        solved = gathered.groupBy("block").applyInArrow(finalize_block, _MESSAGES)
        return solved.select(
            lit(self._key).alias("side"),
            col("ids")[0].alias("index"),
            col("factors").cast("array<float>"),
        )


class BlockedRatings:
    """A materialized ratings table and its block layout, reusable across any number of fits.

    By default there are enough ``blocks`` for each to fit in memory, and a few even for small data.
    More blocks would only increase the replication of each factor vector.
    """

    def __init__(self, ratings: DataFrame, blocks: int | None = None):
        ship_package(ratings.sparkSession)
        if blocks is None:
            num_ratings = ratings.count()
            min_blocks = min(math.sqrt(num_ratings) / 150, _FEW_BLOCKS)
            blocks = math.ceil(max(num_ratings / BLOCK_RATINGS, min_blocks, 1))
        self._ratings, self._blocks = ratings, blocks
        self._layout = _build_block_layout(ratings, blocks)
        self._copies = self._layout.agg(F.sum(array_size("readers"))).first()[0] or 1

    def alternate(
        self, settings: ModelSettings, plan_bytes: int = PLAN_BYTES
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS and return ``user_index, factors`` and ``song_index, factors``.

        Users are fitted last, so their factors are optimal for the song factors. Shuffle files are
        released before the replicated vectors exceed ``plan_bytes``, or failing that, after each
        half-iteration. All intermediate files are cleaned up.
        """
        users, songs = (
            _SideLayout(self._layout, key, self._blocks, settings) for key in _SIDES
        )
        half_steps = [(songs, users), (users, songs)] * (settings.factor_iterations - 1)
        steps_in_budget = 2 * plan_bytes // (self._copies * settings.rank * 8)
        checkpoint_interval = min(max(steps_in_budget, 1), 2 * _ITERATIONS_PER_PLAN)
        result_checkpoint = IterationCheckpoint()
        with scratch_scope(), releasing_shuffles(
            self._ratings.sparkSession
        ), ExitStack() as stack:
            if checkpoint_interval <= len(half_steps):
                users.keep_layout(stack)
                songs.keep_layout(stack)
            checkpoint, fitted = IterationCheckpoint(), songs.fit(
                users.start(self._ratings), first=True
            )
            for step, (src_side, dst_side) in enumerate(half_steps, 1):
                fitted = dst_side.fit(src_side.send(fitted))
                if step % checkpoint_interval == 0:
                    fitted = checkpoint.rewrite(fitted)
            # Within one query plan, both uses of the fitted songs reuse the same shuffle files.
            fitted_songs = songs.gather(fitted)
            fitted_users = users.gather(
                users.fit(songs.send(fitted_songs, last=True), last=True)
            )
            factors = result_checkpoint.rewrite(
                users.result(fitted_users).union(songs.result(fitted_songs))
            )
        return tuple(
            factors.filter(col("side") == key).select(
                col("index").alias(key), "factors"
            )
            for key in _SIDES
        )


def alternate(
    ratings: DataFrame, settings: ModelSettings, blocks: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run ALS on materialized ratings; return ``user_index, factors`` and ``song_index, factors``."""
    return BlockedRatings(ratings, blocks).alternate(settings)
