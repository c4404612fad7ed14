"""Pack documents into fixed-capacity training sequences with minimal padding.

Only the histogram of piece lengths is collected to the driver. ``packing_plan`` converts it into
packing patterns by exact-complement hashing. Pieces are then numbered in parallel, and each row
position is mapped arithmetically to a slot in a pattern. The result is as tight as single-node
packing, and there is no skew even if a third of the pieces have the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from earshot.llm.batches import (
    map_text_batches,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from earshot.llm.packing_plan import PackingPattern, plan_sequences
from earshot.llm.tokens import TOKEN_TYPE, Encoder
from earshot.operators.ranking import add_row_positions
from earshot.sources.workspace import materialize, materialized

SEQUENCE_CAPACITY = 2048

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_bytes binary"
)
_RUN_FIELDS = ("length", "first_sequence", "first_offset", "per_sequence", "pieces")


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into ``doc_id, piece, start, length, token_bytes`` rows.

    Token ids are little-endian uint32. Only documents longer than ``capacity`` are split, and
    every piece after the first has exactly ``capacity`` tokens.
    """

    def split_batch(batch: pa.RecordBatch) -> dict[str, object]:
        token_ids, token_counts = encoder.encode(batch["text"])
        piece_counts = -(-token_counts // capacity)
        doc_indices = sizes_to_run_ids(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        byte_offsets = sizes_to_offsets(lengths) * TOKEN_TYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_bytes": token_bytes.cast(pa.binary()),
        }

    return map_text_batches(
        docs.select(col("doc_id").cast("bigint"), "text"), split_batch, _PIECES_SCHEMA
    )


def _build_pattern_runs(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Build one row per pattern and distinct length, with its assigned range of piece positions."""
    runs, sequence_id = [], 0
    for lengths, copies in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            runs.append(
                (length, sequence_id, offset, per_sequence, per_sequence * copies)
            )
            offset += per_sequence * length
        sequence_id += copies
    sorted_runs = np.array(sorted(runs), np.int64).reshape(-1, len(_RUN_FIELDS))
    columns = dict(zip(_RUN_FIELDS, sorted_runs.T))
    columns["first_position"] = sizes_to_offsets(columns["pieces"])[:-1]
    return spark.createDataFrame(pa.table(columns))


@materialized
def _assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return ``piece_key, sequence_id, offset`` for every piece."""
    sort_cols = ["length", "doc_id", "piece", "ids_crc32", "piece_key"]
    length_counts = dict(pieces.groupBy("length").count().collect())
    runs = _build_pattern_runs(
        pieces.sparkSession, plan_sequences(length_counts, capacity)
    )
    indexed_pieces, _ = add_row_positions(pieces.select(*sort_cols), sort_cols)
    # Safe to broadcast: the run count is bounded by the capacity, regardless of the piece count.
    assigned_pieces = (
        indexed_pieces.join(broadcast(runs), "length")
        .withColumn("rank", col("position") - col("first_position"))
        .filter((col("rank") >= 0) & (col("rank") < col("pieces")))
    )
    return assigned_pieces.selectExpr(
        "piece_key",
        "first_sequence + rank div per_sequence AS sequence_id",
        "first_offset + rank % per_sequence * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_CAPACITY,
    with_tokens: bool = True,
) -> DataFrame:
    """Pack documents into training sequences and return one row per piece.

    Output columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset[, token_bytes]``.

    Sequences are numbered from 0 and filled contiguously from offset 0. The result is deterministic.
    Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty text
    produces a piece containing only the end token. Other columns are ignored, and empty input
    produces no rows.
    """
    token_cols = ["token_bytes"] if with_tokens else []
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    checksummed = split_into_pieces(docs, encoder, capacity).withColumn(
        "ids_crc32", crc32("token_bytes")
    )
    piece_key = monotonically_increasing_id().alias("piece_key")
    pieces = materialize(checksummed.select(piece_key, *metadata_cols, *token_cols))
    packed_pieces = pieces.join(
        _assign_pieces_to_sequences(pieces, capacity), "piece_key"
    )
    return packed_pieces.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, doc_ids, offsets, token_bytes`` rows.

    ``offsets`` holds the start position of each document within the sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_bytes")))
    token_bytes = aggregate(
        "members.token_bytes", lit(b""), lambda acc, x: concat(acc, x)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
            token_bytes.alias("token_bytes"),
        )
    )
