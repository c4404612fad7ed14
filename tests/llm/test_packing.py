"""Test that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.packing import assemble_sequences, pack_documents
from earshot.llm.packing_plan import PackingPattern, best_fit_decreasing, plan_sequences
from earshot.llm.tokens import Encoder
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((capacity if best_fit is None else best_fit) - length)
    return len(free_space)


def expected_pieces(rows: list[tuple], tokenize, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = tokenize(text)
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            pieces.append((doc_id, piece_index, end - len(chunk), len(chunk), checksum))
    return pieces


def count_gapless_sequences(packed: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return len(end_offsets)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_assigns_each_piece_exactly_once(counts):
    for patterns in (plan_sequences(counts, 40), list(best_fit_decreasing(counts, 40))):
        assert (
            Counter(n for lengths, copies in patterns for n in lengths * copies)
            == counts
        )
        assert all(
            0 < sum(lengths) <= 40 and copies > 0 for lengths, copies in patterns
        )
    expected_count = count_best_fit_sequences(list(Counter(counts).elements()), 40)
    assert (
        sum(pattern.copies for pattern in best_fit_decreasing(counts, 40))
        == expected_count
    )


@pytest.mark.parametrize(
    "exact",
    [[(51, 26, 23), (27, 27, 23, 23)], [(52, 17, 16, 15), (40, 30, 30)]],
    ids=["pairs", "triples"],
)
def test_exact_fit_patterns_use_fewer_sequences_than_best_fit(exact):
    counts = {length: 10**12 * n for length, n in Counter(sum(exact, ())).items()}
    assert plan_sequences(counts, 100) == [
        PackingPattern(lengths, 10**12) for lengths in exact
    ]
    assert (
        sum(pattern.copies for pattern in best_fit_decreasing(counts, 100)) > 2 * 10**12
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)


def test_sample_packing_is_near_optimal(spark, sample, ids_of):
    packed = queries.sequence_packing(spark, sample).collect()
    rows = read_rows(sample, "documents", "doc_id", "text")
    assert_rows([piece[:5] for piece in packed], expected_pieces(rows, ids_of, 2048))
    lengths = [piece.length for piece in packed]
    num_sequences = count_gapless_sequences(packed, 2048)
    assert num_sequences <= min(
        count_best_fit_sequences(lengths, 2048), sum(lengths) / 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packing(spark, no_broadcasts, ids_of):
    rows = make_edge_case_documents()
    packed = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        Encoder.byte_bpe(),
        capacity=128,
    )
    pieces = packed.collect()
    assert_rows([piece[:5] for piece in pieces], expected_pieces(rows, ids_of, 128))

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(pieces, 128)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        token_ids = np.frombuffer(sequence.token_bytes, "<u4")[piece.offset :][
            : piece.length
        ]
        assert zlib.crc32(token_ids) == piece.ids_crc32
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_packing_is_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id % 7, doc_id % 30)) for doc_id in range(300)]
    first, second = (
        pack_documents(
            documents(spark, rows, partitions), Encoder.byte_bpe(), capacity=64
        )
        for partitions in (1, 7)
    )
    assert_rows(first, second.collect())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), Encoder.byte_bpe()).isEmpty()
