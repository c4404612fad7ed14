"""A size-bounded inverted index shard and block-max WAND search over it.

WAND scores a document only if an upper bound on its score reaches the k-th best score so far. The
block-max variant (Ding and Suel, 2011) derives the bound from the maximum impact in each block of a
posting list. This implementation is vectorized over a whole shard: a query's short lists are read
in full, while its long lists contribute only their block maxima. Documents whose bound reaches the
threshold (the pivots) are looked up in the long lists, highest bound first, as the threshold rises.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from earshot.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from earshot.llm.words import split_terms

# Scores are compared at this precision so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6
DOCUMENTS_PER_BLOCK = 4
# A posting list is long if it covers more than 1 / _LONG_LIST_RATIO of the shard's documents.
_LONG_LIST_RATIO = 8
# Short lists are stored in padded runs of this many postings, each fetched as a unit.
_RUN_POSTINGS = 16
# Block maxima are rounded up to multiples of this unit so their sums are exact and fast.
_BOUND_UNIT = 2.0**-6
# Decode posting lists and prepare queries in batches to keep temporary arrays small.
_DECODING_STEPS, _QUERIES_PER_STEP = 16, 32
_TOLERANCE = 10.0**-SCORE_DECIMALS

# (doc_id, score) pairs in descending score order.
Hits = list[tuple[int, float]]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


def count_terms(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes, term frequencies, distinct term count and length."""
    terms = split_terms(texts)
    keys = np.sort(sizes_to_run_ids(terms.counts) << 32 | terms.codes)
    starts = find_run_starts(keys)
    hashes = terms.vocabulary_hashes().view(np.int64)[keys[starts] & 0xFFFFFFFF]
    frequencies = _downcast(np.diff(starts, append=len(keys)))
    return (
        hashes,
        frequencies,
        np.bincount(keys[starts] >> 32, minlength=len(texts)),
        terms.counts,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class Shard:
    """Concatenated posting lists, ordered by ``terms``.

    Documents are numbered by length, so impacts within a block are similar and its bound is tight.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def invert(cls, batches: list[tuple[np.ndarray, ...]]) -> "Shard":
        """Build a shard from batches of ids and ``count_terms`` output. Clears ``batches``."""
        doc_ids, hashes, frequencies, distinct_counts, lengths = map(
            np.concatenate, zip(*batches)
        )
        batches.clear()
        length_order = np.argsort(lengths, kind="stable")
        documents = np.repeat(_downcast(np.argsort(length_order)), distinct_counts)
        term_order = np.argsort(hashes)
        hashes.sort()
        starts = find_run_starts(hashes)
        return cls(
            doc_ids[length_order],
            lengths[length_order],
            hashes[starts],
            _downcast(np.diff(starts, append=len(hashes))),
            documents[term_order],
            frequencies[term_order],
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as a Zstandard-compressed ``.npz`` archive."""
        buffer = BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return zstandard.compress(buffer.getbuffer(), 1)

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "Shard":
        """Deserialize a shard written by ``to_bytes``."""
        return cls(**np.load(BytesIO(zstandard.decompress(data))))


class Searcher:
    """Searches a shard's posting lists for the given terms, using corpus-wide BM25 statistics."""

    def __init__(
        self,
        shard: Shard,
        terms: np.ndarray,
        idfs: np.ndarray,
        mean_length: float,
        bm25: Bm25,
    ):
        self.fully_scored = 0
        # Per-document arrays have one column per block.
        self._shape = DOCUMENTS_PER_BLOCK, -(-len(shard.doc_ids) // DOCUMENTS_PER_BLOCK)
        slots = _downcast(
            np.arange(math.prod(self._shape)).reshape(self._shape).T.ravel()
        )
        self._doc_ids = np.zeros(len(slots), np.int64)
        self._doc_ids[slots[: len(shard.doc_ids)]] = shard.doc_ids
        term_indices = np.minimum(
            np.searchsorted(shard.terms, terms), len(shard.terms) - 1
        )
        sizes = (shard.terms[term_indices] == terms) * shard.list_sizes[
            term_indices
        ].astype(np.int64)
        starts = sizes_to_offsets(shard.list_sizes)[term_indices]
        length_norms = bm25.k1 * (1 - bm25.b + bm25.b * shard.lengths / mean_length)

        def decode_postings(term_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
            for list_ids in np.array_split(np.flatnonzero(term_mask), _DECODING_STEPS):
                postings = concat_ranges(starts[list_ids], sizes[list_ids])
                documents = shard.documents.take(postings)
                counts = shard.frequencies.take(postings)
                weights = np.repeat(idfs[list_ids] * (bm25.k1 + 1), sizes[list_ids])
                yield list_ids, slots.take(documents), weights / (
                    1 + length_norms.take(documents) / counts
                )

        is_long = sizes * _LONG_LIST_RATIO > len(shard.doc_ids)
        self._is_long = is_long
        self._long_numbers = np.cumsum(is_long) - 1
        self._long_impacts = np.zeros((len(slots), is_long.sum()))
        for list_ids, documents, impacts in decode_postings(is_long):
            self._long_impacts[
                documents, self._long_numbers[list_ids].repeat(sizes[list_ids])
            ] = impacts
        block_impacts = self._long_impacts.reshape(*self._shape, is_long.sum())
        quantized = np.ceil(block_impacts.max(axis=0) / _BOUND_UNIT)
        self._block_maxima = quantized.T.astype(
            np.min_scalar_type(int(quantized.sum(axis=1).max())), "C"
        )

        self._run_counts = -(-sizes // _RUN_POSTINGS) * ~is_long
        self._first_runs = sizes_to_offsets(self._run_counts)
        self._run_impacts = np.zeros((self._first_runs[-1], _RUN_POSTINGS))
        self._run_documents = np.zeros(self._run_impacts.shape, slots.dtype)
        for list_ids, documents, impacts in decode_postings(self._run_counts > 0):
            flat_indices = concat_ranges(
                self._first_runs[list_ids] * _RUN_POSTINGS, sizes[list_ids]
            )
            self._run_impacts.ravel()[flat_indices] = impacts
            self._run_documents.ravel()[flat_indices] = documents

    def search(
        self,
        terms: np.ndarray,
        query_sizes: np.ndarray,
        thresholds: Sequence[float],
        k: int,
    ) -> Iterator[Hits]:
        """Yield each query's top ``k`` matching documents that score at least its threshold.

        ``terms`` concatenates each query's distinct terms, as indices into the searcher's terms.
        """
        query_offsets = sizes_to_offsets(query_sizes)
        for start in range(0, len(query_sizes), _QUERIES_PER_STEP):
            offsets = query_offsets[start : start + _QUERIES_PER_STEP + 1]
            batch_terms, offsets = terms[offsets[0] : offsets[-1]], offsets - offsets[0]
            run_counts, is_long = (
                self._run_counts[batch_terms],
                self._is_long[batch_terms],
            )
            runs = concat_ranges(self._first_runs[batch_terms], run_counts)
            long_lists = self._long_numbers[batch_terms[is_long]]
            spans = (
                pairwise(sizes_to_offsets(counts)[offsets].tolist())
                for counts in (run_counts, is_long)
            )
            for i, (run_span, list_span) in enumerate(zip(*spans), start):
                yield self._top(
                    runs[slice(*run_span)],
                    long_lists[slice(*list_span)],
                    thresholds[i],
                    k,
                )

    def _top(
        self, runs: np.ndarray, long_lists: np.ndarray, threshold: float, k: int
    ) -> Hits:
        documents = self._run_documents.take(runs, 0)
        impacts = self._run_impacts.take(runs, 0)
        partial_scores = np.bincount(
            documents.ravel(), impacts.ravel(), len(self._doc_ids)
        )
        maxima = self._block_maxima.take(long_lists, 0)
        upper_bounds = (
            partial_scores.reshape(self._shape)
            + maxima.sum(0, maxima.dtype) * _BOUND_UNIT
        ).ravel()

        top_hits, batch_size = [], 3 * k
        [pivots] = (upper_bounds > max(threshold - _TOLERANCE, 0)).nonzero()
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 8 * batch_size
            self.fully_scored += len(batch)
            flat_indices = batch[:, None] * len(self._block_maxima) + long_lists
            scores = partial_scores[batch] + self._long_impacts.take(flat_indices).sum(
                axis=1
            )
            [candidates] = (scores > max(threshold - _TOLERANCE, 0)).nonzero()
            if len(candidates):
                rounded = scores[candidates].round(SCORE_DECIMALS)
                top_hits += zip(
                    self._doc_ids[batch[candidates]].tolist(), rounded.tolist()
                )
                top_hits = sorted(top_hits, key=lambda hit: (-hit[1], hit[0]))[:k]
                threshold = top_hits[-1][1] if len(top_hits) == k else threshold
                pivots = pivots[upper_bounds[pivots] > threshold - _TOLERANCE]
        return top_hits
