"""Compute a bin-packing plan from a histogram of piece lengths.

The plan's size and cost depend only on the capacity: each step applies a combination of lengths as
many times as their counts allow, however large those counts are.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    copies: int


class _PieceInventory:
    """Counts of unpacked pieces, with lookup tables of available singles, pairs and triples by sum."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: len(counts)]
        self._triples = np.convolve(self._pairs, self._singles)[: len(counts)]

    def longest(self, max_length: int, reserved: list[int]) -> int:
        """Return the length of the longest unreserved piece up to ``max_length``, or 0 if none."""
        return int(
            np.flatnonzero(self._spare(reserved)[: max_length + 1]).max(initial=0)
        )

    def complement(
        self, gap: int, reserved: list[int], max_size: int
    ) -> list[int] | None:
        """Return the fewest unreserved lengths (at most ``max_size``) that sum to ``gap``, or None."""
        available = self._spare(reserved)
        if available[gap] > 0:
            return [gap]
        if (
            max_size >= 2
            and self._pairs[gap]
            and (pair := _find_most_available_pair(available, gap))
        ):
            return pair
        if max_size >= 3 and self._triples[gap]:
            candidates = np.flatnonzero(
                (available[: gap + 1] > 0) & (self._pairs[gap::-1] > 0)
            )
            for length in candidates[::-1].tolist():
                available[length] -= 1
                if pair := _find_most_available_pair(available, gap - length):
                    return [length, *pair]
                available[length] += 1
        return None

    def take(self, lengths: list[int]) -> PackingPattern:
        """Consume as many copies of a combination as possible and return the resulting pattern."""
        required = Counter(lengths)
        copies = min(
            int(self._counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self._counts[length] -= copies * count
            if not self._counts[length]:
                self._forget(length)
        return PackingPattern(tuple(sorted(lengths, reverse=True)), copies)

    def _spare(self, reserved: list[int]) -> np.ndarray:
        return self._counts - np.bincount(
            np.array(reserved, int), minlength=len(self._counts)
        )

    def _forget(self, length: int) -> None:
        """Remove ``length`` and every ordered pair and triple containing it from the lookup tables."""
        self._singles[length] = 0
        unit_impulse = np.zeros_like(self._singles)
        unit_impulse[0] = 1
        self._pairs -= 2 * _shift_right(self._singles, length) + _shift_right(
            unit_impulse, 2 * length
        )
        self._triples -= 3 * _shift_right(self._pairs, length) + 3 * _shift_right(
            self._singles, 2 * length
        )
        self._triples -= _shift_right(unit_impulse, 3 * length)


def _shift_right(values: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, values.dtype), values])[: len(values)]


def _find_most_available_pair(available: np.ndarray, gap: int) -> list[int] | None:
    """Return the pair of lengths summing to ``gap`` that can be formed most often, or None."""
    pair_counts = np.minimum(available[: gap + 1], available[gap::-1])[(gap + 1) // 2 :]
    if gap % 2 == 0:
        pair_counts[0] //= 2
    longer = (gap + 1) // 2 + int(pair_counts.argmax())
    return [longer, gap - longer] if pair_counts.max() > 0 else None


def _find_exact_fill(
    inventory: _PieceInventory,
    first_length: int,
    capacity: int,
    max_complement_size: int,
) -> list[int] | None:
    """Return lengths that fill a sequence exactly, starting with ``first_length``, or None.

    Greedily adds the longest available piece that fits until an exact complement is found.
    """
    lengths = [first_length]
    while gap := capacity - sum(lengths):
        if complement := inventory.complement(gap, lengths, max_complement_size):
            return lengths + complement
        if not (next_length := inventory.longest(gap, lengths)):
            return None
        lengths.append(next_length)
    return lengths


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Pack pieces longest first into the tightest fit, updating identical sequences in bulk."""
    bins_by_gap: dict[int, list[PackingPattern]] = {}
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap = min((gap for gap in bins_by_gap if gap >= length), default=capacity)
            candidates = bins_by_gap.setdefault(gap, [PackingPattern((), remaining)])
            lengths, copies = candidates.pop()
            per_sequence = min(gap // length, remaining)
            used_copies = min(copies, remaining // per_sequence)
            if lengths and used_copies < copies:
                candidates.append(PackingPattern(lengths, copies - used_copies))
            if not candidates:
                del bins_by_gap[gap]
            extended_pattern = PackingPattern(
                lengths + (length,) * per_sequence, used_copies
            )
            bins_by_gap.setdefault(gap - per_sequence * length, []).append(
                extended_pattern
            )
            remaining -= used_copies * per_sequence
    return (pattern for patterns in bins_by_gap.values() for pattern in patterns)


def _plan_patterns(
    counts: Mapping[int, int], capacity: int, max_complement_size: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(
        np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64)
    )
    patterns, residual_counts = [], {}
    while first_length := inventory.longest(capacity, []):
        if lengths := _find_exact_fill(
            inventory, first_length, capacity, max_complement_size
        ):
            patterns.append(inventory.take(lengths))
        else:
            residual_counts[first_length] = inventory.take([first_length]).copies
    return [*patterns, *best_fit_decreasing(residual_counts, capacity)]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length (1 to ``capacity``).

    Each sequence starts with the longest available piece, and the remaining gap is looked up among
    the sums of one, two and three lengths. Pieces with no exact fill fall back to best-fit
    decreasing. Triples can exhaust scarce short pieces, so smaller complement sizes are also tried
    and the plan with the fewest sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    plans = (
        _plan_patterns(counts, capacity, max_complement_size)
        for max_complement_size in (3, 2, 1)
    )
    return min(plans, key=lambda patterns: sum(pattern.copies for pattern in patterns))
