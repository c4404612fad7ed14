"""Set similarity join within one size-bounded tile, using an R-tree over count vectors.

Tokens are hashed into a fixed number of groups, and each set is represented by its vector of counts
per group. The overlap of two sets is at most the sum of their vectors' element-wise minima. Using
a bounding box's upper corner gives the same bound for every set in the box. See Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from dataclasses import dataclass

import numpy as np

from earshot.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
)

GROUPS = 256
# A power of two, so that binary splits align with node boundaries.
FANOUT = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle ``width`` in words and the minimum Jaccard similarity, in ``percent``, to match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def reached(self, overlap, size_sum):
        """Check ``100 * overlap >= percent * union`` for scalars, arrays or Spark columns."""
        return (100 + self.percent) * overlap >= self.percent * size_sum


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices for spatial locality by recursively splitting along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    sorted_indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    parts = np.split(sorted_indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, part) for part in parts])


class CountTree:
    """A bulk-loaded R-tree storing each node's upper corner and minimum set size for pruning."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([vectors, sizes]), np.arange(len(sizes))
        )
        self._levels = [(vectors[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def search(
        self, vector: np.ndarray, size: int, similarity: SimilaritySettings
    ) -> np.ndarray:
        """Return indices of candidate sets whose similarity upper bound meets the threshold."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            overlap = np.minimum(corners[nodes], vector).sum(axis=1)
            nodes = nodes[
                similarity.reached(
                    overlap, size + np.maximum(min_sizes[nodes], overlap)
                )
            ]
        return self._order[nodes]


class Tile:
    """A similarity index over sets of hashed tokens, given as a flat array and set sizes.

    Tokens unique to one set cannot contribute to an overlap. They are excluded from the vectors,
    which tightens the bounds, and count only towards the set sizes.
    """

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, similarity: SimilaritySettings
    ):
        _, codes, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[codes] > 1
        cells = sizes_to_run_ids(sizes)[is_shared] * GROUPS + tokens[is_shared] % GROUPS
        self._vectors = np.bincount(cells, minlength=len(sizes) * GROUPS).reshape(
            -1, GROUPS
        )
        self._sizes = sizes.astype(np.int64)
        self._tree = CountTree(self._vectors, self._sizes)
        self._similarity = similarity
        self._codes, self._counts = codes[is_shared], self._vectors.sum(axis=1)
        self._starts = sizes_to_offsets(self._counts)
        self._is_marked = np.zeros(len(frequencies), bool)

    def partners(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets whose exact similarity to the probe meets the threshold."""
        hits = self._tree.search(
            self._vectors[probe], self._sizes[probe], self._similarity
        )
        hits = hits[is_eligible[hits]]
        probe_codes = self._codes[self._starts[probe] : self._starts[probe + 1]]
        self._is_marked[probe_codes] = True
        hit_codes = self._codes[concat_ranges(self._starts[hits], self._counts[hits])]
        overlaps = sum_runs(self._is_marked[hit_codes], self._counts[hits])
        self._is_marked[probe_codes] = False
        return hits[
            self._similarity.reached(overlaps, self._sizes[probe] + self._sizes[hits])
        ]

    def merge_labels(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Merge the connected components of each probe and its matches, keeping the lowest label.

        Sets that already have the same label are not compared.
        """
        labels = labels.copy()
        for probe in probes:
            has_other_label = labels != labels[probe]
            if not has_other_label.any():
                break
            if len(matches := self.partners(probe, has_other_label)):
                linked_labels = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, linked_labels, kind="sort")] = (
                    linked_labels.min()
                )
        return labels
