"""Linear algebra kernels that process one Arrow batch at a time inside Spark tasks.

These functions are pickled by value, so executors need NumPy and PyArrow but not this package.
This module must therefore not import anything else from the package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of score matrix cells per row slice, chosen to fit in the CPU cache.
_CELLS_PER_SLICE = 2**17


def _iter_row_slices(num_rows: int, num_columns: int):
    step = max(1, _CELLS_PER_SLICE // max(num_columns, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def nearest(
    points, centres, penalties=None, excluded=None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance, breaking ties by lowest index.

    ``penalties`` adds a per-centre offset to the distance. ``excluded`` holds one centre index to
    skip per point, or -1 for none. A matrix product selects candidates, whose distances are then
    recomputed directly so that the product's rounding errors cannot affect the result.
    """
    penalties = np.zeros(len(centres)) if penalties is None else penalties
    centre_terms = (centres**2).sum(axis=1) + penalties
    assignments = np.empty(len(points), dtype=np.int32)
    distances = np.empty(len(points))
    for row_slice in _iter_row_slices(len(points), len(centres)):
        chunk = points[row_slice]
        scores = chunk @ (-2 * centres.T)
        scores += centre_terms
        if excluded is not None:
            scores[excluded[row_slice, None] == np.arange(len(centres))] = np.inf
        min_scores = scores.min(axis=1)
        tolerance = 1e-11 * ((chunk**2).sum(axis=1) + np.abs(min_scores))
        rows, columns = np.nonzero(scores <= (min_scores + tolerance)[:, None])
        exact = ((chunk[rows] - centres[columns]) ** 2).sum(axis=1) + penalties[columns]
        exact[np.isinf(min_scores[rows])] = np.inf
        best = np.lexsort((exact, rows))[np.searchsorted(rows, np.arange(len(chunk)))]
        assignments[row_slice], distances[row_slice] = columns[best], exact[best]
    return assignments, distances


def build_normal_equations(
    ids, factors, counts, implicit: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and their normal equations, given ratings sorted by id.

    ``factors`` holds the fixed factors, one column per rating. Each output row contains the upper
    triangle of the id's system, its right-hand side, and its rating count.
    """
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    weighted, targets = (
        (factors * counts, counts + 1.0) if implicit else (factors, counts * 1.0)
    )
    operands = [
        (weighted[i], factors[j]) for i, j in zip(*np.triu_indices(len(factors)))
    ]
    operands += [(targets, row) for row in factors]
    sums = [np.add.reduceat(left * right, starts) for left, right in operands]
    return ids[starts], np.column_stack([*sums, np.diff(starts, append=len(ids))])


def solve_ridge(
    triangles: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ``(G + penalty * I) x = moment`` for each row, given the upper triangle of ``G``."""
    num_systems, rank = moments.shape
    rows, columns = np.triu_indices(rank)
    systems = np.empty((num_systems, rank, rank))
    systems[:, rows, columns] = systems[:, columns, rows] = triangles
    systems += penalties[:, None, None] * np.eye(rank)
    return np.linalg.solve(systems, moments[..., None])[..., 0]


def top_k_dot_products(
    left, right, excluded: pa.Array, k: int
) -> tuple[np.ndarray, ...]:
    """Return left indices, right indices and values of the top ``k`` dot products per left row.

    ``excluded`` lists the right rows to skip for each left row. Ties go to the lowest index.
    """
    top_indices = np.empty((len(left), k), dtype=np.int64)
    top_scores = np.empty((len(left), k))
    for row_slice in _iter_row_slices(len(left), len(right)):
        scores = left[row_slice] @ right.T
        lengths = np.asarray(excluded[row_slice].value_lengths().fill_null(0))
        rows = np.arange(len(scores))
        scores[np.repeat(rows, lengths), np.asarray(excluded[row_slice].flatten())] = (
            -np.inf
        )
        for rank in range(k):
            best = scores.argmax(axis=1)
            top_indices[row_slice, rank], top_scores[row_slice, rank] = (
                best,
                scores[rows, best],
            )
            scores[rows, best] = -np.inf
    is_valid = np.isfinite(top_scores)
    return np.nonzero(is_valid)[0], top_indices[is_valid], top_scores[is_valid]
