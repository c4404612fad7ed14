"""Column expressions for vectors stored as numeric arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, forall, from_json, lit


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from one JSON string, avoiding a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite_vector(column: str, size: int) -> Column:
    """True if the array has exactly ``size`` elements and none is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    all_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce((array_size(column) == size) & all_finite, lit(False))


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product in double precision, unrolled to stay in whole-stage codegen."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))


def squared_distance(left: str, right: str, size: int) -> Column:
    """Compute the squared Euclidean distance, unrolled to stay in whole-stage codegen."""
    return expr(
        " + ".join(f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(size))
    )


def vector_sum(column: str, size: int, weight: str = "1") -> Column:
    """Aggregate vectors into their weighted element-wise sum."""
    sums = (f"sum(double({weight}) * {column}[{i}])" for i in range(size))
    return expr(f"array({', '.join(sums)})")


def outer_product_sum(column: str, size: int, weight: str = "1") -> Column:
    """Aggregate vectors into the upper triangle of the weighted sum of their outer products."""
    index_pairs = ((i, j) for i in range(size) for j in range(i, size))
    sums = (
        f"sum(double({weight}) * {column}[{i}] * {column}[{j}])" for i, j in index_pairs
    )
    return expr(f"array({', '.join(sums)})")


def matrix_vector_product(matrix: Sequence[Sequence[float]], column: str) -> Column:
    """Multiply a small constant matrix by the vector column."""
    elements = (
        " + ".join(f"{w}d * {column}[{i}]" for i, w in enumerate(row)) for row in matrix
    )
    return expr(f"array({', '.join(elements)})")
