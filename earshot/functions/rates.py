"""Column expressions for counts, proportions and confidence bounds."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

Z_95 = 1.96


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def wilson_lower_bound(successes: str, trials: str, z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 with no successes."""
    n = col(trials).cast("double")
    p = col(successes) / n
    margin = z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    lower_bound = (p + z * z / (2 * n) - margin) / (1 + z * z / n)
    return when(col(successes) > 0, lower_bound).otherwise(0.0)
