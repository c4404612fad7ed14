"""Feature standardisation, so that every dimension contributes equally to distances."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, zip_with

from earshot.functions.vectors import array_literal


@dataclass(frozen=True)
class ScalingStats:
    """The mean and sample standard deviation of each dimension."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Compute the statistics of an array column in one pass."""
        if df.isEmpty():
            return cls([], [])
        vectors = df.select(array_to_vector(col(column)).alias("vector"))
        model = StandardScaler(inputCol="vector", withMean=True, withStd=True).fit(
            vectors
        )
        return cls(model.mean.toArray().tolist(), model.std.toArray().tolist())

    def apply(self, column: str) -> Column:
        """Convert an array column to z-scores, using 0 for zero-variance dimensions."""
        centred = zip_with(column, array_literal(self.means), lambda x, mean: x - mean)
        return zip_with(
            centred,
            array_literal(self.deviations),
            lambda x, stddev: when(stddev > 0, x / stddev).otherwise(0.0),
        )


def standardize(df: DataFrame, column: str) -> DataFrame:
    """Replace an array column with ``features`` scaled to zero mean and unit variance."""
    return df.withColumn(
        column, ScalingStats.fit(df, column).apply(column)
    ).withColumnRenamed(column, "features")
