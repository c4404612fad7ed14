"""Read and write bucketed Parquet data, which can be joined on the bucket key without a shuffle.

Spark supports bucketing only for catalog tables, so each directory is temporarily registered as an
external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources import filesystem


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"earshot_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write to a new directory with one file per bucket, sorted by the bucket key."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=filesystem.qualify_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``. The key and bucket count must match the write."""
    with _temporary_table(spark) as table_name:
        location = (
            filesystem.qualify_path(spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
