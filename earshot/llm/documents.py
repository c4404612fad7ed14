"""Corpus table readers and helpers for joining per-document results back to the source rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from earshot.sources import filesystem

ROW_KEY = "struct<unnamed: boolean, doc_id: bigint, digest: bigint>"

_PREFILTER_BUCKETS = 2**22
# A single file in this size range often has one row group, so only one core would process it.
_SINGLE_TASK_BYTE_RANGE = range(2**22, 2**27)


@dataclass(frozen=True)
class Corpus:
    """Readers for ``<folder>/<table>.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels, which cover a subset of documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id, url, html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        df = self.spark.read.parquet(path)
        if (
            len(df.inputFiles()) == 1
            and filesystem.size(self.spark, path) in _SINGLE_TASK_BYTE_RANGE
        ):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df


def row_key(content: tuple[str, ...] = ("text",)) -> Column:
    """Build a non-null key that identifies rows even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id`` with nulls last. Only rows with the same id and content share a key.
    """
    doc_id = col("doc_id").cast("bigint")
    fields = {
        "unnamed": doc_id.isNull(),
        "doc_id": doc_id,
        "digest": xxhash64(*content),
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias(
        "row_key"
    )


def nest_row(df: DataFrame, *derived: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``derived`` columns without name collisions."""
    return df.select(struct("*").alias("row"), *derived)


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns given in ``results``."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return df.select(row.alias("row")).select("row.*")


def prefilter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key may be in the single-column ``keys_df``, without shuffling ``df``.

    This reduces the shuffle for a selective join. Only hash buckets are broadcast, at most
    ``_PREFILTER_BUCKETS`` of them. With many more keys than buckets, every row passes and the
    downstream join runs as if unfiltered.
    """
    buckets = keys_df.select(
        pmod(F.hash(*keys_df.columns), _PREFILTER_BUCKETS).alias("cell")
    ).distinct()
    return df.join(
        broadcast(buckets),
        pmod(F.hash(key), _PREFILTER_BUCKETS) == buckets.cell,
        "semi",
    )


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, content: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Return one matching document per ``row_key`` in ``keys_df``, repeated ``copies`` times."""
    matched = nest_row(docs, row_key(content)).join(
        keys_df.filter(col("copies") > 0), "row_key"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduplicated = matched.withColumn("repeat", row_number).filter(col("repeat") == 1)
    return unnest_row(deduplicated.select("row", explode(sequence(lit(1), "copies"))))
