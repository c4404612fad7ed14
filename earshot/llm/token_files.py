"""Store token ids in ORC files that support parallel stripe reads and lookups by document id.

::

    <path>/tokens/part-*.orc   doc_id, shard, shard_offset, n_tokens, token_ids; ascending doc_id
    <path>/shards/part-*.orc   shard, first_doc_id, last_doc_id, n_tokens, shard_start

Integers are run-length encoded (ORC's RLE v2). Each stripe can be read by a separate task. Each row
group has min/max statistics and a Bloom filter on ``doc_id``, so filtered reads skip other row
groups without decoding them. The ``shards`` manifest is written last and marks the output complete.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from earshot.llm.batches import (
    Batches,
    runs_to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from earshot.llm.documents import row_key
from earshot.llm.tokens import TOKEN_TYPE, Encoder
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import add_prefix_sums
from earshot.sources.workspace import scratch_scope

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control read parallelism and data skipping granularity."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return these settings as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, layout: OrcLayout = OrcLayout()
) -> None:
    """Tokenize each text and write the ids under ``path``, which must not contain token files yet.

    Every row is written, including duplicates. A null or empty text yields only the end-of-document
    id. Null ``doc_id`` values sort last, and rows with the same id are ordered by a hash of the
    text. Other columns are ignored. Empty input produces files with no rows.
    """

    def encode_batches(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            ids, counts = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": tokens_written + sizes_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                    "token_ids": runs_to_list_array(ids.view(np.int32), counts),
                }
            )
            tokens_written += len(ids)

    # Texts are smaller than their token ids, so shuffle and sort before tokenizing.
    keyed = docs.select(row_key(), "text")
    sorted_docs = keyed.repartitionByRange("row_key").sortWithinPartitions("row_key")
    sharded = sorted_docs.select(
        "row_key.doc_id", spark_partition_id().alias("shard"), "text"
    )
    tokens = map_batches(sharded, encode_batches, _TOKENS_SCHEMA)
    tokens.write.options(**layout.writer_options()).orc(f"{path}/tokens")
    _write_shard_manifest(docs.sparkSession, path)


def _write_shard_manifest(spark: SparkSession, path: str) -> None:
    shards = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    with scratch_scope():
        add_prefix_sums(shards, ["shard"], shard_start="n_tokens").write.orc(
            f"{path}/shards"
        )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the files' statistics, row indexes and Bloom filters.
    """
    shards = spark.read.schema("shard int, shard_start bigint").orc(f"{path}/shards")
    start = (col("shard_start") + col("shard_offset")).alias("start")
    with_shard_start = join_lookup(_read_tokens(spark, path), shards, "shard")
    return with_shard_start.select("doc_id", start, "n_tokens", "token_ids")


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32``, checksumming ids as little-endian uint32."""

    def checksum_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy().view(TOKEN_TYPE)
            offsets = sizes_to_offsets(batch["token_ids"].value_lengths().to_numpy())
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            metadata = batch.drop_columns("token_ids")
            yield metadata.append_column("ids_crc32", pa.array(checksums, pa.int64()))

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_files(spark, path), checksum_batches, schema)
