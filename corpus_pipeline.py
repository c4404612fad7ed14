"""Turn raw documents into packed training sequences using five ``earshot.llm`` stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All stages except the last preserve their input columns, whatever their names. Every
stage processes texts of any length without truncation and returns empty output for empty input.

Null and blank texts pass the three filters and are dropped by source mixing, as they contain no
words. Near-duplicate removal also deduplicates identical rows. Among duplicate lines or documents,
the smallest ``doc_id`` is kept, with null ids ordered last. A null source is a separate source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from earshot.llm.documents import Corpus, nest_row, unnest_row
from earshot.llm.jaccard_join import drop_near_duplicates
from earshot.llm.line_dedup import dedup_lines
from earshot.llm.mixing import assign_cyclic_weights, mix_sources
from earshot.llm.packing import pack_documents
from earshot.llm.queries import train_toxicity_model
from earshot.llm.tokens import Encoder
from earshot.llm.toxicity import drop_toxic
from earshot.sources.workspace import IterationCheckpoint, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents scored below 0.3 by a classifier trained on labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    deduped = dedup_lines(nest_row(docs, col("doc_id"), col("text")))
    is_unchanged = array_size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    return unnest_row(filtered, text=col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their 5-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3. A document's copies (up to 3) share its id."""
    return mix_sources(docs, assign_cyclic_weights(docs)).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of all rows with their token ids and positions in 2,048-token sequences."""
    return pack_documents(docs, Encoder.byte_bpe())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each one."""
    docs = Corpus(spark, sf_dir).documents()
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.rewrite(stage(spark, docs, sf_dir))
    return docs
