"""Synthetic documents, including edge cases, for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "size",
        "length",
        "count",
        "position",
        "range",
        "score",
        "words",
        "host",
    ),
    *(
        "copies",
        "shard",
        "start",
        "offset",
        "toxic",
        "key_digest",
        "Fingerprint",
        "with.dot",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=5)) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{seed}y{i}"], [f"z{seed}", words[pos]]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return ``doc_id, text, source`` rows with nulls, blanks, duplicates, ties and long lines."""
    long_text = generate_text(1, 60_000)
    return [
        (1, generate_text(2, 40), "news"),
        (1, generate_text(2, 40), "news"),
        (2, None, "news"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c\n ", "Blog"),
        (5, generate_text(2, 40), None),
        (None, generate_text(2, 40), "web"),
        (None, generate_text(3, 30), "web"),
        (None, None, None),
        (6, generate_text(4, 25), "web"),
        (6, generate_text(5, 25), "web"),
        (7, "One", "é"),
        (8, "one\n", "é"),
        (
            9,
            "Ünïcode\u00a0text 漢字 😀 it's  <|endoftext|> \n\n ok\u3000 end ",
            "\U0001f600",
        ),
        (-20, "two words", "\uffee"),
        (2**62, "TWO   words", ""),
        (40, long_text, "books"),
        (41, apply_random_edits(long_text, 1, 0), "books"),
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``doc_id, text[, source]`` rows, filling in other columns."""
    full_rows = (
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return make_arrow_table(DOCUMENTS_SCHEMA, full_rows)


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table: pa.Table, partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table).repartition(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return make_dataframe(spark, make_documents_table(rows), partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(folder: Path, docs: Iterable[tuple] = (), labels=(), pages=()) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path."""
    pq.write_table(make_documents_table(docs), folder / "documents.parquet")
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), folder / "pages.parquet")
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, shingle_size: int) -> frozenset[tuple]:
    words = reference_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)
