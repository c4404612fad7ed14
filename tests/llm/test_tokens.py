"""Test that token IDs match the reference tokenizer and round-trip through ORC files."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from earshot.llm import queries, tokens
from earshot.llm.token_files import OrcLayout, read_token_files, write_token_files
from earshot.llm.tokens import Encoder
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings

# Text fragments whose boundaries exercise edge cases in the pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
    ),
    *(
        "a",
        "the",
        "It",
        "'s",
        "'",
        "ll",
        "é",
        "à",
        "ß",
        "мир",
        "漢",
        "😀",
        "\u0301",
        "×",
        "\x00",
    ),
    *("1", "42", "²", ".", ",", "<|endoftext|>", "<|", "endoftext", "|>"),
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


def encode_to_lists(encoder: Encoder, texts: pa.Array) -> list[list[int]]:
    token_ids, counts = encoder.encode(texts)
    return [chunk.tolist() for chunk in np.split(token_ids, np.cumsum(counts)[:-1])]


@search_settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | EDGE_CASE_TEXTS, min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(ids_of, texts):
    sliced = pa.array(["left out", *texts], pa.string()).slice(1)
    assert encode_to_lists(Encoder.byte_bpe(), sliced) == list(map(ids_of, texts))


def test_visible_endings_exclude_final_bytes_of_unicode_whitespace():
    spaces = (
        chr(code_point)
        for code_point in range(128, 0x3001)
        if chr(code_point).isspace()
    )
    assert {space.encode()[-1] for space in spaces}.isdisjoint(tokens._VISIBLE_ENDINGS)


def test_word_cache_eviction_preserves_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for text in (generate_text(0, 50), generate_text(1, 50), generate_text(0, 50)):
        assert encode_to_lists(Encoder.byte_bpe(), pa.array([text])) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  World's end", "word", " ", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(Encoder(path, 7), pa.array(texts)) == [
        [*e.ids, 7] for e in expected
    ]


def test_orc_files_store_sample_token_ids_in_order(spark, sample, ids_of, tmp_path):
    expected, token_stream = [], []
    for doc_id, text in sorted(read_rows(sample, "documents", "doc_id", "text")):
        token_ids = ids_of(text)
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc_id, len(token_stream), len(token_ids), checksum))
        token_stream += token_ids

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(queries.orc_token_files(spark, sample, str(tmp_path)), expected)

    tables = [orc.read_table(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert len(tables) > 1
    assert (
        pa.concat_tables(tables)["token_ids"].combine_chunks().flatten().to_pylist()
        == token_stream
    )


def test_writes_all_edge_case_rows(spark, no_broadcasts, ids_of, tmp_path):
    rows = make_edge_case_documents()
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        Encoder.byte_bpe(),
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert_rows(
        [(r.doc_id, r.token_ids) for r in stored], [(r[0], ids_of(r[1])) for r in rows]
    )
    assert [r.doc_id for r in stored] == sorted(
        (r[0] for r in rows), key=lambda i: (i is None, i)
    )
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[
        :-1
    ].tolist()


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), Encoder.byte_bpe())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), Encoder.byte_bpe())


def test_stripes_are_indexed_and_read_in_parallel(spark, ids_of, tmp_path, capsys):
    rows = [(2 * n, generate_text(n, 30)) for n in range(6000)]
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        layout = OrcLayout(stripe_bytes=50_000)
        write_token_files(
            documents(spark, rows), str(tmp_path), Encoder.byte_bpe(), layout
        )
    [path] = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(path).nstripes >= 3

    java = spark._jvm.org.apache
    options = java.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = java.orc.OrcFile.createReader(java.hadoop.fs.Path(str(path)), options)
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert "kind: BLOOM_FILTER_UTF8 column: 1 " in footer
    assert "kind: ROW_INDEX column: 1 " in footer
    assert footer.count("kind: DIRECT_V2") == 6

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        stored = read_token_files(spark, str(tmp_path))
        assert stored.selectExpr("spark_partition_id()").distinct().count() >= 3
    filtered = read_token_files(spark, str(tmp_path)).filter("doc_id IN (4001, 8000)")
    assert_rows(
        filtered.select("doc_id", "token_ids"),
        [(8000, ids_of(generate_text(4000, 30)))],
    )
    filtered.explain()
    assert "PushedFilters: [In(doc_id" in capsys.readouterr().out
