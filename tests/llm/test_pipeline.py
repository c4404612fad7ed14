"""Test the pipeline stages on a synthetic corpus with known toxic and duplicate documents."""

from collections import Counter

import corpus_pipeline
from earshot.llm.documents import Corpus
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

PASSAGE = generate_text(900, 60)
CLEAN, TOXIC = range(100, 200), range(200, 240)
EXACT_COPY = 300
NEAR_COPY = 301
QUOTING = 302
EDITED_COPY = 303


def write_synthetic_corpus(folder) -> str:
    texts = {
        n: f"{generate_text(n, 150)}\n{generate_text(n + 1000, 20)}" for n in CLEAN
    }
    # "Grobnik" is a made-up insult.
    texts |= {
        n: f"{generate_text(n, 50)} you grobnik {generate_text(n + 1000, 9)}"
        for n in TOXIC
    }
    texts[102] += f"\n{PASSAGE}"
    texts[EXACT_COPY] = texts[100]
    texts[EDITED_COPY] = apply_random_edits(texts[101].replace("\n", " "), 2, 0)
    # Split at the midpoint so the document is a near-duplicate but neither of its lines is.
    copied_words = texts[EDITED_COPY].split(" ")
    texts[NEAR_COPY] = f"{' '.join(copied_words[:85])}\n{' '.join(copied_words[85:])}"
    texts[QUOTING] = (
        f"{apply_random_edits(PASSAGE, 1, 1)}\n{generate_text(QUOTING, 30)}"
    )
    rows = [(doc_id, text, "aaab"[doc_id % 4]) for doc_id, text in texts.items()]
    return write_corpus(
        folder, rows, [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC[:30])]
    )


def test_each_stage_removes_only_expected_content(spark, ids_of, tmp_path):
    folder = write_synthetic_corpus(tmp_path)
    docs = original = Corpus(spark, folder).documents()
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    non_toxic, line_deduped, doc_deduped, mixed, packed = results

    assert_rows(
        non_toxic, [row for row in original.collect() if row.doc_id not in TOXIC]
    )
    duplicate_ids = EXACT_COPY, EDITED_COPY
    expected = {
        row.doc_id: row.text for row in non_toxic if row.doc_id not in duplicate_ids
    }
    expected[QUOTING] = generate_text(QUOTING, 30)
    assert_rows(
        [(row.doc_id, row.text, row.n_chars) for row in line_deduped],
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    assert_rows(doc_deduped, [row for row in line_deduped if row.doc_id != NEAR_COPY])
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) == 3
    word_counts = {
        s: sum(len(row.text.split()) for row in mixed if row.source == s) for s in "ab"
    }
    assert 1.95 < word_counts["b"] / word_counts["a"] < 2.05
    assert_rows(
        [(piece.doc_id, piece.length) for piece in packed],
        [(row.doc_id, len(ids_of(row.text))) for row in mixed],
    )
    assert_rows(corpus_pipeline.run(spark, folder), packed)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    folder = write_synthetic_corpus(tmp_path)
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    results = {
        name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES
    }

    assert results.pop("packing").filter("piece = 0").count() == len(
        make_edge_case_documents()
    )
    assert all(result.dtypes == docs.dtypes for result in results.values())
    counts = {
        name: result.filter("row = 'extra'").count() for name, result in results.items()
    }
    assert counts == {
        "toxicity": 18,
        "line_dedup": 15,
        "near_duplicates": 12,
        "source_mix": 38,
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
