"""Test the toxicity classifier, evaluating it on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import queries, toxicity
from earshot.llm.toxicity import (
    FeatureSettings,
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tests.llm.made_up import (
    LABELS_SCHEMA,
    documents,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    make_arrow_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, sample_folder

# Made-up insults, and non-toxic phrases built from the same words.
TOXIC_PHRASES = ("Grobnik!", "wet blanket", "go {} away")
NON_TOXIC_PHRASES = ("", "blanket wet", "away {} go", "wet {} {} blanket", "go away")


def make_labelled_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    vocabulary = generate_text(0, 400).split()
    rows = []
    for doc_id in range(100, 100 + count):
        is_toxic = rng.random() < 0.2
        words = rng.choices(vocabulary, k=rng.randrange(5, 150))
        phrase = rng.choice(TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES).format(
            *words
        )
        words.insert(rng.randrange(len(words)), phrase)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def fit_model(spark, rows: list[tuple], partitions: int = 3, **options):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows], partitions)
    )
    labels = make_dataframe(
        spark, make_arrow_table(LABELS_SCHEMA, [(row[0], row[2]) for row in rows])
    )
    return fit_toxicity(docs, labels, TrainingSettings(**options))


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (doc_id, text, doc_id and 0) for doc_id, text, _ in make_edge_case_documents()
    ]
    return fit_model(
        spark,
        [
            *make_labelled_rows(1500),
            *edge_cases,
            (77, "unjudged", None),
            (None, "nameless", 1),
        ],
    )


def test_precision_and_recall_on_held_out_documents(spark):
    folder = sample_folder("sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, folder).collect()

    assert len(rows) == len(read_rows(folder, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    predicted, actual = np.array(held_out, bool).T
    assert actual[predicted].mean() > 0.9
    assert predicted[actual].mean() > 0.8


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(model):
    _, texts, labels = zip(*make_labelled_rows(2500)[1500:])
    assert np.mean((model.scores(pa.array(texts)) >= 0.3) == labels) > 0.99
    assert len(model.weights) < 100


def test_detects_single_insult_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        pa.array([generate_text(7, 200_000), f"{generate_text(7, 200_000)} GROBNIK"])
    )
    assert clean_score < 0.3 < toxic_score


def test_detects_unseen_inflection_of_insult(spark):
    def make_text(seed: int, stem: str) -> str:
        return f"{generate_text(seed % 7, 30)} {stem}{generate_text(seed, 1)}"

    # "Grüba" is the stem of a made-up insult.
    rows = [
        (n, make_text(n, "heiter" if n % 5 else "grüba"), int(n % 5 == 0))
        for n in range(10, 410)
    ]
    unseen = pa.array([make_text(1000, "heiter"), make_text(1000, "GRÜBA")])
    clean_score, toxic_score = fit_model(spark, rows).scores(unseen)
    assert clean_score < 0.3 < toxic_score


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (99, "a grobnik")])
    )
    scores = dict(score_toxicity(docs, model).select("text", "score").collect())
    assert 0 < scores[None] == scores[""] < 0.3
    assert_rows(
        drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM 99").collect()
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label: int) -> list:
        rows = make_labelled_rows(300)
        labels = [
            (i, held_out_label if zlib.crc32(b"%d" % i) % 4 == 2 else label)
            for i, _, label in rows
        ]
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), [r[:2] for r in rows], labels
        )
        return sorted(queries.toxicity_scores(spark, folder).collect())

    assert compute_scores(held_out_label=0) == compute_scores(held_out_label=1)


def test_capped_training_sample_is_independent_of_partitioning(spark):
    first, second = (
        fit_model(spark, make_labelled_rows(600), partitions, max_examples=300)
        for partitions in (1, 7)
    )
    assert (first.weights.tolist(), first.bias) == (
        second.weights.tolist(),
        second.bias,
    )
    assert first.bias != fit_model(spark, make_labelled_rows(600)).bias


@pytest.mark.parametrize("rows", [[], [(1, "kind words", 0), (2, "kind words", 0)]])
def test_scores_are_low_without_positive_examples(spark, rows):
    assert fit_model(spark, rows).scores(pa.array(["kind words", None])).max() < 0.11


def test_features_do_not_cross_document_boundaries():
    texts = ["a b c", "", "d", None, "a, B; c a"]
    batch_features, counts = FeatureSettings().of(pa.array(texts))
    assert counts.tolist() == [6, 0, 1, 0, 8]
    per_text_features = [
        FeatureSettings().of(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_features.tolist() == np.concatenate(per_text_features).tolist()


def test_unregularized_ftrl_matches_adagrad():
    training = TrainingSettings(alpha=0.5, l1=0, l2=0, epochs=4)
    values = np.array([1.0, 0.25])
    weights = np.zeros(2)
    squared_grad_sum = np.zeros(2)
    for _ in range(training.epochs):
        gradient = (1 / (1 + np.exp(-weights @ values)) - 1) * values
        squared_grad_sum += gradient**2
        weights -= (
            training.alpha * gradient / (training.beta + np.sqrt(squared_grad_sum))
        )
    np.testing.assert_allclose(
        ftrl_proximal([np.arange(2)], [1], values, 0, training), weights
    )


def test_training_examples_are_ordered_zero_copy_views(spark, monkeypatch):
    calls = []

    def ftrl_spy(rows, labels, *args):
        calls.append((rows, labels))
        return ftrl_proximal(rows, labels, *args)

    monkeypatch.setattr(toxicity, "ftrl_proximal", ftrl_spy)
    docs = documents(
        spark, [(n, "kind words" if n % 3 else TOXIC_PHRASES[0]) for n in range(90)]
    )
    labels = spark.range(90).selectExpr("id AS doc_id", "id % 3 = 0 AS toxic")
    fit_toxicity(docs, labels)
    [(rows, train_labels)] = calls
    assert train_labels.tolist() == [n % 3 == 0 for n in range(90)]
    assert [row.tolist() for row in rows] == [rows[n % 3].tolist() for n in range(90)]
    assert all(row.dtype == np.int32 and not row.flags.owndata for row in rows)
