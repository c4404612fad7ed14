"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Word stems are included too, so that an insult
is recognised even in an inflection that is absent from the training data.

Each feature is scaled by its evidence: a lower confidence bound on the difference between the toxic
rate of examples with that feature and the base rate. This keeps thousands of neutral words from
outweighing a single insult in a long text. Learning rates are per coordinate, and L1 regularisation
leaves a few hundred nonzero weights, so the model ships with the tasks and scoring needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    when,
    xxhash64,
)

from earshot.llm.batches import (
    runs_to_list_array,
    map_text_batches,
    sizes_to_run_ids,
    sorted_distinct,
    slice_text_batches,
)
from earshot.llm.documents import nest_row, unnest_row
from earshot.llm.words import extend, splitmix64_finalize, split_terms
from earshot.shipping import ship_package
from earshot.sources.workspace import materialize, materialized, scratch_scope

# A text with at least this score is classified as toxic.
THRESHOLD = 0.3

# Features present in at least this fraction of examples get this minimum evidence. They capture a
# text's language and genre, which set the baseline odds when no insult is recognised.
_COMMON_SHARE, _COMMON_EVIDENCE = 0.05, 0.05
# A text has several times as many features as words, so keep partitions and batch slices small.
_EXAMPLES_PER_TASK, _SLICE_BYTES = 1000, 2**19
_LARGEST_LOGIT = 30.0


@dataclass(frozen=True)
class FeatureSettings:
    """``2**hash_bits`` hashed features: words, stems, and bigrams skipping up to ``max_skip`` words.

    Stems are word prefixes of ``stem_lengths`` characters, so no language-specific rules are needed.
    Storage is sparse, so the hash space can be large enough that even the longest text is unlikely
    to collide with a weighted feature.
    """

    hash_bits: int = 40
    max_skip: int = 1
    stem_lengths: tuple[int, ...] = (3, 5)

    def __post_init__(self):
        if not 0 < self.hash_bits <= 40:
            raise ValueError("hash_bits must lie between 1 and 40")

    def of(
        self, texts: pa.StringArray, vocabulary: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature ids, concatenated, and the count per text.

        If ``vocabulary`` (sorted feature ids) is given, return only its features, as indices into it.
        """
        terms = split_terms(texts)
        hashes = terms.hashes()
        row_ids = sizes_to_run_ids(terms.counts)
        feature_groups = [(hashes, row_ids)]
        for length in self.stem_lengths:
            stems = terms.stems(length).hashes()
            is_truncated = stems != hashes
            feature_groups.append(
                (splitmix64_finalize(stems[is_truncated]), row_ids[is_truncated])
            )
        for distance in range(1, self.max_skip + 2):
            is_same_row = row_ids[:-distance] == row_ids[distance:]
            pairs = extend(hashes[:-distance] + distance, hashes[distance:])
            feature_groups.append((pairs[is_same_row], row_ids[distance:][is_same_row]))
        hashes, row_ids = map(np.concatenate, zip(*feature_groups))
        feature_ids = (hashes >> (64 - self.hash_bits)).view(np.int64)
        if vocabulary is not None:
            positions = (
                pc.index_in(feature_ids, value_set=pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            feature_ids = positions[positions >= 0]
            row_ids = row_ids[positions >= 0]
        distinct_keys = sorted_distinct(row_ids << self.hash_bits | feature_ids)
        counts = np.bincount(distinct_keys >> self.hash_bits, minlength=len(texts))
        return distinct_keys & (2**self.hash_bits - 1), counts


@dataclass(frozen=True)
class TrainingSettings:
    """FTRL learning rate (``alpha``, ``beta``), regularisation, sampling and feature selection.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Evidence is
    measured with a margin of ``confidence`` standard deviations. Only the top ``max_features``
    features by evidence are selected, which bounds the model size.
    """

    features: FeatureSettings = FeatureSettings()
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 8
    confidence: float = 2.5
    max_examples: int = 40_000
    max_features: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted feature ids (``numbers``), their nonzero weights, and the bias."""

    features: FeatureSettings
    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices, counts = self.features.of(texts, self.numbers)
        logits = self.bias + np.bincount(
            sizes_to_run_ids(counts), self.weights[indices], len(texts)
        )
        return _sigmoid(logits)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logit, _LARGEST_LOGIT)))


@materialized
def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings
) -> DataFrame:
    """Return a bounded sample of ``doc_id, text, toxic``, deduplicated to one text per id."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") != 0).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hash_ordered = valid_labels.orderBy(
        xxhash64("doc_id", lit(training.seed)), "doc_id"
    )
    sample = broadcast(materialize(hash_ordered.limit(training.max_examples)))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _extract_feature_rows(
    examples: DataFrame, features: FeatureSettings, vocabulary: np.ndarray | None
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> dict[str, object]:
        feature_lists = runs_to_list_array(*features.of(batch["text"], vocabulary))
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "features": feature_lists,
        }

    typed_examples = examples.withColumn("doc_id", col("doc_id").cast("bigint"))
    schema = "doc_id bigint, toxic boolean, features array<bigint>"
    return map_text_batches(typed_examples, extract_features, schema, _SLICE_BYTES)


@materialized
def _evidence(
    examples: DataFrame, total: int, base_rate: float, training: TrainingSettings
) -> DataFrame:
    """Return the top ``feature, evidence`` rows by Wilson interval distance from the base rate."""
    repartitioned = examples.repartition(total // _EXAMPLES_PER_TASK + 1, "doc_id")
    feature_rows = _extract_feature_rows(repartitioned, training.features, None)
    occurrences = feature_rows.select(explode("features").alias("feature"), "toxic")
    feature_counts = occurrences.groupBy("feature").agg(
        count("*").alias("seen"), count_if("toxic").alias("hits")
    )
    num_docs = col("seen")
    num_toxic = col("hits")
    z = training.confidence
    centre = (num_toxic + z**2 / 2) / (num_docs + z**2)
    half_width = (
        z
        * sqrt(num_toxic * (num_docs - num_toxic) / num_docs + z**2 / 4)
        / (num_docs + z**2)
    )
    distance = (F.abs(centre - base_rate) - half_width) / max(base_rate, 1 - base_rate)
    evidence = greatest(
        distance, when(num_docs >= _COMMON_SHARE * total, _COMMON_EVIDENCE)
    )
    informative = feature_counts.withColumn("evidence", evidence).filter(
        (num_docs > 1) & (evidence > 0)
    )
    top_features = informative.orderBy(desc("evidence"), "feature").limit(
        training.max_features
    )
    return top_features.select("feature", "evidence")


def ftrl_proximal(
    rows: list[np.ndarray],
    labels: np.ndarray,
    values: np.ndarray,
    prior: float,
    training: TrainingSettings,
) -> np.ndarray:
    """Fit weights for the logit ``prior + sum(weights[row] * values[row])`` with online updates."""
    linear_terms = np.zeros(len(values))
    squared_grad_sums = np.zeros(len(values))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (training.beta + np.sqrt(n)) / training.alpha + training.l2
        return -np.sign(z) * np.maximum(np.abs(z) - training.l1, 0) / denominator

    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for i in rng.permutation(len(rows)):
            row = np.asarray(rows[i], np.intp)
            z, n, x = linear_terms[row], squared_grad_sums[row], values[row]
            weights = compute_weights(z, n)
            gradient = (_sigmoid(prior + weights @ x) - labels[i]) * x
            squared_grad_sums[row] = new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / training.alpha
            linear_terms[row] = z + gradient - sigma * weights
    return compute_weights(linear_terms, squared_grad_sums)


def _fit_weights(
    examples: DataFrame,
    feature_ids: np.ndarray,
    values: np.ndarray,
    prior: float,
    training: TrainingSettings,
) -> np.ndarray:
    """Fit weights for ``feature_ids`` and the bias, keeping one copy of the examples in memory."""
    # Model the bias as an extra feature present in every example.
    features = array_append(col("features").cast("array<int>"), len(feature_ids))
    feature_rows = _extract_feature_rows(examples, training.features, feature_ids)
    sample = feature_rows.withColumn("features", features).toArrow()
    rows = []
    for chunk in sample["features"].chunks:
        rows += np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy())[1:-1]
    order = pc.sort_indices(sample["doc_id"]).to_numpy()
    labels = sample["toxic"].to_numpy()[order]
    return ftrl_proximal([rows[i] for i in order], labels, values, prior, training)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a label in ``labels`` (``doc_id, toxic``).

    Spark extracts and counts the features. Only the selected features of the bounded sample are
    collected to the driver for sequential updates, and training is deterministic. Rows with a null
    id or label are ignored, and an id with conflicting labels is toxic. If several texts share an
    id, the one that sorts last is used. Without labels, the model scores every text as 0.1.
    """
    with scratch_scope():
        examples = _sample_examples(docs, labels, training)
        total, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
        base_rate = (num_toxic + 0.1) / (total + 1)
        top_features = (
            _evidence(examples, total, base_rate, training).toArrow().sort_by("feature")
        )
        feature_ids = top_features["feature"].to_numpy()
        values = np.append(top_features["evidence"].to_numpy(), 1.0)
        prior = math.log(base_rate / (1 - base_rate))
        weights = _fit_weights(examples, feature_ids, values, prior, training) * values
    # Arrow would otherwise keep the examples' memory for as long as the application runs.
    pa.default_memory_pool().release_unused()
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        training.features, feature_ids[nonzero], weights[nonzero], prior + weights[-1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, based solely on each row's full ``text``.

    A null or empty text is scored from the bias alone. An existing ``score`` column is replaced,
    and all other columns pass through unchanged.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], size=_SLICE_BYTES
        )
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return docs.withColumn("score", score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, leaving all columns unchanged."""
    scored = score_toxicity(nest_row(docs, col("text")), model)
    return unnest_row(scored.filter(col("score") < threshold))
