"""Classify URLs by rules, falling back to a model of the words in the host and path.

Names such as ``freecasinobets`` are segmented by Viterbi search under a unigram language model,
and multinomial naive Bayes scores the words. Both models are stored as DataFrames and applied with
joins, so neither has a size limit. Hosts and paths are deduplicated so each is processed once.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    exp,
    explode,
    flatten,
    greatest,
    left,
    lit,
    log,
    lower,
    map_from_arrays,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_url_decode,
    when,
    xxhash64,
)

from earshot.llm.batches import Batches, map_batches, map_text_batches
from earshot.llm.documents import nest_row, unnest_row
from earshot.llm.expressions import extract_host, extract_path
from earshot.llm.words import split_terms
from earshot.operators.joins import join_lookup
from earshot.sources.workspace import materialize, materialized

MAX_WORD_LENGTH = 24
# Additive smoothing pseudo-count per word, split between the classes in proportion to their size.
# Otherwise class imbalance (few blocked examples) would bias every rare word towards blocking.
SMOOTHING = 1.0

# Hostname keywords that indicate gambling, adult content, pill sales, advertising or fraud.
UNWANTED_TOPICS = (
    *("betting", "bets", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids"),
    *("ads", "adserver", "popunder"),
    *("keygen", "malware", "phishing", "scam", "spam", "warez"),
)

# Minimum unigram probability for listed words, so segmentation finds them inside longer names.
_LISTED_WORD_FREQUENCY = 1e-5
_MARKUP_PATTERN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>|&#?\w+;"
_URL_PARTS = ("host", "path")


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@materialized
def unigram_model(
    pages: DataFrame, listed_words: Sequence[str] = UNWANTED_TOPICS
) -> DataFrame:
    """Return ``word, cost``: the negative log probability of each word in the pages' ``html``."""

    def count_words(batch: pa.RecordBatch) -> dict[str, object]:
        terms = split_terms(
            pc.replace_substring_regex(batch["text"], _MARKUP_PATTERN, " ")
        )
        counts = np.bincount(terms.codes, minlength=len(terms.vocabulary))
        return {"word": terms.vocabulary, "count": counts}

    batch_counts = map_text_batches(
        pages.selectExpr("html AS text"), count_words, "word string, count bigint"
    )
    listed_word = explode(lit(list(listed_words)).cast("array<string>"))
    zero_counts = pages.sparkSession.range(1).select(listed_word, lit(0))
    counts = materialize(
        batch_counts.union(zero_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    min_prob = when(col("word").isin(*listed_words), _LISTED_WORD_FREQUENCY)
    return counts.select(
        "word", (-log(greatest(col("count") / total, min_prob))).alias("cost")
    )


def unknown_word_cost(length: int) -> float:
    """Return the cost of an out-of-vocabulary word, whose probability drops tenfold per letter."""
    return (7 + length) * math.log(10)


def viterbi(name: str, costs: dict[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of ``name`` into words."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = (
            (
                best[start][0]
                + costs.get(name[start:end], unknown_word_cost(end - start)),
                start,
            )
            for start in range(max(end - MAX_WORD_LENGTH, 0), end)
        )
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` and return ``name, words``.

    Each name is joined only to the unigrams that are substrings of it.
    """

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(batch["name"], batch["costs"])
            words = [viterbi(name.as_py(), dict(costs.as_py())) for name, costs in rows]
            word_lists = pa.array(words, pa.list_(pa.string()))
            yield pa.record_batch({"name": batch["name"], "words": word_lists})

    suffixes = regexp_extract_all("name", lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))"))
    length = explode(sequence(lit(1), F.length("tail"))).alias("length")
    keyed_names = (
        names.select("name").distinct().withColumn("name_key", xxhash64("name"))
    )
    substrings = (
        keyed_names.select("name_key", explode(array_distinct(suffixes)).alias("tail"))
        .select("name_key", "tail", length)
        .select("name_key", left("tail", "length").alias("word"))
    )
    costs = map_from_entries(collect_set(struct("word", "cost"))).alias("costs")
    name_costs = (
        join_lookup(substrings, unigrams, "word").groupBy("name_key").agg(costs)
    )
    empty_map = create_map().cast("map<string, double>")
    df = keyed_names.join(name_costs, "name_key", "left").withColumn(
        "costs", coalesce("costs", empty_map)
    )
    return map_batches(
        df.select("name", "costs"), segment_batches, "name string, words array<string>"
    )


def _explode_url_parts(urls: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each ``url`` into two ``part, value`` rows, one for the host and one for the path."""
    values = array(extract_host(col("url")), extract_path(col("url")))
    values_by_part = map_from_arrays(lit(list(_URL_PARTS)), values)
    return urls.select(*extra_cols, explode(values_by_part).alias("part", "value"))


@materialized
def url_words(urls: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``part, value, words`` for each distinct host and path that contains letters."""
    url_parts = materialize(
        _explode_url_parts(urls)
        .distinct()
        .withColumn("key", monotonically_increasing_id())
    )
    normalized = lower(coalesce(try_url_decode("value"), "value"))
    tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+"), 0)
    names = url_parts.select("key", posexplode(tokens).alias("number", "name"))
    segmented = join_lookup(names, segment_names(names, unigrams), "name")
    sorted_segments = sort_array(collect_list(struct("number", "words")))
    words = segmented.groupBy("key").agg(
        flatten(sorted_segments["words"]).alias("words")
    )
    return url_parts.join(words, "key").drop("key")


def label_by_topic(
    urls: DataFrame, words: DataFrame, topics: Sequence[str] = UNWANTED_TOPICS
) -> DataFrame:
    """Return weak ``url, blocked`` labels, blocking URLs whose host has a word in ``topics``."""
    has_topic = arrays_overlap("words", lit(list(topics)).cast("array<string>"))
    matching_hosts = words.filter((col("part") == "host") & has_topic)
    blocked_hosts = matching_hosts.select(
        col("value").alias("host"), lit(True).alias("blocked")
    )
    url_hosts = urls.select("url", extract_host(col("url")).alias("host"))
    labelled = join_lookup(url_hosts, blocked_hosts, "host", "left")
    return labelled.select("url", col("blocked").isNotNull().alias("blocked"))


class NaiveBayes(NamedTuple):
    """Multinomial naive Bayes URL classifier.

    A URL's log odds of being blocked are ``prior`` plus the ``weight`` of each ``part, word``.
    """

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, words: DataFrame) -> "NaiveBayes":
        """Fit the model on the per-class counts of ``words`` in the ``url, blocked`` examples.

        Rows with a null are ignored. If all examples belong to one class, every weight is zero.
        """
        examples = materialize(examples.select("url", "blocked").dropna())
        count_exprs = count_if("blocked").alias("bad"), count_if(~col("blocked")).alias(
            "good"
        )
        part_counts = (
            _explode_url_parts(examples, "blocked")
            .groupBy("part", "value")
            .agg(*count_exprs)
        )
        tokens = part_counts.join(words, ["part", "value"]).withColumn(
            "word", explode("words")
        )
        sum_exprs = [
            coalesce(F.sum(label), lit(0)).alias(label) for label in ("bad", "good")
        ]
        word_counts = materialize(tokens.groupBy("part", "word").agg(*sum_exprs))
        totals = word_counts.agg(*sum_exprs).first()
        # Both likelihoods omit a common normalization factor, which cancels in the ratio.
        p_blocked, p_allowed = (
            try_divide(label, lit(totals[label])) + SMOOTHING / max(sum(totals), 1)
            for label in ("bad", "good")
        )
        weight = coalesce(log(p_blocked / p_allowed), lit(0.0))
        class_counts = examples.agg(*count_exprs).first()
        prior = math.log((class_counts["bad"] + 1) / (class_counts["good"] + 1))
        return cls(prior, word_counts.select("part", "word", weight.alias("weight")))

    def evidence(self, words: DataFrame) -> DataFrame:
        """Add each row's total word weight as ``evidence``, ignoring out-of-vocabulary words."""
        keyed_words = words.withColumn("key", xxhash64("part", "value"))
        tokens = keyed_words.select("key", "part", explode("words").alias("word"))
        weighted_tokens = join_lookup(tokens, self.weights, ["part", "word"])
        weight_sums = weighted_tokens.groupBy("key").agg(
            F.sum("weight").alias("evidence")
        )
        return keyed_words.join(weight_sums, "key", "left").drop("key")


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``name, verdict`` of the longest matching rule, breaking ties by rule order."""
    cases = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append(
            when(is_match, struct(name.alias("name"), verdict.alias("verdict")))
        )
    return coalesce(*cases)


def classify_urls(
    urls: DataFrame, words: DataFrame, model: NaiveBayes, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host, path, rule, verdict, block_score, host_words`` to every row.

    ``words`` is the output of ``url_words`` for these URLs. A matching rule sets the verdict;
    without one it is "block" if ``block_score`` exceeds 0.5 and "allow" otherwise. A null URL, or
    one without ``://``, has an empty host and path and is scored by the prior alone. Duplicate rows
    get identical results. Other columns pass through unless an output column of the same name
    overwrites them. URLs may have any length, and empty input produces empty output.
    """
    url = col("url")
    df = nest_row(
        urls, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    evidence = materialize(model.evidence(words))
    log_odds = lit(model.prior)
    for part in _URL_PARTS:
        part_evidence = evidence.filter(col("part") == part).select(
            "value", "words", "evidence"
        )
        renamed = part_evidence.toDF(part, f"{part}_words", f"{part}_evidence")
        df = join_lookup(df, renamed, part, "left")
        log_odds += coalesce(f"{part}_evidence", lit(0.0))
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    return unnest_row(
        df,
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(
            rule["verdict"], when(log_odds > 0, "block").otherwise("allow")
        ),
        block_score=1 / (1 + exp(-log_odds)),
        host_words=coalesce("host_words", array().cast("array<string>")),
    )
