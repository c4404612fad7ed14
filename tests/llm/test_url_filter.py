"""Test URL parsing, rule matching, word segmentation and classification."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from earshot.llm import queries
from earshot.llm.url_filter import (
    NaiveBayes,
    classify_urls,
    unigram_model,
    unknown_word_cost,
    url_words,
    viterbi,
)
from tests.llm.made_up import (
    PAGES_SCHEMA,
    make_dataframe,
    read_rows,
    make_arrow_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

# Synthetic URLs with their expected host, path and matching rule.
URL_RULE_CASES = [
    ("https://a.com/x", "a.com", "/x", "com/"),
    ("https://com/", "com", "/", "com/"),
    ("https://a.com", "a.com", "", None),
    ("https://a.com?q=/x", "a.com", "", None),
    ("https://telecom/x", "telecom", "/x", None),
    ("https://a.com:80/x", "a.com:80", "/x", None),
    (
        "HTTP://Blog.EXAMPLE.com/en/A#b?c",
        "blog.example.com",
        "/en/A",
        "example.com/en/",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    ("http://casino.com/poker", "casino.com", "/poker", "com/"),
    ("x://É.net/es/?u=http://b.com/", "É.net", "/es/", "net/es/"),
    ("://a.net/fr/%zz\nline", "a.net", "/fr/%zz\nline", "net/fr/"),
    ("http://a.net/fr", "a.net", "/fr", None),
    ("file:///etc", "", "/etc", None),
    ("a.com/x", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (
        f"http://{'ab' * 3000}.com/{'/é' * 3000}",
        f"{'ab' * 3000}.com",
        f"/{'/é' * 3000}",
        "com/",
    ),
]
BAD = ("lucky", "spin", "bonus", "wager", "chips")
GOOD = ("garden", "book", "city", "news", "tea")
NEUTRAL_WORDS = ("best", "my", "online", "club", "daily")


def fit_unigram_model(spark, text: str):
    return unigram_model(
        make_dataframe(
            spark,
            make_arrow_table(PAGES_SCHEMA, [(1, None, f"<p class='x'>{text}</p>")]),
        )
    )


def test_parses_urls_and_matches_rules(spark, no_broadcasts, tmp_path):
    pages = [
        (i % 17 or None, url, None) for i, (url, *_) in enumerate(URL_RULE_CASES)
    ] * 2
    rows = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages)).collect()

    expected = [(page[0], *case[1:]) for page, case in zip(pages, URL_RULE_CASES * 2)]
    assert_rows([row[:4] for row in rows], expected)
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdicts.get(row.rule, "allow") for row in rows)


def test_classifier_blocks_only_spam_hosts_in_sample(spark, sample):
    rows = queries.url_verdicts(spark, sample).collect()
    assert len(rows) == len(read_rows(sample, "pages", "page_id"))
    for row in rows:
        is_spam = bool(re.search("casino|pills|bets|adult|ads-|spam", row.host))
        assert (row.block_score > 0.5) == is_spam
        assert row.rule or row.verdict == ("block" if is_spam else "allow")


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert queries.url_verdicts(spark, write_corpus(tmp_path)).isEmpty()


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    costs = {
        "".join(rng.choices("ab", k=1 + n % 4)): rng.uniform(1, 9) for n in range(9)
    }

    def compute_cost(words) -> float:
        return sum(costs.get(word, unknown_word_cost(len(word))) for word in words)

    for _ in range(60):
        text = "".join(rng.choices("abc", [5, 5, 1], k=9))
        segmentations = (
            [0, *filter(None, c), 9]
            for c in product(*((0, pos) for pos in range(1, 9)))
        )
        min_cost = min(
            compute_cost(text[a:b] for a, b in pairwise(boundaries))
            for boundaries in segmentations
        )
        assert "".join(viterbi(text, costs)) == text
        assert compute_cost(viterbi(text, costs)) == pytest.approx(min_cost)


def test_segments_urls_using_page_vocabulary(spark):
    unigrams = fit_unigram_model(
        spark, "The city roads, the best city. Café &amp; news now"
    )
    urls = spark.createDataFrame(
        [("http://cityroads.best24casinoxq/caf%C3%A9news",)], ["url"]
    )
    assert_rows(
        url_words(urls, unigrams).select("part", "words"),
        [
            ("host", ["city", "roads", "best", "casino", "xq"]),
            ("path", ["café", "news"]),
        ],
    )


def test_unseen_host_scores_match_multinomial_naive_bayes(spark):
    examples = [
        ((prefix, *words), topic is BAD)
        for topic in (BAD, GOOD)
        for prefix in NEUTRAL_WORDS
        for words in product(topic, repeat=2)
    ]
    random.Random(1).shuffle(examples)
    urls = [(f"http://{''.join(words)}/", blocked) for words, blocked in examples]
    train_df, test_df = (
        spark.createDataFrame(r, ["url", "blocked"]) for r in (urls[:90], urls[90:])
    )
    words = url_words(
        train_df.union(test_df),
        fit_unigram_model(spark, " ".join(BAD + GOOD + NEUTRAL_WORDS)),
    )

    predictions = classify_urls(
        with_conflicting_columns(test_df), words, NaiveBayes.fit(train_df, words)
    )

    def joint_likelihood(words: tuple, label: bool) -> float:
        counts = Counter(
            word
            for words, blocked in examples[:90]
            if blocked == label
            for word in words
        )
        smoothing = counts.total() / 270
        word_probs = (
            (counts[word] + smoothing) / (counts.total() + 15 * smoothing)
            for word in words
        )
        return (counts.total() / 3 + 1) * math.prod(word_probs)

    expected = []
    for (url, blocked), (host_words, _) in zip(urls[90:], examples[90:]):
        score = joint_likelihood(host_words, True) / (
            joint_likelihood(host_words, True) + joint_likelihood(host_words, False)
        )
        expected.append((url, "block" if blocked else "allow", score, "extra"))
    assert_rows(predictions.select("url", "verdict", "block_score", "words"), expected)
