"""Compare batch tokenization and shingling with per-text reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.batches import slice_text_batches
from earshot.llm.toxicity import FeatureSettings
from earshot.llm.words import Words, build_shingle_sets, split_terms, split_words
from tests.llm.made_up import reference_shingles

TEXTS = st.lists(st.none() | st.text("abAÉé1,'́\x1c\xa0 \t\n\x0b\x0c\r"), min_size=1)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def group_words_by_text(words: Words) -> list[list[str]]:
    tokens = np.array(words.vocabulary.to_pylist(), object)[words.codes]
    return [part.tolist() for part in np.split(tokens, np.cumsum(words.counts)[:-1])]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_split_terms_extracts_alphanumeric_tokens(texts):
    expected = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()) for text in texts
    ]
    assert group_words_by_text(split_terms(pa.array(texts, pa.string()))) == expected
    _, features = FeatureSettings().of(pa.array(texts, pa.string()))
    assert (features > 0).tolist() == list(map(bool, expected))


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_stems_truncate_terms_by_code_point(texts, length):
    terms = split_terms(pa.array(texts, pa.string()))
    expected = [[term[:length] for term in text] for text in group_words_by_text(terms)]
    assert group_words_by_text(terms.stems(length)) == expected


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = build_shingle_sets(split_words(pa.array(texts, pa.string())), width)
    reference = [reference_shingles(text, width) for text in texts]
    overlaps = [len(np.intersect1d(left, right)) for left in hashed for right in hashed]
    assert overlaps == [len(left & right) for left in reference for right in reference]


def test_batch_slicing_bounds_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]})
    slices = [
        part["text"].to_pylist()
        for part in slice_text_batches([batch, batch[:0]], size=10)
    ]
    assert slices == [["a" * 6, None, "b" * 6], ["c" * 50], ["", "d"]]
