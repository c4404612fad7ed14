"""Vectorized tokenization and n-gram hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from earshot.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
    sorted_distinct,
)

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Words:
    """The concatenated words of a batch of texts, dictionary-encoded with a shared vocabulary."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in input order."""
        return self.vocabulary_hashes()[self.codes]

    def stems(self, max_length: int) -> "Words":
        """Return the words truncated to at most ``max_length`` code points."""
        truncated = pc.utf8_slice_codeunits(
            self.vocabulary, 0, max_length
        ).dictionary_encode()
        return Words(
            truncated.dictionary, truncated.indices.to_numpy()[self.codes], self.counts
        )


def split_words(texts: pa.StringArray) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    counts = sum_runs(
        is_word.to_numpy(zero_copy_only=False), tokens.value_lengths().to_numpy()
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_terms(texts: pa.StringArray) -> Words:
    """Tokenize texts into lowercase Unicode alphanumeric terms. Null texts produce no terms.

    Punctuation is removed once per distinct word rather than once per occurrence.
    """
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN, " "
    )
    terms = split_words(normalized)
    terms_per_word = terms.counts[words.codes]
    codes = terms.codes[
        concat_ranges(sizes_to_offsets(terms.counts)[words.codes], terms_per_word)
    ]
    return Words(terms.vocabulary, codes, sum_runs(terms_per_word, words.counts))


def splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return splitmix64_finalize(ngram_hashes) + word_hashes


def build_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A shorter text produces a single shingle of all its words; a text with no words produces none.
    """
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    text_lengths = words.counts[sizes_to_run_ids(shingle_counts)]
    hashes = words.hashes()
    shingles = hashes[starts]
    for offset in range(1, width):
        shingles = extend(
            shingles,
            hashes.take(starts + offset, mode="clip") * (offset < text_lengths),
        )
    return [
        sorted_distinct(run)
        for run in np.split(
            splitmix64_finalize(shingles), sizes_to_offsets(shingle_counts)[1:-1]
        )
    ]
