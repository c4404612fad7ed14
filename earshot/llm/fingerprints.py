"""Compact fingerprints for estimating the Jaccard similarity of texts, in pure Spark SQL.

This is one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the top
bits select a bin, and each bin keeps its minimum hash. An empty bin is filled from the first
non-empty bin in its own probe sequence (Shrivastava's optimal densification, 2017). Only a few low
bits of each bin are stored, and estimates correct for random collisions (Li and König, 2010).

All expressions are row-level, so fingerprinting needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_size,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from earshot.llm.expressions import let, extract_words

_WORD_BITS = 64
# After this many failed probes, fall back to choosing a non-empty bin in a single step.
_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins * bits`` bits over lowercased shingles of ``shingle_words`` words.

    A shorter text is treated as a single shingle. Null, empty and blank texts all get the
    fingerprint of the empty sequence, so they match each other but no other text.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins.bit_count() != 1 or self.bins * self.bits < _WORD_BITS:
            raise ValueError("bins must be a power of two and fill at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers."""
        minima = self._bin_minima(let(extract_words(lower(text)), self._shingle_hashes))
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints."""
        mismatches = zip_with(
            left, right, lambda a, b: self._differing_bins(a.bitwiseXOR(b))
        )
        mismatch_rate = (
            aggregate(mismatches, lit(0), lambda acc, x: acc + x) / self.bins
        )
        # Bins with different minima still collide with probability 1 / 2**bits.
        return greatest(1 - mismatch_rate / (1 - 2.0**-self.bits), lit(0.0))

    @property
    def _value_bits(self) -> int:
        return _WORD_BITS - (self.bins.bit_length() - 1)

    def _bin_of(self, shingle: Column) -> Column:
        return shiftright(shingle, self._value_bits)

    def _shingle_hashes(self, words: Column) -> Column:
        last_start = greatest(array_size(words) - (self.shingle_words - 1), lit(1))
        starts = sequence(lit(1), last_start)
        return transform(
            starts, lambda pos: xxhash64(F.slice(words, pos, self.shingle_words))
        )

    def _bin_minima(self, shingles: Column) -> Column:
        """Return the minimum hash of each bin, or null for empty bins.

        Each bin's largest possible value is used as a sentinel for an empty bin.
        """
        mask = 2**self._value_bits - 1
        bin_ids = sequence(lit(-self.bins // 2).cast("bigint"), lit(self.bins // 2 - 1))
        sentinels = transform(bin_ids, lambda n: shiftleft(n, self._value_bits) + mask)

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(shingle: Column, i: Column) -> Column:
                return ~self._bin_of(shingle).eqNullSafe(
                    self._bin_of(get(sorted_hashes, i - 1))
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = let(sort_array(concat(shingles, sentinels)), take_first_per_bin)
        return transform(minima, lambda h: when(h.bitwiseAND(mask) != mask, h))

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins, then rehash each value with its bin index to decorrelate the copies."""

        def densify(bin_min: Column, index: Column) -> Column:
            probes = (
                get(minima, pmod(xxhash64(index, lit(attempt)), self.bins).cast("int"))
                for attempt in range(_PROBES)
            )
            # Further probes would visit the bins in a random order that is the same for all texts.
            fallbacks = transform(
                array_compact(minima),
                lambda h: struct(xxhash64(self._bin_of(h), index), h.alias("low")),
            )
            return xxhash64(
                coalesce(bin_min, *probes, array_min(fallbacks)["low"]), index
            )

        return transform(minima, densify)

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def pack(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        starts = sequence(lit(1), lit(self.bins), lit(bins_per_word))
        groups = transform(starts, lambda pos: F.slice(values, pos, bins_per_word))
        return transform(
            groups, lambda group: aggregate(group, lit(0).cast("bigint"), pack)
        )

    def _differing_bins(self, xor_word: Column) -> Column:
        """Count the non-zero bins in the XOR of two packed words."""
        if self.bits == 1:
            return bit_count(xor_word)
        for step in range(self.bits.bit_length() - 1):
            xor_word = xor_word.bitwiseOR(shiftrightunsigned(xor_word, 2**step))
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))
        return bit_count(xor_word.bitwiseAND(low_bit_mask))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hexadecimal string."""
    return lower(
        concat_ws("", transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")))
    )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``, regardless of length.

    No other column is read, so ids may be null or duplicated. An existing ``fingerprint`` column
    is replaced and all others pass through. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(col("text")))
