"""Remove lines that are exact or near-duplicates of an earlier line, using only Spark SQL.

Longer lines allow more edits. ``similar_lines`` handles lines that allow two or more.

Shorter lines are matched with a deletion-neighbourhood join. A variant is the line with one gap:
either where a word was deleted, or between two words, matching a deletion from a longer line.
Because a variant encodes the gap position, all lines that share a variant are within one edit of
each other. Each line is therefore compared only with the earliest in its group, whatever its size.

Two lossless optimizations apply. Identical lines are represented by their first occurrence. And
since one half of a variant is always intact, variants are generated only for halves that two
distinct lines share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.documents import nest_row, row_key, prefilter_by_keys, unnest_row
from earshot.llm.expressions import let, extract_words
from earshot.llm.similar_lines import similar_to_earlier, within_edit_distance
from earshot.operators.joins import join_lookup
from earshot.operators.ranking import add_row_positions
from earshot.sources.workspace import materialize, materialized

# One edit per five words corresponds to a similarity of 0.8 at any length.
WORDS_PER_EDIT = 5
# Shorter lines must match exactly.
MIN_WORDS = 5


def _half_keys(words: Column, lengths: range) -> Column:
    """Hash the first and last half for variants of the line's length, then one word longer."""
    word_count = array_size(words)
    keys = []
    for length in (word_count, word_count + 1):
        half_length = shiftright(length, 1)
        for side, start in enumerate((lit(1), word_count - half_length + 1)):
            key = xxhash64(length, lit(side), F.slice(words, start, half_length))
            keys.append(when(length.between(lengths.start, lengths.stop - 1), key))
    return array(*keys)


def _hash_lines(texts: DataFrame, lengths: range) -> DataFrame:
    """Return ``place, content, content_check, halves`` for every non-blank line."""
    lines = texts.select(
        "row_key", posexplode(split("text", "\n")).alias("number", "line")
    )
    tokenized = lines.filter(col("line").rlike(r"\S")).withColumn(
        "words", extract_words(col("line"))
    )
    return tokenized.select(
        struct("row_key", "number").alias("place"),
        xxhash64("words").alias("content"),
        xxhash64(array_size("words"), "words").alias("content_check"),
        _half_keys(col("words"), lengths).alias("halves"),
    )


@materialized
def _find_lines_sharing_halves(firsts: DataFrame) -> DataFrame:
    """List each document's lines that share a half, by line number and kinds of shared half."""
    halves = firsts.select("place", posexplode("halves").alias("kind", "half")).dropna()
    shared_halves = materialize(
        halves.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    matches = join_lookup(
        prefilter_by_keys(halves, col("half"), shared_halves),
        shared_halves,
        "half",
        "left_semi",
    )
    lines = matches.groupBy("place").agg(collect_set("kind").alias("kinds"))
    candidate_list = collect_list(struct("place.number", "kinds")).alias("suspects")
    return lines.groupBy("place.row_key").agg(candidate_list)


def _get_candidate_lines(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Return ``line, place, kinds, words`` for lines that share a half, numbered earliest first."""
    candidates_by_doc = _find_lines_sharing_halves(firsts)
    candidate_docs = prefilter_by_keys(
        texts, col("row_key"), candidates_by_doc.select("row_key")
    ).join(candidates_by_doc, "row_key")
    lines = candidate_docs.withColumn("lines", split("text", "\n")).select(
        "*", inline("suspects")
    )
    candidates = lines.select(
        struct("row_key", "number").alias("place"),
        "kinds",
        extract_words(get("lines", "number")).alias("words"),
    )
    return add_row_positions(materialize(candidates), ["place"])[0].withColumnRenamed(
        "position", "line"
    )


def _hash_variants(candidates: DataFrame) -> DataFrame:
    """Return ``line, variant`` with the hash of each variant whose intact half is shared.

    A variant's hash is the XOR of its (word, position) hashes. Prefix XORs give each variant in
    constant time, so the cost per word is the same even for a line of a million words.
    """
    position, word_count, word_hash, shifted_hash = map(
        col, ("at", "count", "in_place", "moved_on")
    )
    exploded_words = posexplode(array_append("words", "\n")).alias("at", "word")
    words = candidates.select(
        "line", "kinds", array_size("words").alias("count"), exploded_words
    )
    words = words.withColumns(
        {
            "in_place": xxhash64("word", position),
            "moved_on": xxhash64("word", position + 1),
        }
    )
    line_window = Window.partitionBy("line").orderBy(position)
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_correction = coalesce(
        bit_xor(word_hash.bitwiseXOR(shifted_hash)).over(prefix_window), lit(0)
    )
    deletion_hash = bit_xor(word_hash).over(full_window).bitwiseXOR(word_hash)
    insertion_hash = (
        bit_xor(shifted_hash).over(full_window).bitwiseXOR(prefix_correction)
    )
    gaps = words.withColumn(
        "gaps", array(when(position < word_count, deletion_hash), insertion_hash)
    )
    variants = gaps.select("*", posexplode("gaps").alias("added", "variant"))
    is_in_first_half = position < shiftright(word_count + col("added"), 1)
    is_shared = array_contains("kinds", 2 * col("added") + is_in_first_half.cast("int"))
    return variants.filter(col("variant").isNotNull() & is_shared).select(
        "line", "variant"
    )


def within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two arrays differ by at most one insertion, deletion or substitution."""
    return within_edit_distance(left, right, lit(1))


def _find_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the ``place`` of each line verified to be within one edit of an earlier line."""
    variants = materialize(_hash_variants(candidates))
    groups = variants.groupBy("variant").agg(
        F.min("line").alias("earliest"), count("*").alias("n")
    )
    matches = join_lookup(variants, groups.filter(col("n") > 1), "variant")
    pairs = (
        matches.filter(col("line") > col("earliest"))
        .select("line", "earliest")
        .distinct()
    )
    originals = candidates.select(
        col("line").alias("earliest"), col("words").alias("original")
    )
    pairs_with_words = join_lookup(
        pairs.join(candidates, "line"), originals, "earliest"
    )
    return pairs_with_words.filter(
        within_one_edit(col("words"), col("original"))
    ).select("place")


@materialized
def _find_duplicates_within_one_edit(texts: DataFrame, lengths: range) -> DataFrame:
    """Return the ``place`` of each exact or one-edit duplicate line.

    A one-edit match counts only if the longer line's word count is in ``lengths``.
    """
    content_keys = ["content", "content_check"]
    lines = materialize(_hash_lines(texts, lengths))
    grouped = lines.groupBy(*content_keys).agg(
        F.min(struct("place", "halves")).alias("first"), count("*").alias("n")
    )
    first_occurrences = materialize(grouped.select(*content_keys, "n", "first.*"))
    repeated = first_occurrences.filter(col("n") > 1).select(
        *content_keys, col("place").alias("first")
    )
    occurrences = join_lookup(lines, repeated, content_keys)
    exact_duplicates = occurrences.filter(col("place") != col("first")).select("place")
    return exact_duplicates.union(
        _find_near_duplicates(_get_candidate_lines(texts, first_occurrences))
    )


@materialized
def repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, words_per_edit: int = WORDS_PER_EDIT
) -> DataFrame:
    """Return ``row_key, removed_lines`` (zero-based) for each document with duplicate lines."""
    if words_per_edit < 2:
        raise ValueError(f"words_per_edit must be at least 2, not {words_per_edit}")
    texts = docs.select(row_key(), "text")
    long_line_threshold = max(min_words, 2 * words_per_edit)
    one_edit_duplicates = _find_duplicates_within_one_edit(
        texts, range(min_words, long_line_threshold)
    )
    duplicates = one_edit_duplicates.union(
        similar_to_earlier(texts, long_line_threshold, words_per_edit)
    )
    line_numbers = sort_array(collect_set("place.number")).alias("removed_lines")
    return duplicates.groupBy("place.row_key").agg(line_numbers)


def dedup_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, words_per_edit: int = WORDS_PER_EDIT
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text`` and listed in ``removed_lines``.

    Lines are split on ``\\n`` and compared as case-sensitive word sequences, ignoring spacing. A
    line is removed if an earlier line has the same words, or if the longer of the two has at least
    ``min_words`` words and their word-level edit distance is within the limit: one edit per
    ``words_per_edit`` words of the longer line, with a minimum of one. Lines are ordered by
    ``doc_id`` (nulls last), then text hash, then line number.

    Blank lines and null or empty texts are preserved; a text that loses every line becomes empty.
    Rows with the same id and text count as one document and get the same result. Other columns pass
    through, but an existing ``removed_lines`` column is overwritten. Empty input returns no rows.

    Lines and texts may have any length. However, comparing two lines whose edits are far apart
    takes quadratic time, and raises an error if they also share more than 2^20 distinct words.
    """
    duplicates = repeated_lines(docs, min_words, words_per_edit)
    joined = nest_row(docs, row_key()).join(duplicates, "row_key", "left")
    text = col("row.text")
    removed_lines = col("removed_lines")

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_lines
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    cleaned_text = when(removed_lines.isNull(), text).otherwise(
        let(split(text, "\n"), drop_duplicate_lines)
    )
    empty_array = array().cast("array<int>")
    return unnest_row(
        joined, text=cleaned_text, removed_lines=coalesce(removed_lines, empty_array)
    )
