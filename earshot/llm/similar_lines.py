"""Exact similarity join on lines with a length-dependent edit distance threshold, in pure Spark SQL.

Candidates come from prefix filtering. One edit changes at most three word trigrams, so if every
line sorts its trigrams in the same order, two lines within the threshold must share one of their
first few. These are the join keys. Candidate pairs are verified by word-level edit distance.

A passage quoted by many lines gives them all the same hot keys, whether or not they are similar.
Within each hot key group, prefix filtering is applied again to single words, since one edit changes
at most one word.

The result does not depend on the sort order. Putting rare keys first only reduces false candidates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lpad,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from earshot.llm.documents import prefilter_by_keys
from earshot.llm.expressions import let, extract_words
from earshot.operators.joins import fits_broadcast, join_lookup
from earshot.operators.ranking import add_row_positions
from earshot.sources.workspace import materialize, materialized

# Frequency estimation: the sampling rate (one in N documents) and the number of hash buckets.
_ESTIMATE_FROM, _CELLS = 32, 2**18
# Store the table as an array of pages; a single binary literal would be printed in every plan string.
_PAGE_BITS = 2
# Sort frequent n-grams after those that merely consist of frequent words.
_RUN_WEIGHT = 120
# Number of low bits of a key that hold its hash. The higher bits hold its frequency level.
_HASH_BITS = 49
# Keys beyond the minimum prefix length. Each one raises the required overlap by one.
_SPARE_KEYS = 2
# Long lines share more keys by chance, so they get one more key per this many words.
_WORDS_PER_SPARE_KEY = 20
# The keys take more space than the texts, so they are shuffled in this many passes.
_KEY_TURNS = 3
# Keys probed by at most this many unmatched lines are joined directly to all earlier lines.
_FEW_HOLDERS = 8
# Ranking one word in a hot key group costs about as much as this many candidate join rows.
_MEETINGS_PER_WORD = 16
# Index entries probed per key in a hot key group's first round, and the growth factor per round.
_FIRST_WAVE, _WAVE_GROWTH = 4, 32
# A contiguous range of valid Unicode code points.
_LETTERS = range(0x10000, 0x110000)


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = zip_with(left, right, lambda word, other: word.eqNullSafe(other))
    return array_position(array_append(matches, False), False) - 1


def _encode_words_as_chars(words: Column, shared_words: Column, other: int) -> Column:
    """Encode each shared word as a unique character and all the rest as code point ``other``."""

    def to_hex_code_point(word: Column) -> Column:
        code_point = let(
            array_position(shared_words, word),
            lambda pos: when(pos > 0, pos + (_LETTERS.start - 1)).otherwise(other),
        )
        return lpad(F.hex(code_point), 8, "0")

    return decode(unhex(array_join(transform(words, to_hex_code_point), "")), "UTF-32")


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most ``max_edits``."""

    def check_levenshtein(shared_words: Column) -> Column:
        encoded = _encode_words_as_chars(
            left, shared_words, ord("l")
        ), _encode_words_as_chars(right, shared_words, ord("r"))
        is_similar = call_function("levenshtein", *encoded, max_edits.cast("int")) >= 0
        overflow_error = raise_error(
            f"two lines share over {len(_LETTERS)} different words"
        )
        return when(array_size(shared_words) <= len(_LETTERS), is_similar).otherwise(
            overflow_error
        )

    sizes = array_size(left), array_size(right)
    affix_length = _common_prefix_length(left, right) + _common_prefix_length(
        reverse(left), reverse(right)
    )
    return (
        when(array_size(array_except(left, right)) > max_edits, False)
        .when(greatest(*sizes) - least(affix_length, *sizes) <= max_edits, True)
        .otherwise(let(array_intersect(left, right), check_levenshtein))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Split texts into one ``place, text`` row per line."""
    lines = texts.select(
        "row_key", posexplode(split("text", "\n")).alias("number", "text")
    )
    return lines.select(struct("row_key", "number").alias("place"), "text")


def _hash_words() -> Column:
    return transform(extract_words(col("text")), lambda word: xxhash64(word))


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent elements, padding both ends with null."""
    return let(
        values, lambda arr: zip_with(concat(array(lit(None)), arr), arr, combine)
    )


def _ngram_keys(
    words: Column, width: int, log_frequency: Callable[[Column], Column]
) -> Column:
    """Build a key for each n-gram of ``width`` words, including padded n-grams at both ends.

    The key is a weighted sum of word keys, which mixes their hashes and adds their frequency levels.
    """
    # Treat a line boundary as a very frequent word.
    pad_key = lit(100 << _HASH_BITS)

    def build_word_key(word: Column) -> Column:
        # A trigram's weights sum to 81, so leave seven bits of headroom in the hash.
        hashed = shiftrightunsigned(word, 64 - _HASH_BITS + 7)
        return shiftleft(log_frequency(word).cast("bigint"), _HASH_BITS) + hashed

    keys = transform(words, build_word_key)
    for _ in range(width - 1):
        keys = _map_adjacent_pairs(
            keys, lambda a, b: 5 * coalesce(a, pad_key) + 4 * coalesce(b, pad_key)
        )
    return keys


def _build_log_frequency_estimator(
    sample: DataFrame, hashes: Column
) -> Callable[[Column], Column]:
    """Return a function that estimates a hash's log2 sample count with a bounded-size expression."""
    counts = sample.select(explode(hashes).alias("hash")).groupBy("hash").count()
    levels = counts.filter(col("count") > 3).groupBy(
        floor(log2("count")).alias("level")
    )
    table = bytearray(_CELLS)
    for level, buckets in sorted(
        levels.agg(collect_set(pmod("hash", _CELLS))).collect()
    ):
        for bucket in buckets:
            table[bucket] = level
    num_pages = 2**_PAGE_BITS
    pages = array(*(lit(bytes(table[page::num_pages])) for page in range(num_pages)))

    def estimate_log_frequency(value: Column) -> Column:
        page = pages[value.bitwiseAND(num_pages - 1)]
        offset = shiftright(value.bitwiseAND(_CELLS - 1), _PAGE_BITS).cast("int")
        return F.ascii(substring(page, offset + 1, 1))

    return estimate_log_frequency


@materialized
def _build_line_keys(
    texts: DataFrame, least_words: int, words_per_edit: int
) -> DataFrame:
    """Return ``place, size, keys, needed, serial`` for the first occurrence of each distinct line.

    A line has at most ``width * size / words_per_edit`` n-grams that a similar line lacks. This also
    holds against a longer line, whose extra edits are insertions that each change one n-gram fewer.
    A line therefore shares at least ``needed`` keys with any similar line.
    """
    # At higher edit rates, too few trigrams are guaranteed to stay intact, so use bigrams.
    width = 3 if words_per_edit >= 5 else 2
    words, size = col("words"), col("size")
    sampled_lines = _explode_lines(
        texts.filter(pmod(F.hash("row_key"), _ESTIMATE_FROM) == 0)
    )
    sample = materialize(sampled_lines.select(_hash_words().alias("words")))
    ngrams = _ngram_keys(words, width, _build_log_frequency_estimator(sample, words))
    ngram_log_frequency = _build_log_frequency_estimator(sample, ngrams)

    def to_sort_key(ngram: Column) -> Column:
        # Spark sorts an array much faster if it knows that no element is null.
        return coalesce(
            ngram + ngram_log_frequency(ngram) * (_RUN_WEIGHT << _HASH_BITS), lit(0)
        )

    def count_extra_keys(length: Column) -> Column:
        return _SPARE_KEYS + floor(length / _WORDS_PER_SPARE_KEY).cast("int")

    max_changed = floor(width * size / words_per_edit).cast("int")
    # The shortest similar line has fewer extra keys to share.
    max_unshared = (
        max_changed
        + count_extra_keys(size)
        - count_extra_keys(size - floor(size / words_per_edit))
    )
    sorted_keys = sort_array(transform(ngrams, to_sort_key))
    keys = array_distinct(
        F.slice(sorted_keys, 1, max_changed + 1 + count_extra_keys(size))
    )
    keys = when(size >= least_words - least_words // words_per_edit, keys).alias("keys")
    distinct_lines = (
        _explode_lines(texts)
        .groupBy(xxhash64("text"), "text")
        .agg(F.min("place").alias("place"))
    )
    lines = distinct_lines.withColumn("words", _hash_words()).withColumn(
        "size", array_size(words)
    )
    keyed = lines.select(
        "place", "size", keys, monotonically_increasing_id().alias("serial")
    )
    return keyed.withColumn(
        "needed", greatest(array_size("keys") - max_unshared, lit(1))
    )


@materialized
def _filter_shared_entries(entries: DataFrame) -> DataFrame:
    """Keep ``key, serial`` rows whose key occurs in multiple lines, adding the count as ``holders``.

    Most shared keys occur in exactly two lines, which the aggregation recovers directly. Only rows
    for the remaining keys are shuffled again.
    """
    min_max_serials = array(F.min("serial"), F.max("serial")).alias("serial")
    key_counts = entries.groupBy("key").agg(
        min_max_serials, F.count("*").alias("holders")
    )
    shared_keys = materialize(key_counts.filter(col("holders") > 1))
    pair_entries = shared_keys.filter(col("holders") == 2).withColumn(
        "serial", explode("serial")
    )
    frequent_keys = shared_keys.filter(col("holders") > 2).drop("serial")
    frequent_entries = join_lookup(
        prefilter_by_keys(entries, col("key"), frequent_keys.select("key")),
        frequent_keys,
        "key",
    )
    return pair_entries.unionByName(frequent_entries)


def _collect_keys_rarest_first() -> Column:
    return sort_array(collect_list(struct("holders", "key")))["key"].alias("keys")


def _has_enough_keys() -> Column:
    return array_size("keys") >= col("needed")


@materialized
def _find_lines_with_shared_keys(
    texts: DataFrame, least_words: int, words_per_edit: int
) -> DataFrame:
    """Return ``place, size, needed, keys``, keeping only keys shared between distinct lines."""
    lines = _build_line_keys(texts, least_words, words_per_edit)
    entries = lines.select(explode("keys").alias("key"), "serial")
    num_passes = 1 if fits_broadcast(lines) else _KEY_TURNS
    pass_results = (
        _filter_shared_entries(entries.filter(col("key") % num_passes == i))
        for i in range(num_passes)
    )
    keys = (
        reduce(DataFrame.union, pass_results)
        .groupBy("serial")
        .agg(_collect_keys_rarest_first())
    )
    return (
        lines.drop("keys")
        .join(keys, "serial")
        .drop("serial")
        .filter(_has_enough_keys())
    )


def _build_index_entries(lines: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``key`` and line."""
    return lines.select(explode("keys").alias("key"), "line", "size")


def _build_probes(lines: DataFrame) -> DataFrame:
    """Return one row per line and probe ``key``, with the line's unprobed keys in ``skipped``.

    Lines that share ``needed`` keys still share one if fewer than that are skipped. The most
    frequent keys are skipped because they would produce the most false candidates.
    """
    num_probes = array_size("keys") - least(col("needed") - 1, lit(_SPARE_KEYS))
    key = explode(F.slice("keys", 1, num_probes))
    skipped = F.slice("keys", num_probes + 1, _SPARE_KEYS)
    with_skipped = lines.withColumn("skipped", skipped)
    return with_skipped.select(key.alias("key"), "line", "size", "needed", "skipped")


def _get_earliest_entries(entries: DataFrame, count: int = 1) -> DataFrame:
    """Return the earliest entry in each of ``count`` hash buckets, per key and line length range."""
    buckets = entries.groupBy(
        "key", floor(4 * log2("size")), pmod(F.hash("line"), count)
    )
    earliest = buckets.agg(
        F.min("line").alias("line"), min_by("size", "line").alias("size")
    )
    return earliest.select(entries.columns)


def _join_probes_to_entries(
    requests: DataFrame, entries: DataFrame, least_words: int, words_per_edit: int
) -> DataFrame:
    """Join probes by key to ``earlier`` lines of compatible length, adding their edit ``bound``."""
    max_size = greatest("size", "other_size")
    joined = join_lookup(requests, entries.toDF("key", "earlier", "other_size"), "key")
    return joined.withColumn("bound", floor(max_size / words_per_edit)).filter(
        (max_size >= least_words)
        & (F.abs(col("size") - col("other_size")) <= col("bound"))
        & (col("earlier") < col("line"))
    )


@materialized
def _filter_candidate_pairs(meetings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``line, earlier, bound`` for pairs that share enough keys, including skipped keys."""
    pairs = meetings.groupBy("line", "earlier", "bound", "needed", "skipped").count()
    with_keys = join_lookup(
        pairs, lines.select(col("line").alias("earlier"), "keys"), "earlier"
    )
    skipped_overlap = array_size(
        F.filter("skipped", lambda key: array_contains("keys", key))
    )
    candidates = with_keys.filter(col("count") + skipped_overlap >= col("needed"))
    return candidates.select("line", "earlier", "bound").distinct()


def _explode_pair_lines(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("line", "earlier")).alias("line"))


@materialized
def _get_line_word_hashes(
    lines: DataFrame, places: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one ``line, words`` row per distinct input line, where ``words`` holds word hashes."""
    line_refs = collect_list(struct("line", "place.number")).alias("listed")
    refs_by_doc = materialize(
        places.join(lines.distinct(), "line").groupBy("place.row_key").agg(line_refs)
    )
    docs = prefilter_by_keys(texts, col("row_key"), refs_by_doc.select("row_key")).join(
        refs_by_doc, "row_key"
    )
    exploded = docs.withColumn("lines", split("text", "\n")).select(
        "lines", inline("listed")
    )
    line_texts = exploded.select(
        "line", get("lines", "number").alias("text")
    ).distinct()
    return line_texts.select("line", _hash_words().alias("words"))


@materialized
def _verified(pairs: DataFrame, wording: DataFrame) -> DataFrame:
    """Return each ``line`` that is within the edit distance threshold of at least one candidate."""
    earlier_words = wording.toDF("earlier", "original")
    with_words = join_lookup(
        join_lookup(pairs, wording, "line"), earlier_words, "earlier"
    )
    is_similar = within_edit_distance(col("words"), col("original"), col("bound"))
    return with_words.filter(is_similar).select("line").distinct()


def _get_hot_group_members(entries: DataFrame, hot_groups: DataFrame) -> DataFrame:
    """Return ``line, size, crowd`` for the lines that have a key in each hot key group."""
    return (
        join_lookup(entries, hot_groups, "key")
        .select("line", "size", "crowd")
        .distinct()
    )


@materialized
def _find_hot_key_groups(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``key, crowd`` for hot keys whose lines cost more to pair than to rekey by word.

    Keys from one passage usually share their earliest line, which serves as the group id ``crowd``.
    If that line is also in an earlier group, the groups are merged to avoid ranking lines twice.
    """
    probe_counts = materialize(
        requests.groupBy("key").count().filter(col("count") > _FEW_HOLDERS)
    )
    hot_entries = materialize(
        join_lookup(
            prefilter_by_keys(entries, col("key"), probe_counts.select("key")),
            probe_counts,
            "key",
        )
    )
    key_stats = hot_entries.groupBy("key").agg(
        F.min("line").alias("crowd"), F.sum("count").alias("meetings")
    )
    word_counts = (
        _get_hot_group_members(hot_entries, key_stats)
        .groupBy("crowd")
        .agg(F.sum("size").alias("words"))
    )
    costs = (
        key_stats.groupBy("crowd")
        .agg(F.sum("meetings").alias("meetings"))
        .join(word_counts, "crowd")
    )
    costly_groups = costs.filter(col("meetings") > _MEETINGS_PER_WORD * col("words"))
    hot_groups = materialize(
        key_stats.join(costly_groups, "crowd", "left_semi").select("key", "crowd")
    )
    earliest_groups = (
        join_lookup(hot_entries, hot_groups, "key").groupBy("line").agg(F.min("crowd"))
    )
    merged = join_lookup(hot_groups, earliest_groups.toDF("crowd", "name"), "crowd")
    return merged.select("key", col("name").alias("crowd"))


def _hash_word_occurrences(words: Column) -> Column:
    """Hash each word with its occurrence number so that repeated words get distinct hashes."""

    def hash_runs(sorted_words: Column, starts: Column) -> Column:
        ends = array_append(
            F.slice(starts, 2, array_size(starts)), array_size(sorted_words)
        )

        def hash_run(start: Column, end: Column) -> Column:
            occurrences = sequence(lit(1), end - start)
            return transform(
                occurrences, lambda n: xxhash64(get(sorted_words, start), n)
            )

        return flatten(zip_with(starts, ends, hash_run))

    def hash_sorted_words(sorted_words: Column) -> Column:
        indices = sequence(lit(0), array_size(sorted_words) - 1)
        run_starts = F.filter(
            indices,
            lambda i: ~get(sorted_words, i).eqNullSafe(get(sorted_words, i - 1)),
        )
        return let(run_starts, lambda starts: hash_runs(sorted_words, starts))

    return let(sort_array(words), hash_sorted_words)


@materialized
def _rekey_by_rarest_words(
    members: DataFrame, wording: DataFrame, words_per_edit: int
) -> DataFrame:
    """Return each member's rarest words in its group as ``keys``, and their top frequency as ``most``.

    Repeats of a word count as distinct words, and a similar line lacks at most one word per edit.
    Words from the group's first line, which contains the shared passage, rank last. They therefore
    need no counting, and a member emits only as many of them as it needs to fill its key prefix.
    """
    member_words = wording.join(members, "line", "left_semi")
    hashed = materialize(
        member_words.withColumn("words", _hash_word_occurrences(col("words")))
    )
    with_first_line = join_lookup(
        members.join(hashed, "line"), hashed.toDF("crowd", "first"), "crowd"
    )
    max_edits = floor(col("size") / words_per_edit).cast("int")
    min_overlap = least(col("size") - max_edits, lit(1 + _SPARE_KEYS))
    own_words = array_except("words", "first")
    num_missing = greatest(max_edits + min_overlap - array_size(own_words), lit(0))
    passage_words = F.slice(
        sort_array(array_intersect("words", "first")), 1, num_missing
    )
    words = with_first_line.select(
        *members.columns, explode(concat(own_words, passage_words)).alias("word")
    )
    entries = materialize(
        words.select(*members.columns, xxhash64("crowd", "word").alias("key"))
    )
    with_counts = join_lookup(
        entries, entries.groupBy("key").agg(F.count("*").alias("holders")), "key"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("line", "crowd").orderBy("holders", "key")
    )
    ranked = with_counts.withColumns({"rarity": rarity_rank, "needed": min_overlap})
    shared_entries = ranked.filter(
        (col("rarity") <= max_edits + min_overlap) & (col("holders") > 1)
    )
    lines = shared_entries.groupBy(*members.columns, "needed")
    return lines.agg(
        _collect_keys_rarest_first(), F.max("holders").alias("most")
    ).filter(_has_enough_keys())


@materialized
def _find_duplicates_in_hot_groups(
    members: DataFrame, settled: DataFrame, wording: DataFrame, rule: tuple[int, int]
) -> DataFrame:
    """Extend the matches in ``settled`` with each ``line`` similar to an earlier member of its groups.

    One match is enough to mark a line as a duplicate, so unmatched lines probe a larger subset of
    the index in each round. Only the final round uses the full index.
    """
    lines = _rekey_by_rarest_words(members, wording, words_per_edit=rule[1])
    rounds = []
    entries_per_key = _FIRST_WAVE
    max_frequency = lines.agg(F.max("most")).first()[0] or 0
    while entries_per_key * _WAVE_GROWTH < max_frequency:
        rounds.append(
            _get_earliest_entries(_build_index_entries(lines), entries_per_key)
        )
        entries_per_key *= _WAVE_GROWTH
    for entries in [*rounds, _build_index_entries(lines)]:
        probes = _build_probes(lines.join(settled, "line", "left_anti"))
        pairs = _filter_candidate_pairs(
            _join_probes_to_entries(probes, entries, *rule), lines
        )
        settled = settled.union(_verified(pairs, wording))
    return settled


@materialized
def similar_to_earlier(
    texts: DataFrame, least_words: int, words_per_edit: int
) -> DataFrame:
    """Return the ``place`` of each line in ``row_key, text`` that nearly duplicates an earlier one.

    The longer line must have at least ``least_words`` words, and one edit is allowed per
    ``words_per_edit`` of its words. Among identical lines, only the first is considered.

    Lines are first compared with only the earliest lines for each of their keys, which finds most
    near-duplicates in linear time. The rest are then checked against all earlier lines sharing a
    key, matched or not, either directly or after rekeying by word within a hot key group.
    """
    thresholds = least_words, words_per_edit
    numbered, _ = add_row_positions(
        _find_lines_with_shared_keys(texts, *thresholds), ["place"]
    )
    lines = numbered.withColumnRenamed("position", "line")
    locations = lines.select("line", "place")
    entries = _build_index_entries(lines)
    pairs = _filter_candidate_pairs(
        _join_probes_to_entries(
            _build_probes(lines), _get_earliest_entries(entries), *thresholds
        ),
        lines,
    )
    duplicates = _verified(
        pairs, _get_line_word_hashes(_explode_pair_lines(pairs), locations, texts)
    )

    probes = _build_probes(
        materialize(lines.drop("place").join(duplicates, "line", "left_anti"))
    )
    hot_groups = _find_hot_key_groups(probes, entries)
    members = materialize(_get_hot_group_members(entries, hot_groups))
    non_hot_probes = join_lookup(probes, hot_groups, "key", "left_anti")
    pairs = _filter_candidate_pairs(
        _join_probes_to_entries(non_hot_probes, entries, *thresholds), lines
    )
    word_hashes = _get_line_word_hashes(
        _explode_pair_lines(pairs).union(members.select("line")), locations, texts
    )
    duplicates = duplicates.union(_verified(pairs, word_hashes))
    if not members.isEmpty():
        duplicates = _find_duplicates_in_hot_groups(
            members, duplicates, word_hashes, thresholds
        )
    return locations.join(duplicates, "line").select("place")
