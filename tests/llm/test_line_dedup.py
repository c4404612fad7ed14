"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    factorial,
    lit,
    sequence,
    transform,
)

from earshot.llm import queries, similar_lines
from earshot.llm.line_dedup import dedup_lines, within_one_edit
from earshot.llm.similar_lines import (
    _build_log_frequency_estimator,
    _map_adjacent_pairs,
    within_edit_distance,
)
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    reference_words,
)
from tests.support import assert_rows, sample_folder


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def dedup_by_brute_force(
    rows: list[tuple], min_words: int, words_per_edit: int = 5
) -> list[tuple]:
    def is_duplicate(words: list, other: list) -> bool:
        min_len, max_len = sorted([len(words), len(other)])
        max_edits = max(1, max_len // words_per_edit) if max_len >= min_words else 0
        is_candidate = (
            max_len - min_len <= max_edits and len({*words} ^ {*other}) <= 2 * max_edits
        )
        return (
            words == other or is_candidate and edit_distance(words, other) <= max_edits
        )

    seen_lines, results = [], []
    for doc_id, text in sorted(rows):
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            words = reference_words(line)
            if words and any(is_duplicate(words, other) for other in seen_lines):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            if words:
                seen_lines.append(words)
        results.append((doc_id, "\n".join(kept_lines), removed_lines))
    return results


@pytest.mark.parametrize("min_words", [1, 5])
def test_small_vocabulary_dedup_matches_brute_force(spark, no_broadcasts, min_words):
    rng = random.Random(min_words)
    lines = [" ".join(rng.choices("abc", k=rng.randrange(11))) for _ in range(900)]
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    result = dedup_lines(documents(spark, rows), min_words)
    expected = dedup_by_brute_force(rows, min_words)
    assert_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_default_threshold_allows_one_edit_per_five_words(spark):
    rows, expected = [], []
    for size in (9, 10, 14, 15, 66, 400):
        for edits in (size // 5, size // 5 + 1):
            words = [f"w{len(rows)}-{pos}" for pos in range(size)]
            edited = [
                "x" if pos in range(1, 5 * edits, 5) else w
                for pos, w in enumerate(words)
            ]
            edited[-1] = "x" if edited.count("x") < edits else edited[-1]
            expected.append((len(rows), [1] if edits == size // 5 else []))
            rows.append((len(rows), f"{' '.join(words)}\n{' '.join(edited)}"))
    assert_rows(
        dedup_lines(documents(spark, rows)).select("doc_id", "removed_lines"), expected
    )


@pytest.mark.parametrize("per_edit", [2, 5])
def test_dedup_of_chained_edits_matches_brute_force(spark, per_edit):
    rng = random.Random(per_edit)
    vocabulary = [f"w{n}" for n in range(60)]
    lines = [
        rng.choices(vocabulary[: rng.choice([2, 60])], k=size) for size in range(4, 50)
    ]
    for _ in range(400):
        words = list(rng.choice(lines))
        for _ in range(len(words) // per_edit + rng.randrange(3)):
            pos, (deletions, insertions) = rng.randrange(len(words) + 1), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[pos : pos + deletions] = rng.choices(vocabulary, k=insertions)
        lines.append(words)
    rows = [(n, "\n".join(map(" ".join, lines[n::150]))) for n in range(150)]
    result = dedup_lines(documents(spark, rows), words_per_edit=per_edit)
    expected = dedup_by_brute_force(rows, 5, per_edit)
    assert_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_removes_duplicate_lines_from_sample(spark):
    folder = sample_folder("sf0.001")
    expected = dedup_by_brute_force(read_rows(folder, "documents", "doc_id", "text"), 5)
    assert any(removed_lines for *_, removed_lines in expected)
    assert_rows(queries.line_dedup(spark, folder), expected)


def test_keeps_first_line_of_large_near_duplicate_cluster(spark, no_broadcasts):
    rows = [
        (n, f"posted by user{n} in the general forum\n{generate_text(n, 6)}")
        for n in range(20_000)
    ]
    min_doc_ids = (
        dedup_lines(documents(spark, rows))
        .groupBy("removed_lines")
        .agg({"doc_id": "min"})
    )
    assert_rows(min_doc_ids, [([], 0), ([0], 1)])


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    result = dedup_lines(docs)

    assert result.columns == [*docs.columns, "removed_lines"]
    duplicates = {(5, generate_text(2, 40)), (None, generate_text(2, 40)), rows[-1][:2]}
    expected = [
        (i, "", [0]) if (i, text) in duplicates else (i, text, [])
        for i, text, _ in rows
    ]
    assert_rows(
        result.where("row = 'extra'").select("doc_id", "text", "removed_lines"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_within_one_edit_matches_reference(spark):
    rng = random.Random(0)
    pairs = [
        [rng.choices("ab", k=rng.randrange(5)) for _ in range(2)] for _ in range(500)
    ]
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    result = df.withColumn("near", within_one_edit(df.one, df.other))
    assert_rows(result, [(*pair, edit_distance(*pair) <= 1) for pair in pairs])


def test_within_edit_distance_matches_reference_for_any_bound(spark):
    rng = random.Random(1)
    pairs = [
        [rng.choices("abcd", k=rng.randrange(14)) for _ in range(2)] for _ in range(900)
    ]
    rows = [(*pair, max(0, edit_distance(*pair) - rng.randrange(2))) for pair in pairs]
    df = spark.createDataFrame(
        rows, "one array<string>, other array<string>, bound int"
    )
    result = df.withColumn("near", within_edit_distance(df.one, df.other, df.bound))
    assert_rows(result, [(*row, edit_distance(*row[:2]) <= row[2]) for row in rows])


def test_map_adjacent_pairs_evaluates_input_once(spark, plans_of):
    values = transform(sequence("id", lit(3)), lambda n: factorial(n))
    paired = spark.range(1, 2).select(
        _map_adjacent_pairs(values, lambda a, b: a + b).alias("sums")
    )
    assert_rows(paired.select(array_compact("sums"), array_size("sums")), [([3, 8], 4)])
    assert plans_of(lambda: paired).count("factorial(") == 1


def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample, no_broadcasts, plans_of
):
    plans = plans_of(lambda: queries.line_dedup(spark, sample))
    for forbidden in (
        "Python",
        "Arrow",
        "Pandas",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plans


def test_word_frequency_table_does_not_bloat_plans(spark, plans_of):
    sample = spark.range(16).selectExpr(
        "array(bigint(-7), 100 + id % 4, 200 + id) AS words"
    )
    estimate_log_frequency = _build_log_frequency_estimator(sample, col("words"))
    log_frequencies = sample.select(
        transform("words", estimate_log_frequency).alias("levels")
    )
    assert_rows(log_frequencies.distinct(), [([4, 2, 0],)])
    assert len(plans_of(lambda: log_frequencies)) < 5000


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each edit-distance verification step."""
    counts = []

    def verify_spy(pairs, *args, verify=similar_lines._verified):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(similar_lines, "_verified", verify_spy)
    return counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, no_broadcasts, compared_pairs
):
    # Synthetic 50-word lines with 14 unique words. Every tenth line copies four from the previous line.
    def make_line(doc_id: int) -> str:
        suffix = [
            f"own{doc_id - (doc_id % 10 == 9 and pos < 4)}-{pos}" for pos in range(14)
        ]
        return " ".join([*(f"quoted{pos}" for pos in range(36)), *suffix])

    result = dedup_lines(documents(spark, [(n, make_line(n)) for n in range(400)]))
    expected = [(n, [0] if n % 10 == 9 else []) for n in range(400)]
    assert_rows(result.select("doc_id", "removed_lines"), expected)
    assert sum(compared_pairs) < 5 * 400


def test_large_cluster_near_edit_threshold_matches_brute_force(spark, compared_pairs):
    # Synthetic copies of one line with repeated words, each with an edit count near the threshold.
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(25)]
    original, rows = rng.choices(vocabulary, k=20), []
    for doc_id in range(300):
        words = list(original)
        for _ in range(rng.randrange(3, 9)):
            pos, (deletions, insertions) = rng.randrange(7), rng.choice(
                [(0, 1), (1, 0), (1, 1), (1, 1)]
            )
            words[pos : pos + deletions] = rng.choices(vocabulary, k=insertions)
        rows.append((doc_id, " ".join(words)))
    result = dedup_lines(documents(spark, rows))
    assert_rows(
        result.select("doc_id", "text", "removed_lines"), dedup_by_brute_force(rows, 5)
    )
    assert len(compared_pairs) > 2


def test_rekeying_does_not_explode_shared_passage_per_line(spark, monkeypatch):
    # Synthetic 50-word lines: a shared 36-word passage followed by 14 unique words.
    words_expr = "concat(sequence(-36L, -1L), sequence(14 * id, 14 * id + 13)) words"
    line_words = spark.range(200).selectExpr("id line", words_expr)
    members = line_words.selectExpr("line", "50 size", "0L crowd")
    row_counts = []

    def materialize_spy(df, materialize=similar_lines.materialize):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(similar_lines, "materialize", materialize_spy)
    assert similar_lines._rekey_by_rarest_words(members, line_words, 5).isEmpty()
    assert max(row_counts) <= 200 * 14


def test_hot_keys_with_different_first_lines_form_one_group(spark):
    # Synthetic lines that share the same five keys, except the first few, which have only a subset.
    line_keys = spark.range(600).selectExpr(
        "explode(sequence(0L, least(id, 4))) key", "id line"
    )
    entries = line_keys.withColumn("size", lit(10))
    assert_rows(
        similar_lines._find_hot_key_groups(entries, entries),
        [(key, 0) for key in range(5)],
    )
