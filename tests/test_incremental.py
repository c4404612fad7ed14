"""Test that incremental job output is unaffected by batching, replays or interruptions."""

import re
from datetime import date

import pytest

from earshot.operators.indexing import MAX_INDEX, assign_indexes
from earshot.plans.daily_plays import DailyPlaysLoader
from earshot.sources import schemas
from earshot.sources.files import usable_plays
from tests.support import assert_rows


def make_feed_df(spark, **files: list[str]):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_partitions_late_plays_by_event_date_and_quarantines_invalid_rows(
    spark, tmp_path
):
    loader = DailyPlaysLoader(spark, str(tmp_path))
    monday = [("u", "1677456000", "s", "20230227"), ("", "1677456000", "s", None)]
    tuesday = [
        ("v", "1677542399", "s", "20230228"),
        ("v", "1677542400", "s", "20230228"),
    ]
    tuesday += [("v", "NaN", "s", None), ("v", "NaN", None, None)]
    for batch_id, rows in (
        ("monday", monday),
        ("tuesday", tuesday),
        ("monday", monday),
    ):
        loader.add_once(spark.createDataFrame(rows, schemas.PLAYS), batch_id)

    assert_rows(
        loader.summary(),
        [(date(2023, 2, 27), 2, 2, 1), (date(2023, 2, 28), 1, 1, 0), (None, 3, 1, 0)],
    )
    assert_rows(
        loader.quarantine().select("reason"),
        [("missing_user_id",), ("missing_song_id",), ("bad_timestamp",)],
    )
    assert dict(loader.read().dtypes)["played_at"] == "timestamp"
    partitions = {path.name for path in tmp_path.rglob("play_day=*")}
    assert partitions == {"play_day=2023-02-27", "play_day=2023-02-28"}


def test_assign_indexes_raises_on_32_bit_overflow(spark):
    ids_df = spark.createDataFrame(
        [("a", 1), ("b", 1)], "user_id string, partners bigint"
    )
    indexed_df = assign_indexes(ids_df, "user", start=MAX_INDEX - 1)
    assert_rows(indexed_df, [("a", 1, MAX_INDEX - 1), ("b", 1, MAX_INDEX)])
    with pytest.raises(OverflowError, match="32-bit"):
        assign_indexes(ids_df, "user", start=MAX_INDEX)
