"""Test that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from earshot.queries import estimates
from earshot.queries.common_sql import COMMON_CTES
from tests.made_up import make_edge_case_tables
from tests.support import assert_rows, fetch_sql_rows, write_tables


def assert_reach(result_df, folder: str, sql: str) -> None:
    """Assert that keys and counts are exact, and reach is usually within 5% and always within 25%."""
    exact = {
        (key, count): reach
        for key, count, reach in fetch_sql_rows(folder, COMMON_CTES + sql)
    }
    estimated = {(key, count): reach for key, count, reach in result_df.collect()}
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - expected), expected) for key, expected in exact.items()
    ]
    assert all(
        (estimated[key] == 0) == (expected == 0) for key, expected in exact.items()
    )
    assert all(error <= max(0.25 * expected, 3) for error, expected in errors)
    assert sum(
        error <= max(0.05 * expected, 2) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_artist_reach(spark, folder):
    sql = "SELECT artist_id, count(*), count(DISTINCT user_id) FROM listen_rows GROUP BY ALL"
    assert_reach(estimates.approx_artist_reach(spark, folder), folder, sql)


def test_notification_reach(spark, folder):
    sql = """
        SELECT notify_id, count(DISTINCT artist_id), count(DISTINCT user_id)
        FROM subjects LEFT JOIN user_listens USING (artist_id) GROUP BY ALL
    """
    assert_reach(estimates.approx_notification_reach(spark, folder), folder, sql)


def test_reach_uses_saved_sketches_without_play_data(spark, odd, tmp_path):
    sketch_path = str(tmp_path / "sketches")
    expected = estimates.approx_notification_reach(spark, odd, sketch_path).collect()
    notification_artists = make_edge_case_tables()["notification_artists"]
    no_plays_folder = write_tables(
        tmp_path / "tables", notification_artists=notification_artists
    )
    assert_rows(
        estimates.approx_notification_reach(spark, no_plays_folder, sketch_path),
        expected,
    )


def test_activity_quantiles(spark, folder):
    measures = {
        "plays_per_pair": "count(*) FROM good_plays GROUP BY user_id, song_id",
        "songs_per_user": "count(DISTINCT song_id) FROM good_plays GROUP BY user_id",
        "users_per_song": "count(DISTINCT user_id) FROM good_plays GROUP BY song_id",
    }
    rows = sorted(estimates.approx_activity_quantiles(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (m, p) for m in measures for p in (25, 50, 75, 90, 99)
    ]
    for measure, percentile, count, estimate in rows:
        values = sorted(
            v
            for (v,) in fetch_sql_rows(
                folder, f"{COMMON_CTES} SELECT {measures[measure]}"
            )
        )
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        target_rank = count * percentile / 100
        tolerance = 0.001 * count + 1
        assert estimate in values
        assert bisect_left(values, estimate) + 1 - tolerance <= target_rank
        assert target_rank <= bisect_right(values, estimate) + tolerance


def assert_heavy_hitters(spark, folder: str) -> None:
    sql = " UNION ALL ".join(
        f"""SELECT '{kind}', {kind}_id, count(*) FROM good_plays GROUP BY ALL
            HAVING count(*) * 500 >= (SELECT count(*) FROM good_plays)"""
        for kind in ("song", "user")
    )
    assert_rows(
        estimates.approx_heavy_hitters(spark, folder),
        fetch_sql_rows(folder, COMMON_CTES + sql),
    )


def test_heavy_hitters(spark, folder):
    assert_heavy_hitters(spark, folder)


def test_detects_heavy_hitter_at_threshold_among_unique_ids(spark, tmp_path):
    plays = [(f"u{i}", None, f"s{i}", None) for i in range(34_500)]
    plays[::500] = [("shared", None, "hit", None)] * 69
    assert_heavy_hitters(spark, write_tables(tmp_path, plays=plays))
