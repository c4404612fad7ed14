"""CTEs shared by the reference SQL statements, defined in a single ``WITH`` clause.

They implement the business rules directly at row level, without the library's optimizations.
DuckDB ignores any CTEs that a statement does not reference.
"""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a yyyyMMdd string column to a date, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001' "
        f"THEN try_strptime({column}, '%Y%m%d')::DATE END"
    )


def epoch_to_date_sql(column: str) -> str:
    """Return SQL that converts ten-digit epoch seconds to a UTC date, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{10}}') "
        f"THEN make_timestamp(TRY_CAST({column} AS BIGINT) * 1000000)::DATE END"
    )


CSV_FIELDS = """[
    nullif(trim(field, '"'), '')
    FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
]"""

COMMON_CTES = f"""
WITH RECURSIVE
good_plays AS (SELECT * FROM plays WHERE user_id <> '' AND song_id <> ''),
good_clicks AS (SELECT * FROM notification_clicks WHERE notify_id <> '' AND user_id <> ''),
announced AS (SELECT * FROM notification_artists WHERE notify_id <> '' AND artist_id <> ''),
subjects AS (SELECT DISTINCT notify_id, artist_id FROM announced),
notifications AS (SELECT DISTINCT notify_id FROM announced),
clickers AS (SELECT DISTINCT notify_id, user_id, true AS clicked FROM good_clicks),
feed_plays AS (
    SELECT f[1] AS user_id, f[2] AS play_ts, f[3] AS song_id, f[4] AS play_date
    FROM (SELECT {CSV_FIELDS} AS f FROM play_feed)
    WHERE f[1] IS NOT NULL AND f[3] IS NOT NULL
),
feed_clicks AS (
    SELECT file_name, f[1] AS notify_id, f[2] AS user_id, f[3] AS click_date
    FROM (SELECT file_name, {CSV_FIELDS} AS f FROM click_feed)
    WHERE coalesce(f[1], f[2], f[3]) IS NOT NULL
),
catalog_lines AS (
    SELECT f[1] AS song_id, f[2:] AS artist_ids
    FROM (SELECT string_split(rtrim(line, ','), ',') AS f FROM song_metadata)
    WHERE f[1] <> ''
),
latest_releases AS (
    SELECT * FROM song_releases WHERE song_id <> ''
    QUALIFY rank() OVER (PARTITION BY song_id ORDER BY announced_at DESC NULLS LAST) = 1
),
credits AS (SELECT song_id, unnest(artist_ids) AS artist_id FROM catalog_lines),
listen_rows AS (SELECT * FROM good_plays JOIN credits USING (song_id)),
user_listens AS (SELECT user_id, artist_id, count(*) AS listens FROM listen_rows GROUP BY ALL),
segment_listens AS (
    SELECT segment_id, artist_id, count(*) AS listens
    FROM listen_rows JOIN listener_segments USING (user_id) GROUP BY ALL
),
targets AS (
    SELECT * FROM segment_listens
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY listens DESC, artist_id) = 1
),
audience AS (
    SELECT notify_id, user_id, segment_id, artist_id
    FROM subjects JOIN targets USING (artist_id) JOIN listener_segments USING (segment_id)
),
user_rates AS (
    SELECT notify_id, count(*) AS sent_users, count(clicked) AS click_users,
           count(clicked) / count(*) AS ctr
    FROM audience LEFT JOIN clickers USING (notify_id, user_id) GROUP BY ALL
),
top_user_rates AS (SELECT * FROM user_rates ORDER BY ctr DESC, notify_id LIMIT 5),
kept_targets AS (
    SELECT * FROM targets
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY listens DESC, segment_id) = 1
),
kept_routes AS (
    SELECT DISTINCT notify_id, segment_id FROM subjects LEFT JOIN kept_targets USING (artist_id)
),
send_rows AS (
    SELECT notify_id, segment_id, user_id
    FROM kept_routes LEFT JOIN listener_segments USING (segment_id)
),
row_rates AS (
    SELECT notify_id, user_send_count, click_cnt, click_cnt / user_send_count AS ctr
    FROM (SELECT notify_id, count(*) AS user_send_count FROM send_rows GROUP BY ALL)
    LEFT JOIN (
        SELECT notify_id, count(*) AS click_cnt
        FROM good_clicks JOIN send_rows USING (notify_id, user_id)
        WHERE click_date <> '' GROUP BY ALL
    ) USING (notify_id)
),
top_row_rates AS (SELECT * FROM row_rates ORDER BY ctr DESC NULLS LAST, notify_id LIMIT 5)
"""
