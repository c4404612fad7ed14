"""DuckDB reference SQL for the ``preparation`` queries."""

from earshot.queries.common_sql import COMMON_CTES, epoch_to_date_sql, parse_date_sql

CLEAN_PLAYS = f"{COMMON_CTES} SELECT user_id, song_id FROM good_plays"

SONG_ARTIST_CREDITS = f"{COMMON_CTES} SELECT song_id, artist_id FROM credits"

VALID_CLICKS = f"""{COMMON_CTES}
SELECT notify_id, user_id FROM good_clicks SEMI JOIN announced USING (notify_id)
WHERE click_date <> ''
"""

_MALFORMED_PREDICATES = {
    ("plays", "user_id"): "false",
    ("plays", "play_ts"): "NOT regexp_full_match(v, '[0-9]{10}')",
    ("plays", "song_id"): "false",
    ("plays", "play_date"): f"{parse_date_sql('v')} IS NULL",
    ("song_metadata", "line"): "(v LIKE ',%' OR NOT regexp_matches(v, ',[^,]'))",
    ("notification_artists", "notify_id"): "false",
    ("notification_artists", "artist_id"): "false",
    ("notification_clicks", "notify_id"): "false",
    ("notification_clicks", "user_id"): "false",
    ("notification_clicks", "click_date"): f"{parse_date_sql('v')} IS NULL",
}

INPUT_QUALITY_REPORT = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count(v) AS missing_values,
           count(v) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_values,
           count(v) FILTER ({predicate}) AS malformed_values,
           count(DISTINCT v) AS distinct_values
    FROM (SELECT nullif({column}, '') AS v FROM {table})
    """ for (table, column), predicate in _MALFORMED_PREDICATES.items())

_FOREIGN_KEYS = [
    ("play_song", "good_plays", "credits", "song_id"),
    ("play_user", "good_plays", "listener_segments", "user_id"),
    ("click_notification", "good_clicks", "announced", "notify_id"),
    ("click_user", "good_clicks", "good_plays", "user_id"),
    ("notification_artist", "announced", "credits", "artist_id"),
]

UNMATCHED_KEY_REPORT = COMMON_CTES + "UNION ALL".join(f"""
    SELECT '{fk_name}' AS link, (SELECT count(*) FROM {source_table}) AS total_rows,
           count(*) AS unmatched_rows, count(DISTINCT {join_key}) AS unmatched_keys
    FROM {source_table} ANTI JOIN {referenced_table} USING ({join_key})
    """ for fk_name, source_table, referenced_table, join_key in _FOREIGN_KEYS)

LOAD_PLAYS_BY_DAY = f"""
SELECT play_day, count(*) AS row_count, count(DISTINCT nullif(user_id, '')) AS user_count,
       count(*) FILTER ({parse_date_sql("play_date")} > play_day) AS late_rows
FROM (
    SELECT *, CASE WHEN user_id <> '' AND song_id <> '' THEN {epoch_to_date_sql("play_ts")} END AS play_day
    FROM plays
)
GROUP BY play_day
"""

PLAY_COUNTS = f"""{COMMON_CTES}
SELECT user_id, song_id, count(*) AS frequency FROM good_plays GROUP BY ALL
"""

INDEX_USERS = f"""{COMMON_CTES}
SELECT *, (row_number() OVER (ORDER BY song_count DESC, user_id) - 1)::INT AS user_index
FROM (SELECT user_id, count(DISTINCT song_id) AS song_count FROM good_plays GROUP BY ALL)
"""

INDEX_SONGS = f"""{COMMON_CTES}
SELECT *, (row_number() OVER (ORDER BY user_count DESC, song_id) - 1)::INT AS song_index
FROM (SELECT song_id, count(DISTINCT user_id) AS user_count FROM good_plays GROUP BY ALL)
"""

INDEX_INTERACTIONS = f"""
SELECT user_id, song_id, frequency, user_index, song_index
FROM ({PLAY_COUNTS}) JOIN ({INDEX_USERS}) USING (user_id) JOIN ({INDEX_SONGS}) USING (song_id)
"""

LISTENING_SESSIONS = f"""{COMMON_CTES},
timed AS (
    SELECT user_id, song_id, TRY_CAST(play_ts AS BIGINT) AS second
    FROM good_plays WHERE regexp_full_match(play_ts, '[0-9]{{10}}')
),
gaps AS (SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY second) AS session
    FROM gaps
)
SELECT user_id, make_timestamp(min(second) * 1000000) AS session_start,
       make_timestamp(max(second) * 1000000) AS session_end,
       count(*) AS play_count, count(DISTINCT song_id) AS song_count
FROM numbered GROUP BY user_id, session
"""
