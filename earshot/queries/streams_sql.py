"""DuckDB reference SQL for the ``streams`` queries after all available input is processed."""

from earshot.queries.common_sql import COMMON_CTES, epoch_to_date_sql

STREAM_SEGMENT_ARTISTS = f"""{COMMON_CTES}
SELECT *, listens - lead(listens, 1, 0) OVER by_listens AS margin FROM segment_listens
WINDOW by_listens AS (PARTITION BY segment_id ORDER BY listens DESC, artist_id)
QUALIFY row_number() OVER by_listens = 1
"""

STREAM_DAILY_ARTIST_LISTENS = f"""{COMMON_CTES}
SELECT {epoch_to_date_sql("play_ts")} AS play_day, artist_id, count(*) AS listens
FROM listen_rows WHERE play_day IS NOT NULL GROUP BY ALL
"""

STREAM_NOTIFICATION_CTR = f"{COMMON_CTES} SELECT * FROM user_rates"

STREAM_RELEASE_PUSHES = f"""{COMMON_CTES}
SELECT DISTINCT song_id, user_id, artist_id
FROM (SELECT song_id, unnest(artist_ids) AS artist_id FROM song_releases)
JOIN targets USING (artist_id) JOIN listener_segments USING (segment_id)
ANTI JOIN catalog_lines USING (song_id)
WHERE song_id <> '' AND artist_id <> ''
"""
