"""DuckDB reference SQL for the ``exports`` queries."""

from earshot.queries.common_sql import COMMON_CTES

EXPORT_USER_CLUSTER_ARTIST = f"""{COMMON_CTES}
SELECT segment_id, artist_id, user_id
FROM kept_targets JOIN listener_segments USING (segment_id) SEMI JOIN listen_rows USING (user_id)
"""

EXPORT_TOP_CTR = f"{COMMON_CTES} SELECT * FROM top_row_rates"

EXPORT_NOTIFICATION_LISTENS = f"""{COMMON_CTES}
SELECT notify_id, user_id, artist_id
FROM top_row_rates JOIN kept_routes USING (notify_id)
LEFT JOIN (SELECT * FROM listen_rows JOIN listener_segments USING (user_id)) USING (segment_id)
"""

EXPORT_NOTIFICATION_RECIPIENTS = f"""{COMMON_CTES}
SELECT notify_id, user_id, artist_id FROM top_user_rates JOIN audience USING (notify_id)
"""

RESUME_CAMPAIGN_JOB = f"""
SELECT 'UserClusterArtist' AS output_name, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, 0 AS notification_count
FROM ({EXPORT_USER_CLUSTER_ARTIST})
UNION ALL
SELECT 'CTR', count(*), 0, count(DISTINCT notify_id) FROM ({EXPORT_TOP_CTR})
UNION ALL
SELECT 'NotificationNumber', count(*), count(DISTINCT user_id), count(DISTINCT notify_id)
FROM ({EXPORT_NOTIFICATION_LISTENS})
"""

ANNOUNCE_NEW_RELEASES = f"""{COMMON_CTES}
SELECT DISTINCT song_id, user_id, artist_id
FROM (SELECT song_id, unnest(artist_ids) AS artist_id FROM latest_releases)
JOIN targets USING (artist_id) JOIN listener_segments USING (segment_id)
ANTI JOIN catalog_lines USING (song_id)
WHERE artist_id <> ''
"""
