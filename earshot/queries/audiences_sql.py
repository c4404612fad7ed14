"""DuckDB reference SQL for the ``audiences`` queries."""

from earshot.queries.common_sql import COMMON_CTES

NOTIFICATION_SEGMENTS = f"{COMMON_CTES} SELECT * FROM kept_routes"

NOTIFICATION_AUDIENCE = f"{COMMON_CTES} SELECT * FROM audience"

KEPT_SEGMENT_AUDIENCE = f"{COMMON_CTES} SELECT * FROM send_rows"

AUDIENCE_FOR_ARTIST = f"""{COMMON_CTES},
chosen AS (SELECT artist_id FROM targets GROUP BY artist_id ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT user_id, artist_id, segment_id, coalesce(own.listens, 0) AS own_listens
FROM chosen JOIN targets USING (artist_id) JOIN listener_segments USING (segment_id)
LEFT JOIN user_listens own USING (user_id, artist_id)
"""

MATCHED_CLICKS = f"""{COMMON_CTES}
SELECT notify_id, user_id, click_date, segment_id, artist_id
FROM good_clicks JOIN audience USING (notify_id, user_id)
"""

PUSH_FATIGUE = f"""{COMMON_CTES},
familiar AS (
    SELECT DISTINCT notify_id, user_id, true AS heard
    FROM subjects JOIN user_listens USING (artist_id)
)
SELECT user_id, count(notify_id) AS pushes, count(notify_id) - count(heard) AS irrelevant_pushes,
       count(clicked) AS clicked_pushes
FROM listener_segments LEFT JOIN audience USING (user_id)
LEFT JOIN familiar USING (notify_id, user_id) LEFT JOIN clickers USING (notify_id, user_id)
GROUP BY ALL
"""

BEST_PUSHES_PER_LISTENER = f"""{COMMON_CTES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY own_listens DESC, notify_id)::INT AS place,
       notify_id, own_listens
FROM (
    SELECT user_id, notify_id, coalesce(sum(listens), 0)::BIGINT AS own_listens
    FROM (SELECT notify_id, user_id FROM audience) JOIN subjects USING (notify_id)
    LEFT JOIN user_listens USING (user_id, artist_id) GROUP BY ALL
)
QUALIFY place <= 3
"""
