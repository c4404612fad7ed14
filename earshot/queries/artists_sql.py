"""DuckDB reference SQL for the ``artists`` queries."""

from earshot.queries.common_sql import COMMON_CTES

USER_TOP_ARTISTS = f"""{COMMON_CTES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY listens DESC, artist_id)::INT AS place,
       artist_id, listens, listens / sum(listens) OVER (PARTITION BY user_id) AS share
FROM user_listens QUALIFY place <= 3
"""

_FANS_CTES = f"""{COMMON_CTES},
fans AS (
    SELECT user_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS fan_count
    FROM (
        SELECT * FROM user_listens QUALIFY 10 * listens >= sum(listens) OVER (PARTITION BY user_id)
    )
),
related AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_fans,
           a.fan_count + b.fan_count - count(*) AS either_fans
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.fan_count, b.fan_count HAVING count(*) >= 2
),
most_similar AS (
    SELECT artist_id,
           row_number() OVER (
               PARTITION BY artist_id ORDER BY shared_fans / either_fans DESC, similar_artist_id
           )::INT AS place,
           similar_artist_id, shared_fans, shared_fans / either_fans AS similarity
    FROM related QUALIFY place <= 5
)
"""

SIMILAR_ARTISTS = f"{_FANS_CTES} SELECT * FROM most_similar"

SIMILAR_ARTIST_AUDIENCE = f"""{_FANS_CTES},
own AS (SELECT DISTINCT notify_id, user_id FROM subjects JOIN fans USING (artist_id)),
added AS (
    SELECT DISTINCT notify_id, user_id
    FROM subjects JOIN most_similar USING (artist_id)
    JOIN fans ON fans.artist_id = similar_artist_id ANTI JOIN own USING (notify_id, user_id)
)
SELECT notify_id,
       count(*) FILTER (is_own) AS own_users, count(clicked) FILTER (is_own) AS own_clickers,
       count(*) FILTER (NOT is_own) AS added_users,
       count(clicked) FILTER (NOT is_own) AS added_clickers
FROM notifications
LEFT JOIN (SELECT *, true AS is_own FROM own UNION ALL SELECT *, false FROM added) USING (notify_id)
LEFT JOIN clickers USING (notify_id, user_id)
GROUP BY ALL
"""

ARTIST_COMMUNITIES = f"""{_FANS_CTES},
reached (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM fans
    UNION
    SELECT reached.artist_id, similar_artist_id
    FROM reached JOIN related ON related.artist_id = other_id AND 20 * shared_fans >= either_fans
)
SELECT artist_id, min(other_id) AS community_id, count(*) AS community_size
FROM reached GROUP BY ALL
"""
