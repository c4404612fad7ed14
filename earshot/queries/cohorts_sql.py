"""DuckDB reference SQL for the ``cohorts`` queries."""

from earshot.queries.common_sql import COMMON_CTES, parse_date_sql

SEGMENT_ARTIST_COUNTS = f"{COMMON_CTES} SELECT * FROM segment_listens"

TOP_ARTIST_PER_SEGMENT = f"{COMMON_CTES} SELECT * FROM targets"

ONE_SEGMENT_PER_ARTIST = f"""{COMMON_CTES}
SELECT artist_id, kept.segment_id, kept.listens, count(*) - 1 AS dropped_segments
FROM kept_targets kept JOIN targets USING (artist_id) GROUP BY ALL
"""

MERGE_SEGMENTS_BY_ARTIST = f"""{COMMON_CTES}
SELECT artist_id, list(segment_id ORDER BY segment_id) AS segment_ids,
       sum(users)::BIGINT AS user_count, sum(listens)::BIGINT AS listens
FROM targets
JOIN (SELECT segment_id, count(*) AS users FROM listener_segments GROUP BY ALL) USING (segment_id)
GROUP BY artist_id
"""

SEGMENT_PROFILES = f"""{COMMON_CTES},
activity AS (
    SELECT segment_id, count(DISTINCT s.user_id) AS user_count,
           count(DISTINCT p.user_id) AS active_users, count(p.user_id) AS play_count
    FROM listener_segments s LEFT JOIN good_plays p USING (user_id) GROUP BY ALL
),
taste AS (
    SELECT segment_id, t.artist_id,
           count(*) FILTER (l.artist_id = t.artist_id) / count(*) AS listen_share,
           count(DISTINCT user_id) FILTER (l.artist_id = t.artist_id) AS listeners
    FROM listen_rows l JOIN listener_segments USING (user_id) JOIN targets t USING (segment_id)
    GROUP BY ALL
)
SELECT activity.*, artist_id, listen_share, listeners / user_count AS user_share
FROM activity LEFT JOIN taste USING (segment_id)
"""

DISTINCTIVE_SEGMENT_ARTIST = f"""{COMMON_CTES},
margins AS (
    SELECT *, sum(listens) OVER () AS total,
           sum(listens) OVER (PARTITION BY segment_id) * sum(listens) OVER (PARTITION BY artist_id)
               AS product
    FROM segment_listens
)
SELECT segment_id, artist_id, listens, product / total AS expected_listens FROM margins
QUALIFY row_number() OVER (
    PARTITION BY segment_id ORDER BY listens * total - product DESC, artist_id
) = 1
"""

UNTARGETED_ARTISTS = f"""{COMMON_CTES},
shares AS (
    SELECT *, listens / sum(listens) OVER (PARTITION BY segment_id) AS share FROM segment_listens
)
SELECT artist_id, notifications, coalesce(sum(listens), 0)::BIGINT AS listens,
       first(segment_id ORDER BY share DESC, segment_id) AS fallback_segment_id
FROM (
    SELECT artist_id, count(*) AS notifications
    FROM subjects ANTI JOIN targets USING (artist_id) GROUP BY ALL
)
LEFT JOIN shares USING (artist_id) GROUP BY ALL
"""

WEEKLY_SEGMENT_ARTIST = f"""{COMMON_CTES},
weekly AS (
    SELECT segment_id, date_trunc('week', {parse_date_sql("play_date")})::DATE AS week_start,
           artist_id, count(*) AS listens
    FROM listen_rows JOIN listener_segments USING (user_id) GROUP BY ALL
),
leaders AS (
    SELECT * FROM weekly WHERE week_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, week_start ORDER BY listens DESC, artist_id
    ) = 1
)
SELECT *, lag(artist_id) OVER (PARTITION BY segment_id ORDER BY week_start) AS previous_artist_id
FROM leaders
"""

SEGMENT_RETENTION = f"""{COMMON_CTES},
weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', {parse_date_sql("play_date")})::DATE AS week_start
    FROM good_plays WHERE week_start IS NOT NULL
),
starters AS (
    SELECT user_id, segment_id, min(week_start) AS first_week,
           count(*) OVER (PARTITION BY segment_id, min(week_start)) AS group_users
    FROM weeks LEFT JOIN listener_segments USING (user_id) GROUP BY user_id, segment_id
)
SELECT segment_id, first_week, week_start, group_users, count(*) AS active_users,
       count(*) / group_users AS retention
FROM weeks JOIN starters USING (user_id) GROUP BY segment_id, first_week, week_start, group_users
"""
