"""DuckDB reference SQL for the ``rates`` queries."""

from earshot.queries.common_sql import COMMON_CTES, parse_date_sql

CTR_BY_CLICK_ROWS = f"{COMMON_CTES} SELECT * FROM row_rates"

CTR_BY_USERS = f"{COMMON_CTES} SELECT * FROM user_rates"

MEAN_TOP_CTR = f"""{COMMON_CTES}
SELECT coalesce(list(notify_id ORDER BY ctr DESC, notify_id), []) AS notify_ids,
       avg(ctr) AS mean_ctr
FROM top_user_rates
"""

CTR_CONFIDENCE_RANKING = f"""{COMMON_CTES},
bounds AS (
    SELECT notify_id, sent_users, click_users,
           CASE WHEN p = 0 THEN 0
                ELSE (p + z*z / (2*n) - z * sqrt(p * (1-p) / n + z*z / (4*n*n))) / (1 + z*z / n)
           END AS lower_bound
    FROM (SELECT *, ctr AS p, sent_users AS n, 1.96::DOUBLE AS z FROM user_rates)
)
SELECT *, row_number() OVER (ORDER BY lower_bound DESC, notify_id)::INT AS place FROM bounds
"""

SEGMENT_CTR = f"""{COMMON_CTES}
SELECT segment_id, artist_id, count(DISTINCT user_id) AS user_count,
       count(DISTINCT notify_id) AS notifications, count(clicked) AS clicked_pushes,
       count(clicked) / nullif(count(notify_id), 0) AS ctr
FROM listener_segments LEFT JOIN targets USING (segment_id) LEFT JOIN subjects USING (artist_id)
LEFT JOIN clickers USING (notify_id, user_id)
GROUP BY ALL
"""

ARTIST_CTR = f"""{COMMON_CTES}
SELECT artist_id, notify_id, count(DISTINCT segment_id) AS segment_count, count(*) AS sent_users,
       count(clicked) AS click_users, count(clicked) / count(*) AS ctr
FROM audience LEFT JOIN clickers USING (notify_id, user_id) GROUP BY ALL
"""

AUDIENCE_CLICK_OVERLAP = f"""{COMMON_CTES},
counts AS (
    SELECT notify_id, coalesce(sent_users, 0) AS sent_users, coalesce(listed, 0) AS clickers,
           coalesce(click_users, 0) AS reached_clickers
    FROM notifications LEFT JOIN user_rates USING (notify_id)
    LEFT JOIN (
        SELECT notify_id, count(*) AS listed
        FROM clickers JOIN listener_segments USING (user_id) GROUP BY ALL
    ) USING (notify_id)
)
SELECT *, reached_clickers / nullif(clickers, 0) AS recall,
       recall / (nullif(sent_users, 0) / (SELECT count(*) FROM listener_segments)) AS lift
FROM counts
"""

_FIRST_CLICKS_CTE = f"""
first_clicks AS (
    SELECT notify_id, user_id, min({parse_date_sql("click_date")}) AS click_day
    FROM good_clicks GROUP BY ALL HAVING click_day IS NOT NULL
)
"""

CTR_BY_DAY = f"""{COMMON_CTES}, {_FIRST_CLICKS_CTE}
SELECT notify_id, click_day, count(*) AS new_clickers,
       sum(count(*)) OVER (PARTITION BY notify_id ORDER BY click_day) / sent_users AS cumulative_ctr
FROM first_clicks JOIN audience USING (notify_id, user_id) JOIN user_rates USING (notify_id)
GROUP BY notify_id, click_day, sent_users
"""

CTR_BACKTEST = f"""{COMMON_CTES}, {_FIRST_CLICKS_CTE},
sends AS (SELECT notify_id, min(click_day) AS send_day FROM first_clicks GROUP BY ALL),
dated AS (
    SELECT segment_id, artist_id, {parse_date_sql("play_date")} AS play_day
    FROM listen_rows JOIN listener_segments USING (user_id)
),
targets_then AS (
    SELECT send_day, segment_id, artist_id
    FROM (SELECT DISTINCT send_day FROM sends) JOIN dated ON play_day < send_day
    GROUP BY send_day, segment_id, artist_id
    QUALIFY row_number() OVER (
        PARTITION BY send_day, segment_id ORDER BY count(*) DESC, artist_id
    ) = 1
)
SELECT notify_id, send_day, count(*) AS sent_users, count(clicked) AS click_users,
       count(clicked) / count(*) AS ctr
FROM sends JOIN subjects USING (notify_id) JOIN targets_then USING (send_day, artist_id)
JOIN listener_segments USING (segment_id) LEFT JOIN clickers USING (notify_id, user_id)
GROUP BY ALL
"""

FAVOURITE_ARTIST_CTR = f"""{COMMON_CTES},
favourites AS (
    SELECT * FROM user_listens
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listens DESC, artist_id) = 1
)
SELECT notify_id, count(*) AS sent_users, count(clicked) AS click_users,
       count(clicked) / count(*) AS ctr
FROM subjects JOIN favourites USING (artist_id) LEFT JOIN clickers USING (notify_id, user_id)
GROUP BY ALL
"""

CLICK_TO_PLAY_CONVERSION = f"""{COMMON_CTES}, {_FIRST_CLICKS_CTE},
converts AS (
    SELECT DISTINCT notify_id, user_id, true AS converted
    FROM first_clicks JOIN subjects USING (notify_id) JOIN listen_rows USING (user_id, artist_id)
    WHERE {parse_date_sql("play_date")} BETWEEN click_day AND click_day + 1
)
SELECT notify_id, count(*) AS clickers, count(converted) AS converted_users,
       count(converted) / count(*) AS conversion
FROM first_clicks JOIN notifications USING (notify_id)
LEFT JOIN converts USING (notify_id, user_id)
GROUP BY ALL
"""
