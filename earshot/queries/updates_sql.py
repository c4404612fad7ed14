"""DuckDB reference SQL for the ``updates`` queries."""

from earshot.queries.common_sql import COMMON_CTES

EXTEND_ID_INDEXES = f"""{COMMON_CTES},
pairs AS (
    SELECT DISTINCT user_id, song_id, false AS is_new FROM good_plays
    UNION ALL
    SELECT DISTINCT user_id, song_id, true FROM feed_plays
),
ids AS (
    SELECT * FROM (
        SELECT 'user' AS kind, user_id AS id, is_new, count(*) AS partners FROM pairs GROUP BY ALL
        UNION ALL
        SELECT 'song', song_id, is_new, count(*) FROM pairs GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY is_new) = 1
)
SELECT kind, id,
       row_number() OVER (PARTITION BY kind ORDER BY is_new, partners DESC, id)::INT - 1
           AS id_index,
       is_new
FROM ids
"""

_MERGED_ARTIST_IDS = """coalesce(
    list_sort(list_distinct([a FOR a IN flatten(list(artist_ids)) IF a <> ''])), []
)"""

UPSERT_SONG_CATALOG = f"""{COMMON_CTES}
SELECT song_id, coalesce(revised, listed) AS artist_ids,
       CASE WHEN listed IS NULL THEN 'inserted' WHEN revised <> listed THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (SELECT song_id, {_MERGED_ARTIST_IDS} AS listed FROM catalog_lines GROUP BY song_id)
FULL JOIN (SELECT song_id, {_MERGED_ARTIST_IDS} AS revised FROM latest_releases GROUP BY song_id)
USING (song_id)
"""

REFRESH_SEGMENT_ARTISTS = f"""{COMMON_CTES},
refreshed AS (
    SELECT segment_id, artist_id, count(*) AS listens
    FROM (SELECT * FROM good_plays UNION ALL SELECT * FROM feed_plays)
    JOIN credits USING (song_id) JOIN listener_segments USING (user_id)
    GROUP BY segment_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT segment_id, t.artist_id AS old_artist_id, r.artist_id AS new_artist_id, r.listens,
       t.artist_id IS DISTINCT FROM r.artist_id AS changed
FROM refreshed r LEFT JOIN targets t USING (segment_id)
"""

MERGE_CLICK_FEED_CTR = f"""{COMMON_CTES}
SELECT notify_id, count(*) AS sent_users, count(coalesce(clicked, in_feed)) AS click_users,
       click_users - count(clicked) AS new_clickers, click_users / count(*) AS ctr
FROM audience LEFT JOIN clickers USING (notify_id, user_id)
LEFT JOIN (SELECT DISTINCT notify_id, user_id, true AS in_feed FROM feed_clicks)
USING (notify_id, user_id)
GROUP BY notify_id
"""

# Reference SQL for the weekly job's report, using listener_segments as the cluster assignments.
LISTENERS_AFTER_RELEASES = f"""{COMMON_CTES},
revised AS (SELECT *, unnest(artist_ids) AS artist_id FROM ({UPSERT_SONG_CATALOG})),
all_plays AS (SELECT *, false AS in_feed FROM good_plays UNION ALL SELECT *, true FROM feed_plays),
leaders AS (
    SELECT segment_id, artist_id
    FROM all_plays JOIN revised USING (song_id) JOIN listener_segments USING (user_id)
    GROUP BY segment_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, is_new, segment_id AS cluster_id, artist_id, coalesce(songs, []) AS song_ids
FROM (SELECT user_id, bool_and(in_feed) AS is_new FROM all_plays GROUP BY ALL)
LEFT JOIN listener_segments USING (user_id)
LEFT JOIN leaders USING (segment_id)
LEFT JOIN (
    SELECT artist_id, list(song_id ORDER BY song_id) AS songs
    FROM revised WHERE change_type = 'inserted' GROUP BY ALL
) USING (artist_id)
"""
