"""Input schemas. Raw log fields are read as strings so that ingestion never alters IDs or dates."""

PLAYS = "user_id string, play_ts string, song_id string, play_date string"
SONG_METADATA = "line string"
NOTIFICATION_ARTISTS = "notify_id string, artist_id string"
NOTIFICATION_CLICKS = "notify_id string, user_id string, click_date string"

LISTENER_SEGMENTS = "user_id string, segment_id bigint"
SONG_RELEASES = "song_id string, artist_ids array<string>, announced_at timestamp"
FEED_LINES = "file_name string, line string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
