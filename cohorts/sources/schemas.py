"""DDL schemas for the input tables."""

LINES_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "listens": (
        "userid string, played_at timestamp, artist_mbid string, artist_name string, "
        "track_mbid string, track_name string"
    ),
    "profiles": "userid string, gender string, age double, country string, registered string",
    "listen_lines": LINES_SCHEMA,
    "profile_lines": LINES_SCHEMA,
    "user_features": (
        "userid string, total_plays bigint, unique_artists bigint, unique_tracks bigint, "
        "artist_diversity double, track_diversity double, listening_span_days bigint, "
        "first_listen timestamp, last_listen timestamp, plays_per_day double, "
        "top_artist_concentration double, age double, is_male int, is_female int"
    ),
    "user_segments": "userid string, kmeans_cluster int, bicluster int",
    "artist_segments": "artist_name string, bicluster int",
    "saved_model": "feature string, scaler_mean double, scaler_scale double, centers array<double>",
    "accounts": "account_id string, source_userid string, is_custom boolean",
    "saved_songs": "account_id string, artist_name string, track_name string, committed_at timestamp",
    "history_events": (
        "event_id bigint, account_id string, kind string, artist_name string, track_name string, "
        "occurred_at timestamp"
    ),
    "history_files": "file_id bigint, body string",
    "app_requests": "request_id bigint, requested_at timestamp, kind string, typed_text string",
}
