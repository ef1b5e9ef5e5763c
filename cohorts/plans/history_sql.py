"""DuckDB SQL equivalents of the history jobs."""

from cohorts.plans.ingest_sql import parse_utc_sql
from cohorts.plans.log_sql import strip_whitespace_sql


def normalize_songs_sql(table: str) -> str:
    """Return SQL that trims artist and track names in ``table`` and adds a case-insensitive ``song`` key."""
    return f"""
SELECT *, [lower(artist_name), lower(track_name)] AS song
FROM (SELECT * REPLACE ({strip_whitespace_sql("artist_name")} AS artist_name, {strip_whitespace_sql("track_name")} AS track_name) FROM {table})
"""


SAVED_SONG_LISTS = f"""
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY committed_at DESC, artist_name, track_name)::INT AS position,
       artist_name, track_name, committed_at
FROM (
    SELECT * FROM ({normalize_songs_sql("saved_songs")})
    WHERE account_id <> '' AND artist_name <> '' AND track_name <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, song ORDER BY committed_at, artist_name, track_name) = 1
)
QUALIFY position <= 1000
"""

SAVED_SONG_KEYS = f"SELECT *, [lower(artist_name), lower(track_name)] AS song FROM ({SAVED_SONG_LISTS})"

VALID_EVENTS = f"""
SELECT DISTINCT * FROM ({normalize_songs_sql("history_events")})
WHERE account_id <> '' AND (kind = 'clear' OR kind = 'commit' AND artist_name <> '' AND track_name <> '')
"""

HISTORY_CLEAR = f"""
SELECT * FROM ({SAVED_SONG_LISTS}) ANTI JOIN (SELECT * FROM history_events WHERE kind = 'clear') USING (account_id)
"""

HISTORY_COMMIT_MERGE = f"""
WITH saved AS ({SAVED_SONG_KEYS}),
added AS (
    SELECT *, occurred_at AS committed_at FROM ({VALID_EVENTS}) ANTI JOIN saved USING (account_id, song)
    WHERE kind = 'commit'
    QUALIFY row_number() OVER (PARTITION BY account_id, song ORDER BY occurred_at, event_id) = 1
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY was_at, occurred_at DESC, event_id DESC)::INT AS position,
       artist_name, track_name, committed_at, was_at = 0 AS is_new
FROM (SELECT *, 0 AS was_at FROM added UNION ALL BY NAME SELECT * RENAME (position AS was_at) FROM saved)
QUALIFY position <= 1000
"""

HISTORY_REPLAY = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT account_id, kind, struct_pack(song, artist_name, track_name, committed_at := occurred_at) AS entry,
           row_number() OVER (PARTITION BY account_id ORDER BY occurred_at, event_id) AS step
    FROM ({VALID_EVENTS})
),
starts AS (
    SELECT account_id, list(struct_pack(song, artist_name, track_name, committed_at) ORDER BY position) AS entries
    FROM ({SAVED_SONG_KEYS})
    GROUP BY account_id
),
states AS (
    SELECT account_id, 0::BIGINT AS done, coalesce(steps, 0) AS steps, coalesce(entries, []) AS entries
    FROM starts FULL JOIN (SELECT account_id, count(*) AS steps FROM events GROUP BY ALL) USING (account_id)
    UNION ALL
    SELECT states.account_id, step, steps,
           CASE WHEN kind = 'clear' THEN []
                WHEN list_contains([listed.song FOR listed IN entries], entry.song) THEN entries
                ELSE list_prepend(entry, entries)[:1000] END
    FROM states JOIN events ON events.account_id = states.account_id AND step = done + 1
)
SELECT account_id, position, entry.artist_name, entry.track_name, entry.committed_at
FROM (
    SELECT account_id, generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS entry
    FROM states WHERE done = steps
)
"""

REJECTED_COMMITS = f"""
SELECT DISTINCT event_id, account_id, artist_name, track_name, occurred_at,
       CASE WHEN coalesce(account_id, '') = '' THEN 'missing_account'
            WHEN coalesce(artist_name, '') = '' THEN 'missing_artist'
            ELSE 'missing_track' END AS reason
FROM ({normalize_songs_sql("history_events")}) ANTI JOIN ({VALID_EVENTS}) USING (event_id)
WHERE kind = 'commit'
"""

HISTORY_IMPORT = f"""
WITH documents AS MATERIALIZED (
    SELECT file_id, if(json_valid(body), body, 'null')::JSON AS document FROM history_files
),
lists AS (
    SELECT file_id, account.key AS account_id, json_extract(account.value, '$[*]') AS entries
    FROM documents, json_each(document) AS account
    WHERE json_type(document) = 'OBJECT' AND account.type = 'ARRAY'
)
SELECT file_id, account_id, position, entry ->> 'artist_name' AS artist_name, entry ->> 'track_name' AS track_name,
       {parse_utc_sql("((entry ->> 'committed_at') || 'Z')")} AS committed_at
FROM (SELECT *, generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS entry FROM lists)
WHERE json_type(entry) = 'OBJECT'
"""
