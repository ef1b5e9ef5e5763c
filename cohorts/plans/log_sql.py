"""DuckDB SQL equivalents of the listening log jobs."""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


BOUNDED_LOAD = """
SELECT * FROM listens
ORDER BY userid, played_at DESC, artist_name NULLS LAST, track_name NULLS LAST,
         artist_mbid NULLS LAST, track_mbid NULLS LAST
LIMIT 1000000
"""

ARTIST_FILTERED_LISTENS = """
SELECT * FROM listens
WHERE artist_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY artist_name) >= 5
"""

FILTERED_LISTENS = f"""
SELECT * FROM ({ARTIST_FILTERED_LISTENS})
QUALIFY count(*) OVER (PARTITION BY userid) >= 20
"""

FILTER_FUNNEL = f"""
SELECT 'loaded' AS stage, count(*) AS plays, count(DISTINCT userid) AS users, count(DISTINCT artist_name) AS artists
FROM listens
UNION ALL
SELECT 'artists_filtered', count(*), count(DISTINCT userid), count(DISTINCT artist_name)
FROM ({ARTIST_FILTERED_LISTENS})
UNION ALL
SELECT 'users_filtered', count(*), count(DISTINCT userid), count(DISTINCT artist_name)
FROM ({FILTERED_LISTENS})
"""

DATASET_STATISTICS = f"""
SELECT count(*) AS total_records, count(DISTINCT userid) AS unique_users,
       count(DISTINCT artist_name) AS unique_artists, count(DISTINCT track_name) AS unique_tracks,
       min(played_at) AS first_listen, max(played_at) AS last_listen
FROM ({FILTERED_LISTENS})
"""

RECENT_LISTENS = """
SELECT userid,
       row_number() OVER (
           PARTITION BY userid ORDER BY played_at DESC, artist_name NULLS LAST, track_name NULLS LAST
       )::INT AS position,
       played_at, artist_name, track_name
FROM listens
QUALIFY position <= 500
"""
