"""DuckDB SQL equivalents of the ingest jobs."""


def parse_utc_sql(expr: str) -> str:
    """SQL for the instant that ``text`` names in the form ``2025-01-07T10:00:00Z``, else null."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001', try_cast({expr} AS TIMESTAMPTZ), NULL)"


def split_lines_sql(table: str) -> str:
    """Return SQL that splits each non-empty line of ``table`` on tabs into ``fields``."""
    line_expr = r"regexp_replace(line, '\r$', '')"
    return f"SELECT *, string_split({line_expr}, chr(9)) AS fields FROM {table} WHERE {line_expr} <> ''"


VALIDATED_LISTEN_LINES = f"""
SELECT *, nullif(fields[1], '') AS userid, {parse_utc_sql("fields[2]")} AS played_at,
       CASE WHEN len(fields) > 6 THEN 'too_many_fields'
            WHEN userid IS NULL THEN 'missing_userid'
            WHEN played_at IS NULL THEN 'bad_timestamp' END AS reason
FROM ({split_lines_sql("listen_lines")})
"""

INGEST_LISTEN_FILES = f"""
SELECT userid, played_at, nullif(fields[3], '') AS artist_mbid, nullif(fields[4], '') AS artist_name,
       nullif(fields[5], '') AS track_mbid, nullif(fields[6], '') AS track_name
FROM ({VALIDATED_LISTEN_LINES})
WHERE reason IS NULL
"""

REJECTED_LISTEN_LINES = f"""
SELECT line_id, file_name, reason, line FROM ({VALIDATED_LISTEN_LINES}) WHERE reason IS NOT NULL
"""

APPEND_LISTEN_DELIVERY = f"""
SELECT userid, count(*) FILTER (NOT added) AS plays_before, count(*) FILTER (added) AS plays_added,
       count(*) AS plays_after, max(played_at) AS last_listen
FROM (SELECT *, false AS added FROM listens UNION ALL SELECT *, true FROM ({INGEST_LISTEN_FILES}))
GROUP BY userid
"""

VALIDATED_PROFILE_LINES = f"""
SELECT *, coalesce(list_position(header, '#id'), list_position(header, 'userid')) AS key_place,
       nullif(fields[key_place], '') AS userid,
       CASE WHEN key_place IS NULL THEN 'no_userid_column'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN userid IS NULL THEN 'missing_userid' END AS reason
FROM (
    SELECT *, first(fields) OVER file AS header, row_number() OVER file AS line_number
    FROM ({split_lines_sql("profile_lines")})
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
)
WHERE line_number > 1 OR key_place IS NULL
"""

INGEST_PROFILE_FILES = rf"""
SELECT userid,
       nullif(fields[list_position(header, 'gender')], '') AS gender,
       nullif(regexp_extract(fields[list_position(header, 'age')], '^-?\d+(\.\d+)?$'), '')::DOUBLE AS age,
       nullif(fields[list_position(header, 'country')], '') AS country,
       nullif(fields[list_position(header, 'registered')], '') AS registered
FROM ({VALIDATED_PROFILE_LINES})
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY userid)
"""

REJECTED_PROFILE_LINES = f"""
SELECT line_id, file_name, reason, line FROM ({VALIDATED_PROFILE_LINES}) WHERE reason IS NOT NULL
"""
