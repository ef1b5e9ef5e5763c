"""DuckDB reference queries for the account jobs."""

from cohorts.plans.features_sql import BEHAVIOR_GROUPS
from cohorts.plans.history_sql import SAVED_SONG_LISTS
from cohorts.plans.log_sql import RECENT_LISTENS, strip_whitespace_sql

USER_DIRECTORY = """
SELECT row_number() OVER (ORDER BY userid)::INT AS position, userid, source
FROM (
    SELECT userid, 'user_segments' AS source FROM user_segments
    UNION
    SELECT userid, 'listens' FROM listens WHERE NOT EXISTS (SELECT * FROM user_segments)
)
QUALIFY position <= 1500
"""

VALIDATE_USER_LOOKUPS = f"""
SELECT request_id, userid,
       coalesce(nullif(userid, '') IN (SELECT userid FROM user_segments), false) AS is_valid,
       coalesce(nullif(userid, '') IN (SELECT userid FROM listens), false) AS has_listens
FROM (SELECT DISTINCT request_id, {strip_whitespace_sql("typed_text")} AS userid FROM app_requests WHERE kind = 'lookup')
"""

USER_CARDS = f"""
SELECT userid, kmeans_cluster, bicluster, coalesce(behavior_group, 'N/A') AS behavior_group,
       same_cluster, same_bicluster
FROM user_segments
LEFT JOIN ({BEHAVIOR_GROUPS}) USING (userid)
JOIN (SELECT kmeans_cluster, min(userid, 20) AS same_cluster FROM user_segments GROUP BY ALL) USING (kmeans_cluster)
JOIN (SELECT bicluster, min(userid, 20) AS same_bicluster FROM user_segments GROUP BY ALL) USING (bicluster)
"""

REPRESENTATIVE_ACCOUNTS = f"""
SELECT 'group::' || replace(lower(behavior_group), ' ', '_') || '::' || slot AS account_id,
       behavior_group || ' #' || slot || ' (' || userid || ')' AS label,
       userid AS source_userid, behavior_group, false AS is_custom
FROM (
    SELECT *, row_number() OVER (PARTITION BY behavior_group ORDER BY userid) - 1 AS place,
           count(*) OVER (PARTITION BY behavior_group) AS members
    FROM ({BEHAVIOR_GROUPS})
) JOIN range(1, 6) AS slots (slot) ON place = (slot - 1) % members
UNION ALL
SELECT 'custom::me', 'My Custom Account', '', 'Custom', true
"""

CUSTOM_ACCOUNT_IDS = rf"""
SELECT request_id, 'custom::' || slug AS account_id, 'Custom Account (' || slug || ')' AS label,
       count(*) OVER (PARTITION BY slug) AS logins
FROM (
    SELECT DISTINCT request_id, coalesce(nullif({strip_whitespace_sql("typed_text")}, ''), 'me') AS name,
           coalesce(nullif(trim(lower(regexp_replace(name, '[^\pL\pN]+', '_', 'g')), '_'), ''), 'group') AS slug
    FROM app_requests
    WHERE kind = 'login'
)
"""

ACCOUNT_OVERVIEW = f"""
SELECT account_id, source_userid, if(is_custom, 'Custom', coalesce(behavior_group, 'N/A')) AS behavior_group,
       coalesce(saved, 0)::INT AS saved_count
FROM accounts
LEFT JOIN ({BEHAVIOR_GROUPS}) ON userid = nullif(source_userid, '')
LEFT JOIN (SELECT account_id, count(*) AS saved FROM ({SAVED_SONG_LISTS}) GROUP BY ALL) USING (account_id)
"""

ACCOUNT_LISTENING_HISTORY = f"""
SELECT account_id, userid, coalesce(behavior_group, 'N/A') AS behavior_group,
       position, played_at, artist_name, track_name
FROM accounts
JOIN ({RECENT_LISTENS}) ON userid = nullif(source_userid, '')
LEFT JOIN ({BEHAVIOR_GROUPS}) USING (userid)
"""
