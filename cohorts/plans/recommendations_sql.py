"""The results of the chart, search and recommendation jobs in DuckDB SQL.

These statements test every term against every song and pair every user with every fellow member.
They define the results that the jobs have to reach without doing so.
"""

from cohorts.plans.evaluation_sql import BICLUSTER_CELLS, MEMBER_ARTISTS, MEMBER_USERS
from cohorts.plans.history_sql import SAVED_SONG_KEYS, VALID_EVENTS, normalize_songs_sql
from cohorts.plans.log_sql import RECENT_LISTENS, strip_whitespace_sql

RANKING_ORDER = "plays DESC, artist_name, track_name"

SONG_PLAYS = f"SELECT * FROM ({normalize_songs_sql('listens')}) WHERE artist_name <> '' AND track_name <> ''"

SONG_TOTALS = f"SELECT artist_name, track_name, song, count(*) AS plays FROM ({SONG_PLAYS}) GROUP BY ALL"

USER_SONG_TOTALS = f"SELECT userid, artist_name, track_name, song, count(*) AS plays FROM ({SONG_PLAYS}) GROUP BY ALL"

MEMBERSHIPS = """
SELECT userid, unnest(['clustering', 'biclustering']) AS model, unnest([kmeans_cluster, bicluster]) AS segment
FROM user_segments
"""

SEGMENT_SONG_TOTALS = f"""
SELECT model, segment, artist_name, track_name, song, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM ({SONG_PLAYS}) JOIN ({MEMBERSHIPS}) USING (userid)
GROUP BY ALL
"""

ACCOUNT_LISTENERS = (
    "SELECT account_id, nullif(source_userid, '') AS userid FROM accounts"
)

SONG_SEARCH = f"""
SELECT term,
       row_number() OVER (
           PARTITION BY term ORDER BY played_at DESC, artist_name NULLS LAST, track_name NULLS LAST, userid
       )::INT AS position,
       userid, played_at, artist_name, track_name
FROM (SELECT DISTINCT lower({strip_whitespace_sql("coalesce(typed_text, '')")}) AS term FROM app_requests WHERE kind = 'search')
JOIN (SELECT *, lower(artist_name) AS artist, lower(track_name) AS track FROM listens)
  ON term = '' OR contains(artist, term) OR contains(track, term)
QUALIFY position <= 300
"""

POPULAR_TRACKS = f"""
SELECT row_number() OVER (ORDER BY {RANKING_ORDER})::INT AS rank, artist_name, track_name, plays
FROM ({SONG_TOTALS})
QUALIFY rank <= 100
"""

USER_TOP_TRACKS = f"""
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY {RANKING_ORDER})::INT AS rank, artist_name, track_name, plays
FROM ({USER_SONG_TOTALS})
QUALIFY rank <= 20
"""

SAVED_ARTIST_MATCHES = f"""
WITH saved_artists AS MATERIALIZED (SELECT DISTINCT song[1] AS saved_artist FROM ({SAVED_SONG_KEYS})),
searchable AS MATERIALIZED (SELECT *, song[1] AS artist, song[2] AS track FROM ({SONG_TOTALS}))
SELECT * FROM searchable JOIN saved_artists ON contains(artist, saved_artist) OR contains(track, saved_artist)
"""

SAVED_ARTIST_TRACKS = f"""
SELECT saved_artist, row_number() OVER (PARTITION BY saved_artist ORDER BY {RANKING_ORDER})::INT AS rank,
       artist_name, track_name, plays
FROM ({SAVED_ARTIST_MATCHES})
QUALIFY rank <= 20
"""

SEGMENT_PEERS = f"""
SELECT model, member.userid,
       row_number() OVER (
           PARTITION BY model, member.userid ORDER BY peer.userid <> member.userid, peer.userid
       )::INT AS position,
       peer.userid AS peer_userid
FROM ({MEMBERSHIPS}) AS member JOIN ({MEMBERSHIPS}) AS peer USING (model, segment)
QUALIFY position <= 8
"""

PEER_TOP_TRACKS = f"""
WITH peers AS ({SEGMENT_PEERS}), newest AS ({RECENT_LISTENS}), recent AS ({normalize_songs_sql("newest")})
SELECT model, userid, row_number() OVER (PARTITION BY model, userid ORDER BY {RANKING_ORDER})::INT AS rank,
       artist_name, track_name, plays
FROM (
    SELECT model, peers.userid, artist_name, track_name, count(*) AS plays
    FROM peers JOIN recent ON recent.userid = peer_userid
    WHERE recent.position <= 400 AND artist_name <> '' AND track_name <> ''
    GROUP BY ALL
)
QUALIFY rank <= 120
"""

SEGMENT_TOP_TRACKS = f"""
SELECT model, segment, row_number() OVER (PARTITION BY model, segment ORDER BY {RANKING_ORDER})::INT AS rank,
       artist_name, track_name, plays, listeners
FROM ({SEGMENT_SONG_TOTALS})
QUALIFY rank <= 120
"""


def top_unsaved_songs_sql(
    candidates: str, per: str, order: str, last_column: str
) -> str:
    """SQL for the first 20 ``candidates`` that are neither saved nor a repeat of an earlier one."""
    return f"""
WITH candidates AS MATERIALIZED ({candidates}), excluded AS MATERIALIZED ({SAVED_SONG_KEYS})
SELECT {per}, row_number() OVER (PARTITION BY {per} ORDER BY {order})::INT AS rank,
       artist_name, track_name, {last_column}
FROM (
    SELECT * FROM candidates ANTI JOIN excluded USING (account_id, song)
    QUALIFY row_number() OVER (PARTITION BY {per}, song[1], song[2] ORDER BY {order}) = 1
)
QUALIFY rank <= 20
"""


# An account has saved at most 1,000 songs, so its last tier ends within 1,020 different ones.
HISTORY_CANDIDATES = f"""
WITH listeners AS ({ACCOUNT_LISTENERS}), favourites AS ({USER_SONG_TOTALS}),
saved AS MATERIALIZED ({SAVED_SONG_KEYS}), matches AS MATERIALIZED ({SAVED_ARTIST_MATCHES}),
popular AS MATERIALIZED (SELECT DISTINCT ON (song) * FROM ({SONG_TOTALS}) ORDER BY {RANKING_ORDER} LIMIT 1020)
SELECT account_id, 1 AS tier, 0 AS saved_at, artist_name, track_name, song, plays
FROM listeners JOIN favourites USING (userid)
UNION ALL
SELECT account_id, 2, position, matches.artist_name, matches.track_name, matches.song, plays
FROM accounts JOIN saved USING (account_id) JOIN matches ON saved_artist = saved.song[1]
UNION ALL
SELECT account_id, 3, 0, artist_name, track_name, song, plays FROM accounts, popular
"""

RECOMMEND_FROM_HISTORY = top_unsaved_songs_sql(
    HISTORY_CANDIDATES, "account_id", f"tier, saved_at, {RANKING_ORDER}", "tier"
)


def peer_recommendations_sql(model: str) -> str:
    """SQL for recommendations that start with the peers under ``model``."""
    candidates = f"""
WITH charts AS MATERIALIZED ({PEER_TOP_TRACKS}), fallback AS MATERIALIZED ({RECOMMEND_FROM_HISTORY})
SELECT account_id, tier, rank AS place, artist_name, track_name, [lower(artist_name), lower(track_name)] AS song
FROM (
    SELECT *, 0 AS tier FROM ({ACCOUNT_LISTENERS}) JOIN charts USING (userid) WHERE model = '{model}'
    UNION ALL BY NAME
    SELECT * FROM fallback
)
"""
    return top_unsaved_songs_sql(candidates, "account_id", "tier, place", "tier")


RECOMMEND_BY_CLUSTER = peer_recommendations_sql("clustering")

RECOMMEND_BY_BICLUSTER = peer_recommendations_sql("biclustering")

SEGMENT_CANDIDATES = f"""
SELECT * FROM ({ACCOUNT_LISTENERS}) JOIN ({MEMBERSHIPS}) USING (userid)
JOIN ({SEGMENT_SONG_TOTALS}) USING (model, segment)
"""

RECOMMEND_FROM_WHOLE_SEGMENT = top_unsaved_songs_sql(
    SEGMENT_CANDIDATES, "model, account_id", RANKING_ORDER, "plays"
)

RECOMMENDATION_HIT_RATE = f"""
WITH picks AS MATERIALIZED (
    SELECT 'clustering' AS model, * FROM ({RECOMMEND_BY_CLUSTER})
    UNION ALL SELECT 'biclustering', * FROM ({RECOMMEND_BY_BICLUSTER})
    UNION ALL SELECT 'history', * FROM ({RECOMMEND_FROM_HISTORY})
),
later AS (SELECT account_id, list(song) AS committed FROM ({VALID_EVENTS}) WHERE kind = 'commit' GROUP BY ALL)
SELECT model, count(DISTINCT account_id) AS n_accounts, count(*) FILTER (is_hit) AS hits,
       count(DISTINCT account_id) FILTER (is_hit) / n_accounts AS hit_rate, hits / count(*) AS precision
FROM (
    SELECT *, list_contains(committed, [lower(artist_name), lower(track_name)]) AS is_hit
    FROM picks JOIN later USING (account_id)
)
GROUP BY model
"""

ARTIST_DISCOVERY = f"""
WITH cells AS ({BICLUSTER_CELLS}),
chart AS (
    SELECT bicluster, artist_name, coalesce(sum(play_count), 0)::BIGINT AS plays
    FROM ({MEMBER_ARTISTS}) LEFT JOIN cells USING (bicluster, artist_name)
    GROUP BY ALL
)
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY plays DESC, artist_name)::INT AS rank,
       bicluster, artist_name, plays
FROM ({MEMBER_USERS}) JOIN chart USING (bicluster) ANTI JOIN cells USING (userid, artist_name)
QUALIFY rank <= 10
"""
