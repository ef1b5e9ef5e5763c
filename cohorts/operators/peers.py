"""Peer selection and top-song rankings based on each user's peers' recent plays.

``members`` has one row per ``model`` and ``userid``, with the user's ``segment``. A member's peer group
consists of the member and the other users with the smallest IDs in the segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohorts.functions.joins import semi_join, lookup_join
from cohorts.functions.ranking import collect_smallest_values
from cohorts.operators import songs
from cohorts.operators.log import get_recent_listens
from cohorts.operators.segments import SEGMENT_KEYS, TOP_TRACKS_LIMIT
from cohorts.operators.songs import SONG_NAME_COLUMNS
from cohorts.workspace import materialize

NUM_PEERS = 8
PLAYS_PER_PEER = 400

_SHARED_PEERS_SQL = f"slice(heads, 1, {NUM_PEERS - 1})"


def list_peers(members: DataFrame) -> DataFrame:
    """Return one row per member and peer, with the member at ``position`` 1."""
    peer_ids_sql = (
        f"slice(array_prepend(array_remove(heads, userid), userid), 1, {NUM_PEERS})"
    )
    return (
        lookup_join(members, _collect_first_member_ids(members), SEGMENT_KEYS)
        .selectExpr(
            "model", "userid", f"posexplode({peer_ids_sql}) AS (place, peer_userid)"
        )
        .selectExpr("model", "userid", "place + 1 AS position", "peer_userid")
    )


class PeerCharts:
    """Top-song rankings from peers' recent plays, for all members or only for ``users``.

    Members of a segment share all but one peer, so the shared peers' plays are aggregated once per
    segment. Each member's ranking merges the top shared songs with those of the one remaining peer:
    the member, or the next user by ID if the member is already a shared peer. Only the few songs that
    this peer promotes into the ranking are stored per member, so full rankings are never shuffled.
    """

    def __init__(
        self,
        members: DataFrame,
        listens: DataFrame,
        users: DataFrame | None = None,
        limit: int = TOP_TRACKS_LIMIT,
    ):
        self._limit = limit
        first_member_ids = materialize(_collect_first_member_ids(members))
        if users is not None:
            required_users = (
                users.select("userid")
                .union(first_member_ids.select(F.explode("heads")))
                .distinct()
            )
            members = members.join(required_users, "userid", "semi")

        recent_listens = get_recent_listens(
            semi_join(listens, members.select("userid").distinct()), PLAYS_PER_PEER
        )
        play_counts = materialize(songs.count_song_plays(recent_listens, ["userid"]))
        shared_songs = materialize(
            _rank_shared_peer_songs(play_counts, first_member_ids)
        )
        self._pool_tops = songs.collect_rankings(
            shared_songs.filter(F.col("rank") <= limit), SEGMENT_KEYS
        )

        remaining_peer_sql = f"if(array_contains({_SHARED_PEERS_SQL}, userid), get(heads, {NUM_PEERS - 1}), userid) AS peer"
        self._members = (
            lookup_join(members, first_member_ids, SEGMENT_KEYS)
            .selectExpr(*SEGMENT_KEYS, "userid", remaining_peer_sql)
            .join(
                _get_candidate_songs(
                    play_counts.join(members, "userid"), shared_songs, limit
                ),
                ["model", "peer"],
                "left",
            )
            .drop("peer")
        )

    def rows(self) -> DataFrame:
        """Explode the rankings into rows of ``model, userid, rank, artist_name, track_name, plays``."""
        exploded_entries = F.posexplode(F.slice("entries", 1, self._limit)).alias(
            "place", "song"
        )
        return (
            self._merge(self._members)
            .select("model", "userid", exploded_entries)
            .selectExpr("model", "userid", "place + 1 AS rank", "song.*")
            .selectExpr(
                "model", "userid", "rank", *SONG_NAME_COLUMNS, "-negated_plays AS plays"
            )
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join the rankings to ``df`` on ``userid`` as ``entries``, giving one row per match and ``model``."""
        return self._merge(lookup_join(df, self._members, ["userid"]))

    def _merge(self, members: DataFrame) -> DataFrame:
        unchanged_entries = F.filter(
            "entries", lambda _, index: ~F.array_contains("lifted_ranks", index + 1)
        )
        non_null_arrays = {
            name: F.coalesce(name, F.array())
            for name in ("entries", "lifted", "lifted_ranks")
        }
        return (
            lookup_join(members, self._pool_tops, SEGMENT_KEYS, "left")
            .withColumns(non_null_arrays)
            .withColumn(
                "entries",
                F.slice(
                    F.sort_array(F.concat(unchanged_entries, "lifted")), 1, self._limit
                ),
            )
            .drop("lifted", "lifted_ranks")
        )


def _collect_first_member_ids(members: DataFrame) -> DataFrame:
    """Collect the ``NUM_PEERS`` smallest user IDs of each segment into the ``heads`` array."""
    return collect_smallest_values(members, SEGMENT_KEYS, "userid", NUM_PEERS, "heads")


def _rank_shared_peer_songs(
    play_counts: DataFrame, first_member_ids: DataFrame
) -> DataFrame:
    """Rank the songs of each segment's shared peers. Each peer contributes at most ``PLAYS_PER_PEER`` songs."""
    shared_peers = first_member_ids.selectExpr(
        *SEGMENT_KEYS, f"explode({_SHARED_PEERS_SQL}) AS userid"
    )
    totals = (
        play_counts.join(shared_peers, "userid")
        .groupBy(*SEGMENT_KEYS, *SONG_NAME_COLUMNS)
        .agg(F.sum("plays").alias("plays"))
    )
    return totals.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*SEGMENT_KEYS).orderBy(*songs.ranking_order())
        ),
    )


def _get_candidate_songs(
    play_counts: DataFrame, shared_songs: DataFrame, limit: int
) -> DataFrame:
    """Return the songs that each ``peer`` can promote into the top ``limit``, and their shared ranks, per model."""
    cutoffs = shared_songs.filter(F.col("rank") == limit).select(
        *SEGMENT_KEYS, songs.entry().alias("last_place")
    )
    joined_counts = lookup_join(
        play_counts,
        shared_songs.withColumnRenamed("plays", "pooled"),
        [*SEGMENT_KEYS, *SONG_NAME_COLUMNS],
        "left",
    )
    return (
        lookup_join(joined_counts, cutoffs, SEGMENT_KEYS, "left")
        .withColumn("plays", F.expr("plays + coalesce(pooled, 0)"))
        .filter(F.col("last_place").isNull() | (songs.entry() < F.col("last_place")))
        .groupBy("model", F.col("userid").alias("peer"))
        .agg(
            F.collect_list(songs.entry()).alias("lifted"),
            F.collect_list("rank").alias("lifted_ranks"),
        )
    )
