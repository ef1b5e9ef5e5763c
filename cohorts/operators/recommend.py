"""Batch song recommendations for all accounts.

Candidates come from tiered rankings: 0 the user's peers, 1 the user's own plays, 2 songs that
mention a saved artist, 3 all songs. Each account gets the top candidates that it has not saved,
deduplicated across spelling variants.

Rankings are joined to accounts as arrays and filtered with array functions, which avoids creating a
row per account and candidate. An account with s saved songs only needs the top ``limit + s`` songs,
so rankings can safely be truncated to that length. Fallback tiers are computed only for accounts
that get too few recommendations from the primary tier.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.joins import semi_join, lookup_join
from cohorts.functions.threads import run_concurrently, once
from cohorts.operators import segments, songs
from cohorts.operators.accounts import with_user_id
from cohorts.operators.history import LIST_LIMIT
from cohorts.operators.peers import PeerCharts
from cohorts.operators.segments import SEGMENT_KEYS
from cohorts.operators.songs import SONG_KEY_COLUMN, SONG_NAME_COLUMNS
from cohorts.workspace import materialize

RECOMMENDATION_LIMIT = 20

# A tier maps accounts to their recommendations, held in the ``offers`` column.
Tier = Callable[[DataFrame], DataFrame]


class Recommender:
    """Recommends ``limit`` songs per account. ``saved_lists`` is the output of ``history.saved_lists``."""

    def __init__(
        self,
        accounts: DataFrame,
        listens: DataFrame,
        saved_lists: DataFrame,
        limit: int = RECOMMENDATION_LIMIT,
    ):
        self._spark = accounts.sparkSession
        self._accounts = with_user_id(accounts).select("account_id", "userid")
        self._listens = listens
        self._saved_lists = saved_lists
        self._limit = limit

    def from_history(self) -> DataFrame:
        """Return recommendations from tiers 1 to 3 as ``account_id, rank, artist_name, track_name, tier``."""
        return self._cascade(self._favourites, [self._saved_artists, self._popular])

    def from_peers(self, assignments: DataFrame, models: Sequence[str]) -> DataFrame:
        """Like ``from_history``, but per ``model`` and with the user's segment peers as the primary tier."""
        peer_tier = partial(
            self._peers, segments.unpivot_assignments(assignments, models)
        )
        return self._cascade(
            peer_tier, [self._favourites, self._saved_artists, self._popular], models
        )

    def from_whole_segments(self, assignments: DataFrame) -> DataFrame:
        """Recommend the top songs of the user's entire segment for each ``model``, without fallback."""
        members = segments.unpivot_assignments(assignments)
        play_counts = songs.deduplicate_spellings(
            segments.aggregate_song_plays(members, self._listens), SEGMENT_KEYS
        )
        profiles, rankings = run_concurrently(
            self._spark,
            lambda: lookup_join(self._readers(self._accounts), members, ["userid"]),
            lambda: self._charts(play_counts, SEGMENT_KEYS),
        )
        return _explode_recommendations(
            self._offer(0, self._skim(lookup_join(profiles, rankings, SEGMENT_KEYS)))
        ).drop("tier")

    def _cascade(
        self,
        primary_tier: Tier,
        fallback_tiers: Sequence[Tier],
        models: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``primary_tier`` (one list per model, if given) and fill incomplete lists from ``fallback_tiers``."""
        recommendations, _, _ = run_concurrently(
            self._spark,
            lambda: materialize(primary_tier(self._accounts)),
            lambda: self._saved,
            self._prepare_fallback,
        )
        full_list_counts = (
            recommendations.filter(F.size("offers.tier") == self._limit)
            .groupBy("account_id")
            .count()
        )
        fallback_accounts = materialize(
            self._accounts.join(
                full_list_counts.filter(F.col("count") >= len(models)),
                "account_id",
                "anti",
            )
        )
        if fallback_accounts.isEmpty():
            return _explode_recommendations(recommendations).drop("plays")

        fallbacks = union_by_name(
            run_concurrently(
                self._spark,
                *(partial(tier, fallback_accounts) for tier in fallback_tiers),
            )
        )
        if models:
            fallbacks = fallbacks.withColumn("model", F.explode(F.lit(list(models))))
        merged = self._merge(
            recommendations.join(fallback_accounts, "account_id", "semi").unionByName(
                fallbacks
            )
        )
        return _explode_recommendations(
            merged.unionByName(
                recommendations.join(fallback_accounts, "account_id", "anti")
            )
        ).drop("plays")

    def _prepare_fallback(self) -> DataFrame | None:
        """Precompute the catalog if any account lacks a ``userid``, since such accounts always need a fallback."""
        return (
            None if self._accounts.filter("userid IS NULL").isEmpty() else self._catalog
        )

    def _peers(self, members: DataFrame, accounts: DataFrame) -> DataFrame:
        rankings = PeerCharts(members, self._listens, accounts)
        return self._offer(0, rankings.attach(self._readers(accounts)))

    def _favourites(self, accounts: DataFrame) -> DataFrame:
        user_listens = semi_join(self._listens, accounts.select("userid").distinct())
        rankings = self._charts(
            songs.deduplicate_spellings(
                songs.count_song_plays(user_listens, ["userid"]), ["userid"]
            ),
            ["userid"],
        )
        return self._offer(
            1, self._skim(lookup_join(self._readers(accounts), rankings, ["userid"]))
        )

    def _saved_artists(self, accounts: DataFrame) -> DataFrame:
        saved_artists = materialize(
            _group_saves_by_artist(self._saved.join(accounts, "account_id", "semi"))
        )
        (max_saved,) = saved_artists.agg(F.max(F.size("saved"))).first()
        rankings = self._charts(
            songs.match_search_terms(self._catalog, saved_artists.select("term")),
            ["term"],
            max_saved or 0,
        )

        # Skip an account's artists after the first whose ranking alone is guaranteed to fill the list.
        ranking_lengths = rankings.select("term", F.size("entries").alias("length"))
        sufficient_source = F.when(
            F.col("length") - F.size("saved") >= self._limit, F.col("source")
        )
        required_artists = materialize(
            lookup_join(saved_artists, ranking_lengths, ["term"])
            .withColumn(
                "last_source",
                F.min(sufficient_source).over(Window.partitionBy("account_id")),
            )
            .filter("last_source IS NULL OR source <= last_source")
            .select(*saved_artists.columns)
        )
        return self._offer(
            2, self._skim(lookup_join(required_artists, rankings, ["term"]))
        )

    def _popular(self, accounts: DataFrame) -> DataFrame:
        entries = self._charts(self._catalog, []).scalar()
        return self._offer(
            3, self._skim(self._readers(accounts).withColumn("entries", entries))
        )

    @once
    def _saved(self) -> DataFrame:
        """The key of each saved song, with its lowercased artist name as a search ``term``."""
        term = F.lower("artist_name").alias("term")
        return materialize(
            self._saved_lists.select("account_id", "position", term, songs.key())
        )

    @once
    def _catalog(self) -> DataFrame:
        return materialize(
            songs.deduplicate_spellings(songs.count_song_plays(self._listens))
        )

    def _charts(
        self,
        play_counts: DataFrame,
        group_columns: Sequence[str],
        max_saved: int = LIST_LIMIT,
    ) -> DataFrame:
        """Collect each group's top songs into an array, long enough to allow excluding ``max_saved`` saved songs."""
        return materialize(
            songs.collect_rankings(
                songs.rank_top_songs(
                    play_counts, self._limit + max_saved, group_columns
                ),
                group_columns,
            )
        )

    def _readers(self, accounts: DataFrame) -> DataFrame:
        """Return account profiles with their ``saved`` song keys and a constant ``source``, for single-ranking tiers."""
        saved_keys = self._saved.groupBy("account_id").agg(
            F.collect_list(SONG_KEY_COLUMN).alias("saved")
        )
        profiles = accounts.join(saved_keys, "account_id", "left")
        return profiles.selectExpr(
            "account_id", "userid", "0 AS source", "coalesce(saved, array()) AS saved"
        )

    def _skim(self, candidates: DataFrame) -> DataFrame:
        """Truncate each ranking to ``limit`` plus the saved-song count. Spellings must already be deduplicated."""
        return candidates.withColumn(
            "entries", F.slice("entries", 1, F.size("saved") + self._limit)
        )

    def _offer(self, tier: int, candidates: DataFrame) -> DataFrame:
        """Select each row's top unsaved songs as ``offers``, structs that sort by tier, source and rank."""
        with_keys = candidates.withColumn(
            "keys", F.transform("entries", lambda song: song[SONG_KEY_COLUMN])
        )
        unsaved_songs = self._first_new("entries", excluded=F.col("saved"))
        offers = F.transform(
            unsaved_songs,
            lambda song: F.struct(
                F.lit(tier).alias("tier"), "source", song.alias("song")
            ),
        )
        return with_keys.select(
            *_get_list_key_columns(candidates), offers.alias("offers")
        )

    def _merge(self, recommendations: DataFrame) -> DataFrame:
        """Merge, deduplicate and truncate each list's ``offers``. The input has up to ``limit`` per tier or saved artist."""
        sorted_offers = F.sort_array(F.flatten(F.collect_list("offers"))).alias(
            "offers"
        )
        return (
            recommendations.groupBy(*_get_list_key_columns(recommendations))
            .agg(sorted_offers)
            .withColumn(
                "keys",
                F.transform("offers", lambda offer: offer["song"][SONG_KEY_COLUMN]),
            )
            .select(
                *_get_list_key_columns(recommendations),
                self._first_new("offers", excluded=F.array()).alias("offers"),
            )
        )

    def _first_new(self, array_column: str, excluded: Column) -> Column:
        """Return the first ``limit`` elements, deduplicated by the parallel ``keys`` array and skipping ``excluded`` keys."""
        selected_keys = F.slice(F.array_except("keys", excluded), 1, self._limit)
        return F.transform(
            selected_keys,
            lambda key: F.element_at(
                array_column, F.array_position("keys", key).cast("int")
            ),
        )


def _group_saves_by_artist(saved_songs: DataFrame) -> DataFrame:
    """Return one row per account and saved artist, limiting ``saved`` to songs that can be in the artist's ranking."""

    def build_artist_struct(term: Column) -> Column:
        source = F.element_at("positions", F.array_position("terms", term).cast("int"))
        matching_keys = F.filter("keys", lambda key: key.contains(term))
        return F.struct(
            term.alias("term"), source.alias("source"), matching_keys.alias("saved")
        )

    return (
        saved_songs.groupBy("account_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "term", SONG_KEY_COLUMN))
            ).alias("songs")
        )
        .selectExpr(
            "account_id",
            "songs.position AS positions",
            "songs.term AS terms",
            f"songs.{SONG_KEY_COLUMN} AS keys",
        )
        .select(
            "account_id",
            F.inline_outer(F.transform(F.array_distinct("terms"), build_artist_struct)),
        )
    )


def _explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode ``offers`` into one row per recommendation, with its ``rank``."""
    key_columns = _get_list_key_columns(recommendations)
    # With a non-outer explode, the optimizer adds an empty-array filter that would evaluate each array twice.
    exploded = recommendations.select(
        *key_columns, F.posexplode_outer("offers").alias("place", "offer")
    ).filter("place IS NOT NULL")
    ranked = exploded.selectExpr(
        *key_columns, "place + 1 AS rank", "offer.tier", "offer.song.*"
    )
    return ranked.selectExpr(
        *key_columns, "rank", *SONG_NAME_COLUMNS, "tier", "-negated_plays AS plays"
    )


def _get_list_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a recommendation list."""
    return [column for column in ("model", "account_id") if column in df.columns]
