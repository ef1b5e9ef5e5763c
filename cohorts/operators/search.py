"""Batch processing of song search requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import rank_within_group, top_n_overall, top_n_per_group
from cohorts.functions.text import strip
from cohorts.operators.songs import SONG_NAME_COLUMNS, match_search_terms
from cohorts.workspace import materialize

RESULTS_PER_TERM = 300


def extract_search_terms(requests: DataFrame) -> DataFrame:
    """Return each distinct search ``term``, trimmed and lowercased. Null input becomes the empty string."""
    term = F.lower(strip(F.coalesce("typed_text", F.lit(""))))
    return requests.filter("kind = 'search'").select(term.alias("term")).distinct()


def find_latest_matches(
    listens: DataFrame, terms: DataFrame, limit: int = RESULTS_PER_TERM
) -> DataFrame:
    """Return the latest ``limit`` plays whose artist or track contains each term. An empty term matches all plays.

    Terms are matched against distinct (artist, track) pairs rather than individual plays. A term's latest
    plays all belong to its ``limit`` most recently played pairs, so each term joins to at most ``limit``
    squared plays, even if it is a single letter that matches most of the log.
    """
    terms = materialize(terms)
    plays = listens.select("userid", "played_at", *SONG_NAME_COLUMNS)
    pair_order = [F.desc("played_at"), *map(F.asc_nulls_last, SONG_NAME_COLUMNS)]
    play_order = [*pair_order, "userid"]
    # A struct join key is null-safe: its null fields compare equal, unlike separate key columns.
    pair_key = F.struct(*SONG_NAME_COLUMNS).alias("pair")

    last_played = plays.groupBy(*SONG_NAME_COLUMNS).agg(
        F.max("played_at").alias("played_at")
    )
    recent_pairs = top_n_per_group(
        match_search_terms(last_played, terms), ["term"], pair_order, limit
    )
    # If a term has ``limit`` pairs, plays older than the last pair's latest play cannot be in the results.
    cutoff_time = F.max(F.expr(f"if(rank = {limit}, played_at, NULL)")).over(
        Window.partitionBy("term")
    )
    candidate_pairs = materialize(
        recent_pairs.select("term", pair_key, cutoff_time.alias("oldest"))
    )

    matching_plays = lookup_join(
        plays.select("*", pair_key),
        candidate_pairs.select("pair").distinct(),
        ["pair"],
        "semi",
    )
    latest_per_pair = top_n_per_group(
        matching_plays.drop("pair"), SONG_NAME_COLUMNS, play_order, limit
    ).select(*plays.columns, pair_key)
    candidates = lookup_join(candidate_pairs, latest_per_pair, ["pair"]).filter(
        "oldest IS NULL OR played_at >= oldest"
    )
    matches = rank_within_group(candidates, ["term"], play_order, limit, "position")

    empty_term_matches = top_n_overall(plays, play_order, limit, "position").withColumn(
        "term", F.lit("")
    )
    columns = ("term", "position", *plays.columns)
    return matches.select(*columns).unionByName(
        empty_term_matches.join(terms, "term", "semi").select(*columns)
    )
