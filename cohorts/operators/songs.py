"""Song play counts and rankings.

A song is a pair of trimmed, non-blank artist and track names. Rankings are case-sensitive; saved
lists and recommendations match songs case-insensitively using the lower-cased song key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.ranking import top_n_overall, top_n_per_group
from cohorts.functions.substrings import match_terms
from cohorts.functions.text import strip

SONG_NAME_COLUMNS = ("artist_name", "track_name")
SONG_KEY_COLUMN = "song_key"
HAS_NAMES = "artist_name != '' AND track_name != ''"


def trim_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from artist and track names."""
    return df.withColumns({column: strip(column) for column in SONG_NAME_COLUMNS})


def filter_valid_songs(df: DataFrame) -> DataFrame:
    """Trim artist and track names and drop rows where either is null or empty."""
    return trim_names(df).filter(HAS_NAMES)


def key() -> Column:
    """Build the case-insensitive song key. The upper-case separator cannot occur in a lower-cased name."""
    return F.concat(F.lower("track_name"), F.lit(" BY "), F.lower("artist_name")).alias(
        SONG_KEY_COLUMN
    )


def count_song_plays(listens: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count ``plays`` for each song, optionally grouped by the ``per`` columns."""
    play_counts = (
        trim_names(listens)
        .groupBy(*per, *SONG_NAME_COLUMNS)
        .agg(F.count("*").alias("plays"))
    )
    # Referencing the count prevents predicate pushdown below the aggregation, which would trim every row twice.
    return play_counts.filter(f"plays * int({HAS_NAMES}) > 0")


def ranking_order() -> list[Column | str]:
    """Return the sort order for song rankings: plays descending, then artist and track name."""
    return [F.desc("plays"), *SONG_NAME_COLUMNS]


def entry() -> Column:
    """Build a struct of a song and its negated play count that sorts in ranking order."""
    return F.struct((-F.col("plays")).alias("negated_plays"), *SONG_NAME_COLUMNS, key())


def rank_top_songs(
    play_counts: DataFrame, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` most played songs with their ``rank``, overall or within each ``per`` group."""
    ranked = (
        top_n_per_group(play_counts, per, ranking_order(), limit)
        if per
        else top_n_overall(play_counts, ranking_order(), limit)
    )
    return ranked.select(
        *per, "rank", *(column for column in play_counts.columns if column not in per)
    )


def collect_rankings(rankings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Collect each ranking into a sorted ``entries`` array, whose size is bounded by the ranking's limit."""
    return rankings.groupBy(*per).agg(
        F.sort_array(F.collect_list(entry())).alias("entries")
    )


def deduplicate_spellings(play_counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep the highest-ranked case variant of each song, without summing ``plays`` across variants."""
    top_variants = play_counts.groupBy(*per, key()).agg(
        F.min(entry().dropFields(SONG_KEY_COLUMN)).alias("best")
    )
    return top_variants.selectExpr(
        *per, "best.artist_name", "best.track_name", "-best.negated_plays AS plays"
    )


def match_search_terms(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Match each song to every lower-case ``term`` contained in its lower-cased artist or track name."""
    return match_terms(songs, [F.lower(column) for column in SONG_NAME_COLUMNS], terms)
