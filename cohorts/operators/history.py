"""Per-account saved song lists, and the commit and clear events that update them.

A saved list is deduplicated case-insensitively, has the newest song at ``position`` 1 and is truncated
to ``LIST_LIMIT`` songs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import rank_within_group, top_n_per_group
from cohorts.operators import songs
from cohorts.operators.eviction import get_retained_saves
from cohorts.operators.songs import SONG_NAME_COLUMNS
from cohorts.workspace import materialize

LIST_LIMIT = 1000
LIST_COLUMNS = ("account_id", "position", *SONG_NAME_COLUMNS, "committed_at")

# A save is one attempt to add a song to a list. Saves are ordered by ``moment``, then ``turn``, and
# the songs in the initial list sort before all events.
_SAVE = ("moment", "turn", *SONG_NAME_COLUMNS, "committed_micros")
_BEFORE_ANY_EVENT = -(2**63) + 1


def saved_lists(saved_songs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Build cleaned lists from raw saved songs, keeping the earliest row for each account and song."""
    valid_songs = songs.filter_valid_songs(saved_songs.filter("account_id != ''"))
    earliest = F.min(F.struct("committed_at", *SONG_NAME_COLUMNS)).alias("earliest")
    deduplicated = (
        valid_songs.groupBy("account_id", songs.key())
        .agg(earliest)
        .select("account_id", "earliest.*")
    )
    ranked = top_n_per_group(
        deduplicated,
        ["account_id"],
        [F.desc("committed_at"), *SONG_NAME_COLUMNS],
        limit,
        "position",
    )
    return ranked.select(*LIST_COLUMNS)


def clear(lists: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the lists of accounts that have a ``clear`` event in ``events``."""
    return lists.join(_get_latest_clears(events), "account_id", "anti")


def rejected_commits(events: DataFrame) -> DataFrame:
    """Return the distinct invalid commits with their rejection ``reason``."""
    reason = """CASE
        WHEN coalesce(account_id, '') = '' THEN 'missing_account'
        WHEN coalesce(artist_name, '') = '' THEN 'missing_artist'
        WHEN coalesce(track_name, '') = '' THEN 'missing_track'
    END AS reason"""
    with_reason = songs.trim_names(events.filter("kind = 'commit'")).selectExpr(
        "* EXCEPT (kind)", reason
    )
    return with_reason.filter("reason IS NOT NULL").distinct()


def merge_commits(
    lists: DataFrame, events: DataFrame, limit: int = LIST_LIMIT
) -> DataFrame:
    """Prepend new songs from a batch of commits, flagged ``is_new``, then truncate each list once."""
    first_saves = _deduplicate_saves(
        _lists_to_saves(lists).unionByName(_get_commits(events))
    )
    ranked = top_n_per_group(
        first_saves, ["account_id"], _newest_first_order(), limit, "position"
    )
    return _saves_to_lists(ranked, f"moment > {_BEFORE_ANY_EVENT} AS is_new")


def replay(lists: DataFrame, events: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Return the lists after applying ``events`` sequentially, ordered by timestamp and event ID.

    Only events after an account's latest clear matter. With at most ``limit`` distinct songs, nothing
    is evicted and the list consists of each song's first save. Only accounts over the limit, where a
    song can be evicted and saved again, need sequential replay.
    """
    clears = materialize(_get_latest_clears(events))
    commits = lookup_join(_get_commits(events), clears, ["account_id"], "left")
    saves = materialize(
        commits.filter("cleared IS NULL OR struct(moment, turn) > cleared")
        .drop("cleared")
        .unionByName(_lists_to_saves(lists.join(clears, "account_id", "anti")))
    )
    first_saves = materialize(_deduplicate_saves(saves))
    over_limit_accounts = materialize(
        first_saves.groupBy("account_id")
        .count()
        .filter(F.col("count") > limit)
        .drop("count")
    )
    retained_saves = lookup_join(
        first_saves, over_limit_accounts, ["account_id"], "anti"
    ).unionByName(
        get_retained_saves(
            lookup_join(saves, over_limit_accounts, ["account_id"], "semi"), limit
        )
    )
    return _saves_to_lists(
        rank_within_group(
            retained_saves, ["account_id"], _newest_first_order(), limit, "position"
        )
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each account's ``last_event`` as a struct that sorts in event order."""
    return events.groupBy("account_id").agg(F.max(_event_order()).alias("last_event"))


def find_accounts_with_late_events(
    events: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the accounts with an event at or before their ``last_event`` in ``watermarks``."""
    earliest = events.groupBy("account_id").agg(F.min(_event_order()).alias("earliest"))
    return (
        earliest.join(watermarks, "account_id")
        .filter("earliest <= last_event")
        .select("account_id")
    )


def apply_events(
    lists: DataFrame,
    events: DataFrame,
    late_accounts: DataFrame,
    initial_lists: DataFrame,
    journal: DataFrame,
) -> DataFrame:
    """Apply new ``events`` to ``lists``, rebuilding the lists of accounts with out-of-order events.

    Only ``late_accounts`` are rebuilt, by replaying the ``journal``, which includes the new events, on
    top of ``initial_lists``. If there are no late accounts, neither table is read.
    """
    late_accounts = materialize(late_accounts)
    if late_accounts.isEmpty():
        return replay(lists, events)

    def replace_late_accounts(current: DataFrame, replacement: DataFrame) -> DataFrame:
        in_order = lookup_join(current, late_accounts, ["account_id"], "anti")
        return in_order.unionByName(
            lookup_join(
                replacement.select(*current.columns),
                late_accounts,
                ["account_id"],
                "semi",
            )
        )

    return replay(
        replace_late_accounts(lists, initial_lists),
        materialize(replace_late_accounts(events, journal)),
    )


def redact_cleared_names(journal: DataFrame) -> DataFrame:
    """Redact song names in commits superseded by a later clear. Replay results are unaffected."""
    with_last_clear = lookup_join(
        journal,
        get_latest_events(journal.filter("kind = 'clear'")),
        ["account_id"],
        "left",
    )
    is_cleared = _event_order() < F.col("last_event")
    return redact_names(with_last_clear, is_cleared).select(*journal.columns)


def redact_names(events: DataFrame, condition: Column) -> DataFrame:
    """Null out song names where ``condition`` holds. These events save nothing but still count as seen."""
    return events.withColumns(
        {
            name: F.when(condition, None).otherwise(F.col(name))
            for name in SONG_NAME_COLUMNS
        }
    )


def _event_order() -> Column:
    return F.struct("occurred_at", "event_id")


def _select_events_by_kind(events: DataFrame, kind: str) -> DataFrame:
    filtered = events.filter(f"kind = '{kind}' AND account_id != ''")
    return filtered.selectExpr(
        "account_id",
        "unix_micros(occurred_at) AS moment",
        "event_id AS turn",
        *SONG_NAME_COLUMNS,
    )


def _get_commits(events: DataFrame) -> DataFrame:
    return songs.filter_valid_songs(_select_events_by_kind(events, "commit")).select(
        "*", F.col("moment").alias("committed_micros")
    )


def _get_latest_clears(events: DataFrame) -> DataFrame:
    return (
        _select_events_by_kind(events, "clear")
        .groupBy("account_id")
        .agg(F.expr("max(struct(moment, turn)) AS cleared"))
    )


def _lists_to_saves(lists: DataFrame) -> DataFrame:
    return lists.selectExpr(
        "account_id",
        f"{_BEFORE_ANY_EVENT} AS moment",
        "-bigint(position) AS turn",
        *SONG_NAME_COLUMNS,
        "unix_micros(committed_at) AS committed_micros",
    )


def _deduplicate_saves(saves: DataFrame) -> DataFrame:
    first_saves = saves.groupBy("account_id", songs.key()).agg(
        F.min(F.struct(*_SAVE)).alias("first")
    )
    return first_saves.select("account_id", "first.*")


def _saves_to_lists(ranked: DataFrame, *extra_exprs: str) -> DataFrame:
    return ranked.selectExpr(
        *LIST_COLUMNS[:-1],
        "timestamp_micros(committed_micros) AS committed_at",
        *extra_exprs,
    )


def _newest_first_order() -> list[Column]:
    return [F.desc("moment"), F.desc("turn")]
