"""Jobs that maintain each account's saved songs.

Jobs that apply events maintain the ``saved_lists`` table in their store, initializing it from the input
on the first run. A journal of applied events is committed in the same transaction, so each event is applied
exactly once despite interruptions, reruns or overlapping deliveries, and late events are replayed in event-time order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.threads import run_concurrently
from cohorts.operators import history
from cohorts.options import DEFAULTS, Options
from cohorts.plans.study import SAVED_LISTS, Study
from cohorts.sources.histories import (
    bundle_documents,
    format_documents,
    parse_documents,
)
from cohorts.sources.schemas import TABLE_SCHEMAS
from cohorts.sources.store import Transaction
from cohorts.workspace import materialize

STARTING_LISTS = "starting_lists"
JOURNAL = "applied_events"


def saved_song_lists(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List each account's saved songs as the app stores them: cleaned, deduplicated and newest first."""
    return Study(spark, data_dir, options).saved_lists


def history_replay(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Update the stored lists by applying commit and clear events in order, as the app does.

    The result does not depend on how events are split into deliveries or the order those arrive in.
    Events previously applied out of order by the merge or clear job are also replayed in event-time order.
    """
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        state = _StoredHistory(study, txn, "commit", "clear")
        journal = state.journal_with_events().withColumn("in_order", F.lit(True))

        def replay_events() -> DataFrame:
            if state.is_new:
                return history.replay(state.lists, state.events)
            late_accounts = history.find_accounts_with_late_events(
                state.events, history.get_latest_events(state.journal)
            )
            accounts_to_rebuild = late_accounts.union(
                state.journal.filter("NOT in_order").select("account_id")
            ).distinct()
            return history.apply_events(
                state.lists,
                state.events,
                accounts_to_rebuild,
                state.starting_lists,
                journal,
            )

        return state.publish(replay_events, journal)


def history_commit_merge(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Merge a batch of commits into the stored lists, flag inserted rows, and record rejected commits."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        state = _StoredHistory(study, txn, "commit")
        if (
            not state.is_new
            and "is_new" in txn.read(SAVED_LISTS).columns
            and state.events.isEmpty()
        ):
            return txn.read(SAVED_LISTS)
        txn.append("rejected_commits", history.rejected_commits(state.events))
        return state.publish(
            lambda: history.merge_commits(state.lists, state.events),
            state.journal_with_events(),
        )


def history_clear(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Empty the stored list of each account with a clear event, and redact its songs from the journal."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        state = _StoredHistory(study, txn, "clear")
        joined = lookup_join(
            state.journal_with_events(),
            history.get_latest_events(state.events),
            ["account_id"],
            "left",
        )
        journal = history.redact_names(joined, F.col("last_event").isNotNull()).drop(
            "last_event"
        )
        return state.publish(lambda: history.clear(state.lists, state.events), journal)


def rejected_commits(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List commits with a missing account, artist or track, to help debug the app."""
    return history.rejected_commits(
        Study(spark, data_dir, options).table("history_events")
    )


def history_import(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load account history JSON files into a table, and quarantine malformed files."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        songs, malformed_files = parse_documents(study.optional_table("history_files"))
        txn.replace("unreadable_history_files", malformed_files)
        return txn.replace("imported_songs", songs)


def history_export(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Export all saved songs in the app's format: one JSON object per file, containing multiple accounts."""
    study = Study(spark, data_dir, options)
    documents = materialize(format_documents(study.saved_lists))
    study.store.put("history_export", bundle_documents(documents), "text")
    return documents


class _StoredHistory:
    """The stored lists and journal, plus the unprocessed input ``events`` of the given kinds."""

    def __init__(self, study: Study, txn: Transaction, *event_kinds: str):
        self._changes = txn
        self.is_new = SAVED_LISTS not in txn
        self.journal = txn.read(
            JOURNAL, or_empty=f"{TABLE_SCHEMAS['history_events']}, in_order boolean"
        )
        incoming_events = study.table("history_events").filter(
            F.col("kind").isin(*event_kinds)
        )
        self.starting_lists, self.events = run_concurrently(
            study.spark,
            lambda: (
                materialize(study.saved_lists)
                if self.is_new
                else txn.read(STARTING_LISTS)
            ),
            lambda: materialize(
                incoming_events.distinct().join(self.journal, "event_id", "anti")
            ),
        )
        self.lists = (
            self.starting_lists
            if self.is_new
            else txn.read(SAVED_LISTS).select(*history.LIST_COLUMNS)
        )

    def journal_with_events(self) -> DataFrame:
        return self.journal.unionByName(
            self.events.withColumn("in_order", F.lit(False))
        )

    def publish(
        self, build_lists: Callable[[], DataFrame], journal: DataFrame
    ) -> DataFrame:
        """Write and return the updated lists, purging cleared songs from both the journal and the starting lists."""
        saved_lists, *_ = run_concurrently(
            journal.sparkSession,
            lambda: self._changes.replace(SAVED_LISTS, build_lists()),
            lambda: self._changes.replace(
                JOURNAL, history.redact_cleared_names(journal)
            ),
            lambda: self._changes.replace(
                STARTING_LISTS, history.clear(self.starting_lists, self.events)
            ),
        )
        return saved_lists
