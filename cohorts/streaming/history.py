"""Streaming updates of saved-song lists from commit and clear events that may be late, duplicated or out of order.

Each batch writes a new version of only the affected lists, computed incrementally from their previous
version. A late event can invalidate everything after it, so events are also stored in a journal, which
is replayed only for accounts with late events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohorts.functions.joins import join_group_aggregate, lookup_join
from cohorts.operators import history
from cohorts.sources.store import Store, Transaction
from cohorts.streaming.batches import append_changes, build_exactly_once_writer
from cohorts.workspace import materialize, scratch_space

INITIAL_LISTS = "live_starting_lists"
JOURNAL = "live_history_events"
CHANGED_LISTS = "live_changed_lists"

_STREAM_NAME = "follow_history"
_VERSIONS_SCHEMA = (
    "account_id string, last_event struct<occurred_at: timestamp, event_id: bigint>, "
    "songs array<struct<position: int, artist_name: string, track_name: string, committed_at: timestamp>>, "
    "version bigint"
)


def follow_history(
    events_df: DataFrame, initial_lists_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Build a writer that updates the saved lists. ``initial_lists_df`` only seeds the store on the first run."""
    if INITIAL_LISTS not in store.snapshot():
        store.put(INITIAL_LISTS, initial_lists_df)

    def upsert_lists(batch_df: DataFrame, txn: Transaction) -> None:
        events_df = materialize(batch_df)
        append_changes(txn, JOURNAL, events_df, _get_events_since_last_clear)
        affected_df = materialize(history.get_latest_events(events_df))

        def filter_to_affected(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, affected_df.select("account_id"), ["account_id"], "semi"
            )

        initial_df = txn.read(INITIAL_LISTS)
        previous_df = materialize(
            _get_latest_versions(
                filter_to_affected(txn.read(CHANGED_LISTS, or_empty=_VERSIONS_SCHEMA))
            )
        )
        late_accounts_df = history.find_accounts_with_late_events(
            events_df, previous_df
        )
        lists_df = history.apply_events(
            _merge_lists(filter_to_affected(initial_df), previous_df),
            events_df,
            late_accounts_df,
            initial_df,
            txn.read(JOURNAL),
        )

        songs_df = lists_df.groupBy("account_id").agg(
            F.collect_list(F.struct(*history.LIST_COLUMNS[1:])).alias("songs")
        )
        events_by_account = affected_df.union(
            previous_df.select(*affected_df.columns)
        ).groupBy("account_id")
        # An emptied list gets a tombstone: a version without songs that supersedes its earlier versions.
        versions = events_by_account.agg(F.max("last_event").alias("last_event")).join(
            songs_df, "account_id", "left"
        )
        batch_version = F.lit(txn.last_batch(_STREAM_NAME)).cast("bigint")
        append_changes(
            txn,
            CHANGED_LISTS,
            versions.withColumn("version", batch_version),
            _get_latest_versions,
        )

    return build_exactly_once_writer(
        events_df.filter("account_id != ''"), store, _STREAM_NAME, upsert_lists
    )


def read_current_lists(store: Store) -> DataFrame:
    """Read each account's saved list as of the last committed batch."""
    snapshot = store.snapshot()
    return _merge_lists(
        snapshot.read(INITIAL_LISTS),
        _get_latest_versions(snapshot.read(CHANGED_LISTS, or_empty=_VERSIONS_SCHEMA)),
    )


def compact_history(store: Store) -> None:
    """Compact the history tables, dropping songs deleted by clear events. The stream must be stopped.

    Those songs then remain only in the store's superseded parts. The current lists are unchanged,
    and the stream resumes with the same results, since no late event can undo a clear.
    """
    with scratch_space(), store.transaction() as txn:
        initial_df = txn.read(INITIAL_LISTS)
        if JOURNAL in txn:
            journal = txn.replace(
                JOURNAL, _get_events_since_last_clear(txn.read(JOURNAL))
            )
            cleared_accounts_df = journal.filter("kind = 'clear'").select("account_id")
            txn.replace(
                INITIAL_LISTS,
                lookup_join(initial_df, cleared_accounts_df, ["account_id"], "anti"),
            )
            txn.replace(CHANGED_LISTS, _get_latest_versions(txn.read(CHANGED_LISTS)))


def _merge_lists(initial_lists_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    unchanged_df = lookup_join(
        initial_lists_df, latest_df.select("account_id"), ["account_id"], "anti"
    )
    return unchanged_df.unionByName(latest_df.selectExpr("account_id", "inline(songs)"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("account_id").agg(
        F.expr("max_by(struct(last_event, songs, version), version) AS newest")
    )
    return latest_df.select("account_id", "newest.*")


def _get_events_since_last_clear(journal: DataFrame) -> DataFrame:
    """Deduplicate the journal and drop events that precede their account's last clear."""
    last_clear = F.expr(
        "max(struct(occurred_at, event_id)) FILTER (WHERE kind = 'clear') AS cleared"
    )
    with_last_clear_df = join_group_aggregate(journal, ["account_id"], last_clear)
    recent_df = with_last_clear_df.filter(
        "cleared IS NULL OR struct(occurred_at, event_id) >= cleared"
    )
    return recent_df.select(*journal.columns).distinct()
