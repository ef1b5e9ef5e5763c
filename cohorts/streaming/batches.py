"""Shared streaming utilities: a file source and an exactly-once micro-batch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohorts.sources.schemas import TABLE_SCHEMAS
from cohorts.sources.store import Store, Transaction
from cohorts.workspace import scratch_space

PARTS_PER_TIER = 16


def read_parquet_stream(
    spark: SparkSession, inbox: str, table: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``, using the schema of the input ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(inbox, recursiveFileLookup=True)
    )


def build_exactly_once_writer(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` in one transaction per micro-batch. The caller sets the trigger.

    Spark replays a batch if the query stopped before checkpointing it. The batch id is committed
    atomically with the batch's writes, which makes replays idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().last_batch(stream_name):
            # A stateful query commits its state only when all of its output has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(), store.transaction() as txn:
            txn.mark_batch(stream_name, batch_id)
            process_batch(batch_df, txn)

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_folder(store, stream_name)
    ).foreachBatch(commit_batch)


def checkpoint_folder(store: Store, stream_name: str) -> str:
    """Return a stream's checkpoint location. It is inside the store because their batch ids must stay in sync."""
    return f"{store.path}/_checkpoints/{stream_name}"


def append_changes(
    txn: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append to a merge-on-read table resolved by ``merge_fn``, so that a batch writes only its changes.

    Compaction is tiered: every ``PARTS_PER_TIER`` parts in one tier are merged into one part in the
    next. This keeps both the part count and write amplification logarithmic in the number of appends.
    """
    append_count = txn.append(table, df)
    parts_to_merge = 1
    while append_count % PARTS_PER_TIER == 0:
        append_count //= PARTS_PER_TIER
        parts_to_merge += PARTS_PER_TIER - 1
    if parts_to_merge > 1:
        txn.merge_newest(table, parts_to_merge, merge_fn)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
