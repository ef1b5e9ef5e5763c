"""Streaming ingestion of listening files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohorts.sources.files import Folder
from cohorts.sources.lines import parse_listens
from cohorts.sources.store import Store, Transaction
from cohorts.streaming.batches import append_changes, build_exactly_once_writer


def read_line_stream(
    spark: SparkSession, inbox: str, **options: str | int
) -> DataFrame:
    """Stream the text files that arrive under ``inbox`` as ``file_name`` and ``line`` rows."""
    lines_df = spark.readStream.options(**options).text(
        inbox, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(
        Folder(spark, inbox).scanned_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )


def ingest_listens(lines_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that appends valid records to ``listens`` and invalid lines to ``rejected_listen_lines``."""

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = batch_df.withColumn("line_id", F.monotonically_increasing_id())
        accepted_df, rejected_df = parse_listens(batch_df)
        append_changes(txn, "listens", accepted_df)
        append_changes(txn, "rejected_listen_lines", rejected_df)

    return build_exactly_once_writer(lines_df, store, "ingest_listens", ingest_batch)
