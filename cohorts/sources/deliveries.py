"""Exactly-once file ingestion, tracked in a ledger that is committed atomically with the ingested rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.sources.store import Transaction
from cohorts.workspace import materialize

_LEDGER_SCHEMA = "file_name string, digest string, path string"
_FILE_KEY_COLUMNS = ["file_name", "digest"]


class Delivery(NamedTuple):
    """The lines not previously ingested, and all incoming ``files``. In both, ``file_name`` is the full path."""

    new_lines: DataFrame
    files: DataFrame


def register_delivery(
    txn: Transaction, ledger_table: str, lines: DataFrame, source_dir: str
) -> Delivery:
    """Record the source files of ``lines``, located in ``source_dir``, in ``ledger_table``.

    A file counts as already ingested if the ledger has its name and content digest, regardless of path.
    A file with the same name but a different path and content is new. Changed content at an ingested
    path raises ``ValueError``, because neither skipping nor reprocessing its lines would be correct.
    """
    digest = F.expr(
        "concat(count(*), ':', sum(cast(xxhash64(line) AS decimal(28)))) AS digest"
    )
    path = F.concat(F.lit(f"{source_dir}/"), "file_name")
    incoming_files = materialize(
        lines.groupBy("file_name").agg(digest).withColumn("path", path)
    )
    ingested_files = txn.read(ledger_table, or_empty=_LEDGER_SCHEMA)
    new_files = incoming_files.join(ingested_files, _FILE_KEY_COLUMNS, "anti")
    if modified_file := new_files.join(ingested_files, "path", "semi").first():
        raise ValueError(
            f"{modified_file.path} was taken before with other content; deliver new lines under a new name"
        )

    txn.append(ledger_table, new_files)
    new_lines = lookup_join(lines, new_files.drop("digest"), ["file_name"])
    files = txn.read(ledger_table).join(incoming_files, _FILE_KEY_COLUMNS, "semi")
    return Delivery(
        new_lines.selectExpr("line_id", "path AS file_name", "line"),
        files.selectExpr("path AS file_name"),
    )
