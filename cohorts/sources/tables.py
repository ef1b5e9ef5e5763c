"""Readers for input tables, stored as ``<name>.parquet`` or, for some tables, as raw files in ``<name>/``.

The input directory may also be the output store of ingest jobs, in which case its committed tables take precedence.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohorts.functions.frames import create_empty_df
from cohorts.sources.files import Folder
from cohorts.sources.histories import read_documents
from cohorts.sources.lines import parse_listens, parse_profiles, read_lines
from cohorts.sources.schemas import TABLE_SCHEMAS
from cohorts.sources.store import Store
from cohorts.workspace import materialize

# Store table names for the listen log and the profiles after incremental loads.
APPENDED_LOG = "listen_log"
MERGED_PROFILES = "merged_profiles"
_STORE_TABLE_NAMES = {"listens": APPENDED_LOG, "profiles": MERGED_PROFILES}

# Jobs scan the listen log and the profiles several times, so materialize them to avoid reparsing.
_RAW_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "listens": lambda spark, path: materialize(
        parse_listens(read_lines(spark, path)).accepted.drop("file_name")
    ),
    "profiles": lambda spark, path: materialize(
        parse_profiles(read_lines(spark, path, in_order=True)).accepted
    ),
    "listen_lines": read_lines,
    "profile_lines": lambda spark, path: read_lines(spark, path, in_order=True),
    "history_files": read_documents,
}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, or the given ``columns``, with the declared types. Raise if a table or column is missing."""
    snapshot = Store(spark, data_dir).snapshot()
    folder = Folder(spark, data_dir)
    for stored_name in (_STORE_TABLE_NAMES.get(name), name):
        if stored_name in snapshot:
            return _cast_to_schema(snapshot.read(stored_name), name, columns)
    if f"{name}.parquet" in folder:
        return _cast_to_schema(
            spark.read.parquet(folder / f"{name}.parquet"), name, columns
        )
    if name in _RAW_READERS and name in folder:
        return _RAW_READERS[name](spark, folder / name).select(*(columns or "*"))
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, returning an empty DataFrame if the table or any of the ``columns`` is missing."""
    try:
        return read_table(spark, data_dir, name, columns)
    except (FileNotFoundError, MissingColumnError):
        return create_empty_df(spark, TABLE_SCHEMAS[name]).select(*(columns or "*"))


def _cast_to_schema(
    df: DataFrame, name: str, columns: Sequence[str] | None
) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    columns = columns or schema.names
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnError(f"the table {name} has no column {', '.join(missing)}")
    return df.select(
        *(F.col(column).cast(schema[column].dataType) for column in columns)
    )
