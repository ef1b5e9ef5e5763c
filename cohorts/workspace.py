"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from cohorts.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _TableFolder(Folder):
    """The directory of one intermediate table. It generates its own unique path, so it cannot delete other data."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "table"))

    def remove(self) -> None:
        self._system.delete(self._to_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._to_path(self.path))


_scratch_tables: ContextVar[list[_TableFolder]] = ContextVar("scratch_tables")
_materialized_tables: WeakSet[DataFrame] = WeakSet()


def is_local(master: str) -> bool:
    """Return whether the Spark ``master`` URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to a temporary directory that is deleted at process exit.
    On a cluster this raises instead, because other nodes could not read a driver-local directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cohorts-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss and gives the planner accurate size statistics.
    The table is deleted when the enclosing ``scratch_space`` exits or, if there is none, when the application ends.
    """
    folder = _TableFolder(df.sparkSession)
    _scratch_tables.get([]).append(folder)
    df.write.parquet(folder.path)
    if _scratch_tables.get(None) is None:
        folder.remove_at_exit()
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _materialized_tables.add(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` came directly from ``materialize``, with no further transformations."""
    return df in _materialized_tables


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written or collected before then."""
    table_folders: list[_TableFolder] = []
    token = _scratch_tables.set(table_folders)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for folder in table_folders:
            folder.remove()
