"""A manifest-based table store with atomic multi-table commits.

Spark's ``overwrite`` deletes the old files before it writes the new ones, so a failure in between
loses both. Here every write goes to a new directory, ``<store>/<table>/<part>``, and a versioned
manifest in ``<store>/_manifests`` then lists the parts that make up each table. Readers use the
latest manifest, so they never see a partial write or a mix of two runs. Nothing is deleted.
Concurrent writers are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohorts.functions.frames import create_empty_df
from cohorts.sources.files import Folder
from cohorts.workspace import new_folder

_PART_NAME_PATTERN = re.compile("[0-9]{8}-[0-9a-f]{12}")
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}
# Use a null marker that never occurs, so an unquoted empty CSV field is null and a quoted one is an empty string.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}


class Snapshot:
    """A view of a store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self._spark = spark
        self._path = path
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def folders(self, name: str) -> list[str]:
        """Return a table's part directories, or an empty list if the table does not exist."""
        parts = self.manifest["tables"].get(name, {}).get("parts", [])
        return [f"{self._path}/{name}/{part}" for part in parts]

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table using the schema it was written with.

        If the table is missing, return an empty DataFrame with the schema ``or_empty``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        if name not in self:
            if or_empty is None:
                raise FileNotFoundError(f"{self._path} has no table {name}")
            return create_empty_df(self._spark, or_empty)
        entry = self.manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        reader = self._spark.read.format(entry["format"]).options(
            **_READ_OPTIONS[entry["format"]]
        )
        return reader.schema(schema).load(self.folders(name)).select(*schema.names)

    def changed_since(self, previous: "Snapshot") -> list[str]:
        """Return the names of the tables written since the ``previous`` snapshot."""
        return [
            name
            for name in self.manifest["tables"]
            if self.folders(name) != previous.folders(name)
        ]

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last recorded micro-batch, or -1 if there is none."""
        return self.manifest["batches"].get(stream_name, -1)


class Transaction(Snapshot):
    """Uncommitted changes to a store. Reads within the transaction see its own writes."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned on the ``by`` columns, and return the written table."""
        self._write(name, df, file_format, by, earlier_parts=[])
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to a Parquet table and return the number of appends since it was last replaced."""
        entry = self.manifest["tables"].get(name, {})
        append_count = entry.get("appends", 0) + 1
        self._write(name, df, "parquet", (), entry.get("parts", []), append_count)
        return append_count

    def merge_newest(
        self, name: str, num_parts: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the latest ``num_parts`` parts of a Parquet table into one, applying ``merge_fn`` to their rows."""
        entry = self.manifest["tables"][name]
        recent_df = self._spark.read.schema(
            StructType.fromJson(entry["schema"])
        ).parquet(*self.folders(name)[-num_parts:])
        self._write(
            name,
            merge_fn(recent_df),
            "parquet",
            (),
            entry["parts"][:-num_parts],
            entry["appends"],
        )

    def forget(self, names: Iterable[str]) -> None:
        """Drop tables from the manifest without deleting their files."""
        for name in names:
            self.manifest["tables"].pop(name, None)

    def mark_batch(self, stream_name: str, batch_id: int) -> None:
        """Record the id of the micro-batch that this transaction commits."""
        self.manifest["batches"][stream_name] = batch_id

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        by: Sequence[str],
        earlier_parts: list,
        append_count: int = 0,
    ) -> None:
        part = f"{self.manifest['version']:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
        writer.save(f"{self._path}/{name}/{part}", partitionBy=list(by) or None)
        self.manifest["tables"][name] = {
            "appends": append_count,
            "format": file_format,
            "parts": [*earlier_parts, part],
            "schema": df.schema.jsonValue(),
        }


class Store:
    """A table store rooted at ``path``, which defaults to a new directory in the workspace."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_folder(spark, "results")).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_manifests")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later commits."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(
                self.spark, self.path, {"version": 0, "tables": {}, "batches": {}}
            )
        return Snapshot(
            self.spark,
            self.path,
            json.loads(self._manifests.read(_manifest_name(version))),
        )

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table from the latest snapshot; see ``Snapshot.read``."""
        return self.snapshot().read(name, or_empty)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits. Nothing is committed if it raises."""
        manifest = self.snapshot().manifest
        manifest["version"] += 1
        yield Transaction(self.spark, self.path, manifest)
        self._manifests.create(
            _manifest_name(manifest["version"]), json.dumps(manifest, sort_keys=True)
        )

    def put(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table in its own transaction and return the written table."""
        with self.transaction() as txn:
            return txn.replace(name, df, file_format, by)

    def superseded_parts(self) -> list[str]:
        """List the orphaned part directories left by overwrites, dropped tables and failed writes.

        No current table references them, so the store's owner can delete them while no job is using the store.
        """
        if "_manifests" not in (root := Folder(self.spark, self.path)):
            raise FileNotFoundError(f"{self.path} is not an output folder")
        snapshot = self.snapshot()
        return [
            folder
            for name in root.subfolders()
            for part in Folder(self.spark, root / name).subfolders()
            if _PART_NAME_PATTERN.fullmatch(part)
            and (folder := root / f"{name}/{part}") not in snapshot.folders(name)
        ]

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search.

        Versions are contiguous, and a long-running stream produces too many manifests to list.
        """

        def is_missing(version: int) -> bool:
            return _manifest_name(version) not in self._manifests

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"
