"""Parse and serialize the app's saved-song JSON: an object mapping account IDs to song lists, newest first."""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.joins import lookup_join
from cohorts.sources.files import Folder
from cohorts.sources.json_walk import InvalidDocumentError, iter_list_entries
from cohorts.sources.lines import ParseResult, parse_utc
from cohorts.workspace import materialize

EXPORT_FILE_BYTES = 16 * 2**20

_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"}
_SONG_FIELDS = ("artist_name", "track_name", "committed_at")
_ENTRIES = "file_id bigint, position int, texts array<string>, reason string"
_BATCH_ROWS = 10_000


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively, one row per file, with a hash of the relative path as ``file_id``."""
    file_name = Folder(spark, path).scanned_file_name()
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        F.col("value").alias("body"),
    )


def parse_documents(files: DataFrame) -> ParseResult:
    """Parse each ``body`` once, returning the songs and the rejected files that are not JSON objects.

    Accounts without a list and entries that are not objects are skipped without rejecting the file.
    """
    entries = materialize(
        files.selectExpr("file_id", "binary(body) AS body").mapInArrow(
            _read_entries, _ENTRIES
        )
    )
    account_id, artist_name, track_name, committed_at = (
        F.col("texts")[index] for index in range(4)
    )
    songs = entries.filter("reason IS NULL").select(
        "file_id",
        account_id.alias("account_id"),
        "position",
        artist_name.alias("artist_name"),
        track_name.alias("track_name"),
        parse_utc(F.concat(committed_at, F.lit("Z"))).alias("committed_at"),
    )
    parse_errors = entries.filter("reason IS NOT NULL").select("file_id", "reason")
    return ParseResult(songs, lookup_join(files, parse_errors, ["file_id"]))


def format_documents(saved_lists: DataFrame) -> DataFrame:
    """Serialize each account's songs as one JSON ``document``. The saved-song limit bounds its size."""
    songs = F.expr(
        "sort_array(collect_list(struct(position, struct(artist_name, track_name, committed_at) AS song)))"
    )
    return (
        saved_lists.groupBy("account_id")
        .agg(songs.alias("songs"))
        .select(
            "account_id",
            F.size("songs").alias("song_count"),
            F.to_json(F.create_map("account_id", "songs.song"), _JSON_OPTIONS).alias(
                "document"
            ),
        )
    )


def bundle_documents(documents: DataFrame) -> DataFrame:
    """Merge account documents into JSON objects of about ``EXPORT_FILE_BYTES``, in the ``value`` column.

    Every partition holds exactly one object, so each output file is valid JSON on its own.
    """
    (total_bytes,) = documents.agg(F.sum(F.octet_length("document"))).first()
    num_files = max(1, math.ceil((total_bytes or 0) / EXPORT_FILE_BYTES))
    members = documents.selectExpr(
        f"int(pmod(xxhash64(account_id), {num_files})) AS file",
        "substr(document, 2, length(document) - 2) AS member",
    )
    file_ids = documents.sparkSession.range(num_files).selectExpr("int(id) AS file")
    merged_json = F.expr(
        "concat('{', array_join(sort_array(collect_list(member)), ','), '}') AS value"
    )
    return (
        union_by_name([members, file_ids])
        .repartitionById(num_files, "file")
        .groupBy("file")
        .agg(merged_json)
        .drop("file")
    )


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``_ENTRIES`` schema, buffering each file's songs until the whole file is validated."""
    for batch in batches:
        output_batches = []
        for file_id, body in zip(batch["file_id"].to_pylist(), batch["body"]):
            songs = (
                (
                    file_id,
                    position,
                    [
                        _encode_utf8(value)
                        for value in (account_id, *map(entry.get, _SONG_FIELDS))
                    ],
                    None,
                )
                for account_id, position, entry in iter_list_entries(
                    (body.as_py() or b"").decode(errors="replace")
                )
                if isinstance(entry, dict)
            )
            try:
                output_batches += [
                    _to_record_batch(chunk) for chunk in batched(songs, _BATCH_ROWS)
                ]
            except InvalidDocumentError as error:
                output_batches.append(
                    _to_record_batch([(file_id, None, None, str(error))])
                )
        yield from output_batches


def _encode_utf8(value: object) -> bytes | None:
    """Encode a string, replacing lone surrogates (allowed in JSON but not UTF-8). Return None for non-strings."""
    return value.encode(errors="replace") if isinstance(value, str) else None


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    column_types = {
        "file_id": pa.int64(),
        "position": pa.int32(),
        "texts": pa.list_(pa.string()),
        "reason": pa.string(),
    }
    return pa.record_batch(list(map(list, zip(*rows))), pa.schema(column_types))
