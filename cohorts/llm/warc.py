"""Write pages to indexed WARC archives and read selected records back using the index.

A collection is a folder with ``archives/*.warc.gz`` and a Parquet ``index`` that stores each record's
file, offset, length, URL and digest. Readers filter the index like any other table and fetch only
the matching byte ranges.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohorts.functions.frames import get_shuffle_partitions
from cohorts.functions.joins import lookup_join
from cohorts.llm.documents import text_or_empty
from cohorts.llm.warc_format import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    decode_record,
    digest,
    encode_record,
)
from cohorts.sources.files import Folder

_METADATA_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset long, length long"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"
PAGE_SCHEMA = "page_id long, url string, html string"
_LOCATION_EXPRS = ("file", "offset", "offset + length AS end")

ARCHIVE_BYTES = 2**30
# Each task buffers the index entries of its open archive in memory, so cap the record count too.
ARCHIVE_RECORDS = 200_000
# Reading through a gap of this size is cheaper than making another object store request.
MAX_GAP_BYTES = 2**17
MAX_READ_BYTES = 2**22
INDEX_BATCH_ROWS = 4096

ByteRange = tuple[int, int]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new collection at ``folder`` and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response and its duplicates as revisits. All other pages are responses. Records are timestamped
    with ``fetched_at`` (default: now). An archive rolls over once it reaches ``archive_bytes``.

    Null html becomes an empty payload, and pages are never split across records. Null ids sort lowest.
    Duplicate rows each get a record, and all rows tied for the largest id are responses. The index
    stores URLs unchanged; records store them percent-encoded, or as ``about:blank`` if null or
    empty. Other columns are ignored. Empty input produces an empty index and no archives.

    Archives are named by content hash and published only when complete, and the index lists only those
    from committed task attempts, so a task retry can never invalidate an offset.
    """
    spark = pages.sparkSession
    collection = Folder(spark, folder)
    schema = _ddl_to_arrow_schema(INDEX_SCHEMA)
    uri = collection.uri
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_as_record(*page) for page in _rows(batches))
        for first in records:
            for entries in batched(
                _write_archive(uri, chain([first], records), warc_date, archive_bytes),
                INDEX_BATCH_ROWS,
            ):
                yield _as_batch(entries, schema)

    _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(collection / "index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the collection at ``folder``, with one row per record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(Folder(spark, folder) / "index")


def read_records(
    selection: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read and parse the WARC record for each row of ``selection``, a subset of the index.

    Rows are range-partitioned and sorted by file and offset, so each task can read nearby records in a
    single request. Payloads are verified against their digests, and are null for revisits.
    """
    spark = selection.sparkSession
    uri = Folder(spark, folder).uri
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _read_coalesced_ranges(uri, _rows(batches), max_gap_bytes):
            yield _as_batch(records, schema)

    return _partition_by_location(selection.selectExpr(*_LOCATION_EXPRS)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_pages(
    selection: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each row of ``selection``, resolving revisits to their responses.

    Revisits are resolved in the index to avoid shuffling payloads. Pages that share a heavily revisited
    response are spread across tasks, each of which reads the response once per batch.
    """
    spark = selection.sparkSession
    uri = Folder(spark, folder).uri
    schema = _ddl_to_arrow_schema(PAGE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_location = {
                location: list(group)
                for location, group in groupby(_rows([batch]), itemgetter(0, 1, 2))
            }
            pages, buffered_bytes = [], 0
            for record, group in zip(
                chain.from_iterable(
                    _read_coalesced_ranges(uri, by_location, max_gap_bytes)
                ),
                by_location.values(),
            ):
                for *_, page_id, url in group:
                    if buffered_bytes >= MAX_READ_BYTES:
                        yield _as_batch(pages, schema)
                        pages, buffered_bytes = [], 0
                    pages.append((page_id, url, record.payload))
                    buffered_bytes += record.payload_bytes
            if pages:
                yield _as_batch(pages, schema)

    response_key = F.struct(
        F.coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    ).alias("holder")
    requested = selection.select("page_id", "url", response_key)
    responses = (
        read_index(spark, folder)
        .where(F.col("record_type") == RESPONSE)
        .select("*", response_key)
    )
    locations = responses.selectExpr("holder", *_LOCATION_EXPRS).dropDuplicates(
        ["holder"]
    )
    resolved = lookup_join(
        requested,
        locations.join(requested.select("holder").distinct(), "holder", "semi"),
        ["holder"],
    )
    return _partition_by_location(
        resolved.select("file", "offset", "end", "page_id", "url")
    ).mapInArrow(read_partition, PAGE_SCHEMA)


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_bytes: int = MAX_READ_BYTES
) -> Iterator[list[ByteRange]]:
    """Coalesce sorted (start, end) ranges into one group per read. Only single-range groups can exceed ``max_bytes``."""
    group: list[ByteRange] = []
    for start, end in ranges:
        if group and not (
            0 <= start - group[-1][1] <= max_gap and end - group[0][0] <= max_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id of the response each page revisits, if any. Only hashes are shuffled to find duplicate payloads."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")
    )
    return lookup_join(pages, duplicates, ["content"], "left").select(
        "page_id", "url", "payload", refers_to
    )


def _as_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> WarcRecord:
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    return WarcRecord(
        page_id,
        url,
        record_type,
        refers_to,
        len(payload),
        digest(payload),
        stored_payload,
    )


def _write_archive(
    uri: str, records: Iterator[WarcRecord], warc_date: str, archive_bytes: int
) -> Iterator[tuple]:
    """Write ``records`` to one archive until it is full, and return the index entries of those written."""
    fs, archive_dir = _resolve_archive_dir(uri)
    fs.create_dir(archive_dir)
    temp_path = f"{archive_dir}/.draft-{uuid.uuid4().hex}"
    content_hash = hashlib.sha1()
    entries = []
    offset = 0
    with fs.open_output_stream(temp_path, compression=None) as archive:
        for record in records:
            member = encode_record(record, warc_date)
            archive.write(member)
            content_hash.update(member)
            entries.append((record[:-1], offset, len(member)))
            offset += len(member)
            if offset >= archive_bytes or len(entries) >= ARCHIVE_RECORDS:
                break
    filename = (
        f"{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()}.warc.gz"
    )
    fs.move(temp_path, f"{archive_dir}/{filename}")
    return ((*metadata, filename, start, length) for metadata, start, length in entries)


def _partition_by_location(locations: DataFrame) -> DataFrame:
    """Range-partition on all columns. The partition count is fixed because each small row expands to a full record."""
    partitioned = locations.repartitionByRange(
        get_shuffle_partitions(locations.sparkSession), *locations.columns
    )
    return partitioned.sortWithinPartitions("file", "offset")


def _read_coalesced_ranges(
    uri: str, locations: Iterable[tuple[str, int, int]], max_gap_bytes: int
) -> Iterator[list[WarcRecord]]:
    """Read the records at the sorted (file, start, end) ``locations``, yielding one list per request."""
    fs, archive_dir = _resolve_archive_dir(uri)
    for filename, file_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{archive_dir}/{filename}") as archive:
            for ranges in coalesce_ranges(
                (location[1:] for location in file_locations), max_gap_bytes
            ):
                base_offset = ranges[0][0]
                data = archive.read_at(ranges[-1][1] - base_offset, base_offset)
                yield [
                    decode_record(data[start - base_offset : end - base_offset])
                    for start, end in ranges
                ]


def _resolve_archive_dir(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path of a collection's archives, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}/archives")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _as_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
