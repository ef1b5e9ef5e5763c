"""Test WARC write/read round trips and conformance to the WARC specification."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from cohorts.llm.queries import warc_round_trip
from cohorts.llm.queries_sql import WARC_ROUND_TRIP_SQL
from cohorts.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import (
    physical_plan,
    generate_text,
    query_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, table

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a payload that mimics a record boundary and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (5, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://d.example/é x\r\nWARC-Type: revisit",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀",
    ),
    (6, "http://e.example/", generate_text(0, 900_000)),
    (7, "http://f.example/", "twice"),
    (7, "http://f.example/", "twice"),
    (None, None, "no id"),
]


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_join):
    output_dir = str(tmp_path / "crawl é 1")
    index_df = write_archives(
        with_conflicting_columns(table(spark, SCHEMA, PAGES)), output_dir
    )
    assert_rows(
        read_pages(index_df, output_dir),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )

    records_df = read_records(index_df, output_dir)
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert_rows(revisits_df, [(1, 5, 11, None), (None, 5, 11, None), (2, 3, 0, None)])
    assert records_df.count() == len(PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = write_archives(
        table(spark, SCHEMA, PAGES[:5]), str(tmp_path), min_revisit_bytes=1
    )
    assert_rows(
        index_df.filter("refers_to IS NOT NULL").select("page_id"), [(1,), (None,)]
    )


def test_archives_conform_to_spec_and_index_covers_all_bytes(spark, tmp_path):
    pages = [
        (page_id, f"http://x.example/{page_id}", generate_text(page_id % 50, 100))
        for page_id in range(60)
    ]
    fetched_at = datetime(2024, 5, 1, tzinfo=UTC)
    index_df = write_archives(
        table(spark, SCHEMA, pages),
        str(tmp_path),
        archive_bytes=4000,
        fetched_at=fetched_at,
    )

    end_offsets = {}
    record_ids = set()
    referenced_ids = set()
    for entry in index_df.orderBy("file", "offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        gzip_member = (tmp_path / "archives" / entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, block = gzip.decompress(gzip_member).decode().split("\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        assert (
            header.startswith("WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == "\r\n\r\n"
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            entry.url,
            "2024-05-01T00:00:00Z",
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.update(re.findall(r"WARC-Refers-To: (\S+)", header))

    assert end_offsets == {
        path.name: path.stat().st_size for path in (tmp_path / "archives").iterdir()
    }
    assert (
        len(end_offsets) > 3
        and len(record_ids) == 60
        and len(referenced_ids) == 10
        and referenced_ids < record_ids
    )


def test_filtered_index_reads_only_selected_byte_ranges(spark, tmp_path):
    pages = [
        (page_id, f"http://x.example/{page_id}", generate_text(page_id, 50))
        for page_id in range(30)
    ]
    write_archives(table(spark, SCHEMA, pages), str(tmp_path))
    index_df = read_index(spark, str(tmp_path))
    # Deliberately corrupt one record.
    corrupt_entry = index_df.filter("page_id = 11").first()
    with open(tmp_path / "archives" / corrupt_entry.file, "r+b") as archive:
        archive.seek(corrupt_entry.offset)
        archive.write(b"\0" * corrupt_entry.length)

    assert_rows(
        read_pages(index_df.filter("page_id % 2 = 0"), str(tmp_path)), pages[::2]
    )
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_coalesce_ranges_respects_max_gap_and_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (50, 60), (60, 95), (95, 300), (300, 301)]
    expected = [
        [(0, 10), (10, 20), (25, 30)],
        [(50, 60), (60, 95)],
        [(95, 300)],
        [(300, 301)],
    ]
    assert list(coalesce_ranges(ranges, max_gap=5, max_bytes=50)) == expected


def test_empty_collection_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    index_df = write_archives(table(spark, SCHEMA, []), str(tmp_path))
    assert (
        rows(read_records(index_df, str(tmp_path)))
        == rows(read_pages(index_df, str(tmp_path)))
        == []
    )
    with pytest.raises(AnalysisException):
        write_archives(table(spark, SCHEMA, PAGES[:1]), str(tmp_path))


def test_query_matches_reference_sql(spark, medium_data):
    assert_rows(
        warc_round_trip(spark, medium_data),
        query_sample_table(medium_data, "pages", WARC_ROUND_TRIP_SQL),
    )


def test_skewed_revisits_are_spread_across_tasks_without_shuffling_payloads(
    spark, tmp_path, either_join
):
    input_rows = [
        (n, f"http://a.example/{n}", "é" * 40_000 if n % 4 else f"<p>{n}</p>")
        for n in range(800)
    ]
    output_dir = str(tmp_path / "collection")
    pages_df = read_pages(
        write_archives(table(spark, SCHEMA, input_rows), output_dir), output_dir
    )
    assert physical_plan(pages_df).index("MapInArrow") < physical_plan(pages_df).index(
        "Exchange"
    )

    actual = pages_df.selectExpr(
        "page_id", "url", "length(html) AS chars", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (n, url, len(html)) for n, url, html in input_rows
    ]
    assert max(Counter(row.task for row in actual).values()) < len(input_rows) / 3
