"""Readers and parsers for tab-separated listening and profile files.

Files are read as plain lines and split here rather than by the CSV reader. Names contain unbalanced
quotes and words like ``None``, which must stay literal, and a malformed line must never affect the next.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.functions.frames import with_column_no_pushdown
from cohorts.functions.joins import join_group_aggregate
from cohorts.functions.ranking import with_running_total
from cohorts.sources.files import Folder

LISTEN_FIELDS = (
    "userid",
    "played_at",
    "artist_mbid",
    "artist_name",
    "track_mbid",
    "track_name",
)
PROFILE_FIELDS = ("gender", "age", "country", "registered")
# Accepted header names for a profile file's key column, in order of preference.
PROFILE_KEYS = ("#id", "userid")

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


class ParseResult(NamedTuple):
    """The typed rows parsed from the input, and the rejected records with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def parse_utc(text: Column) -> Column:
    """The instant for a real time of exactly the form ``2025-01-07T10:00:00Z``, else null."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def read_lines(spark: SparkSession, path: str, in_order: bool = False) -> DataFrame:
    """Recursively read the UTF-8 files under ``path`` as ``line_id``, ``file_name`` and ``line`` rows.

    File names are relative to ``path``, and ids are unique. With ``in_order``, which requires a sort,
    ids are also ordered by file name and then by position within the file.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        Folder(spark, path).scanned_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("offset"),
    )
    if in_order:
        numbered_df = with_running_total(
            lines_df, ["file_name", "offset", "line_id"], F.lit(1), "earlier_lines"
        )
        lines_df = numbered_df.withColumn("line_id", F.col("earlier_lines") + 1)
    return lines_df.select("line_id", "file_name", "line")


def parse_listens(lines_df: DataFrame) -> ParseResult:
    """Parse headerless lines into plays, which keep their ``file_name``, and rejected lines."""
    fields = {
        name: _get_field(F.lit(position))
        for position, name in enumerate(LISTEN_FIELDS, start=1)
    }
    fields["played_at"] = parse_utc(fields["played_at"])
    reason_sql = f"""CASE
        WHEN size(fields) > {len(LISTEN_FIELDS)} THEN 'too_many_fields'
        WHEN userid IS NULL THEN 'missing_userid'
        WHEN played_at IS NULL THEN 'bad_timestamp'
    END"""
    parsed_df = (
        _split_fields(lines_df)
        .withColumns(fields)
        .withColumn("reason", F.expr(reason_sql))
    )
    return ParseResult(
        parsed_df.filter("reason IS NULL").select(*LISTEN_FIELDS, "file_name"),
        _select_rejected_lines(parsed_df),
    )


def parse_profiles(lines_df: DataFrame) -> ParseResult:
    """Parse each file using its own header, and keep the last valid record for each user.

    If a header has no key column, the entire file is rejected, including the header.
    """
    header_agg = F.expr("min(struct(line_id, fields)) AS header")
    with_header_df = join_group_aggregate(
        _split_fields(lines_df), ["file_name"], header_agg
    )

    def get_field_position(name: str) -> Column:
        return F.nullif(F.array_position("header.fields", name), F.lit(0))

    fields = {name: _get_field(get_field_position(name)) for name in PROFILE_FIELDS}
    fields["age"] = F.when(
        fields["age"].rlike(_DECIMAL_PATTERN), fields["age"].try_cast("double")
    )
    reason_sql = """CASE
        WHEN key_place IS NULL THEN 'no_userid_column'
        WHEN size(fields) > size(header.fields) THEN 'too_many_fields'
        WHEN userid IS NULL THEN 'missing_userid'
    END"""
    parsed_df = (
        with_header_df.withColumn(
            "key_place", F.coalesce(*map(get_field_position, PROFILE_KEYS))
        )
        .filter("line_id != header.line_id OR key_place IS NULL")
        .withColumns({"userid": _get_field(F.col("key_place")), **fields})
        .withColumn("reason", F.expr(reason_sql))
    )
    latest_agg = F.max_by(F.struct(*PROFILE_FIELDS), "line_id").alias("latest")
    profiles_df = (
        parsed_df.filter("reason IS NULL")
        .groupBy("userid")
        .agg(latest_agg)
        .select("userid", "latest.*")
    )
    return ParseResult(profiles_df, _select_rejected_lines(parsed_df))


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and split the rest into a ``fields`` array, ignoring one trailing carriage return."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return with_column_no_pushdown(
        lines_df.filter(~line.isin("", "\r")), "fields", F.split(text, "\t")
    )


def _get_field(position: Column) -> Column:
    """Return the field at the 1-based ``position``, or null if it is missing or empty."""
    return F.nullif(F.try_element_at("fields", position.cast("int")), F.lit(""))


def _select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "reason", "line"
    )
