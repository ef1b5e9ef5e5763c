"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohorts.functions.frames import create_local_df
from cohorts.sources.schemas import TABLE_SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_listen(
    userid: str, artist: str | None, track: str | None = "track", seconds: float = 0
) -> tuple:
    """Build a row for the ``listens`` table."""
    return userid, at(seconds), None, artist, None, track


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return create_local_df(spark, rows, TABLE_SCHEMAS.get(schema, schema)).repartition(
        3
    )


def write_inputs(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the rows of each named input table to ``data_dir`` as Parquet and return the directory path."""
    for name, table_rows in tables.items():
        table(spark, name, table_rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect ``result`` into a sorted list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors cannot reorder otherwise distinct rows."""
    non_floats = [
        repr(value) if isinstance(value, list) else value
        for value in row
        if not isinstance(value, float)
    ]
    return [
        [value is None for value in row],
        non_floats,
        [value for value in row if isinstance(value, float)],
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if (
        isinstance(actual, tuple | list)
        and isinstance(expected, tuple | list)
        and len(actual) == len(expected)
    ):
        return all(_is_close(*pair, tolerance) for pair in zip(actual, expected))
    return False
