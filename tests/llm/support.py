"""Test data and helpers for the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# All output and intermediate column names used by the operators, plus some that are tricky to resolve.
CONFLICTING_COLUMN_NAMES = """
    key _key row _row _record _decision _copies _lines _range _group _salt doc size quality origin draw rank place
    fraction notes target copies shard slot Score rejected lang_pred secrets fingerprint component component_id
    piece start length ids offset sequence_id n_words n_tokens KEPT clean_text payload content response file
    vector scaled cell query_id a.b
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by source and lang."""
    padded = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, source, None if text is None else len(text))
            for doc_id, text, source, lang in padded
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, plus a non-comparable map column."""
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("attributes")
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with ``num_words`` words in total."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1)
        for i, word in enumerate(random_words)
    )


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating ``None`` as empty."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def query_sample_table(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against one sample table."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        return pa.table(connection.sql(sql))


def write_data_folder(
    df: DataFrame, data_dir: Path, table_name: str = "documents"
) -> str:
    """Write ``df`` as a Parquet table under ``data_dir`` and return the directory path."""
    df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


# Covers nulls in every column; empty, blank and long texts; a duplicate row; and duplicate or null IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web", "en"),
    (1, generate_text(1, 60), "web", "en"),
    (2, generate_text(2, 40), "books", "en"),
    (2, generate_text(3, 50), "books", None),
    (3, None, "web", "en"),
    (4, "", None, None),
    (5, " \t\n ", "web", "en"),
    (6, generate_text(4, 60_000), "books", "en"),
    (7, "naïve 😀 café\u00a0au\u3000lait", "Web", "fr"),
    (-8, generate_text(1, 60), None, "en"),
    (None, generate_text(5, 30), "web", "en"),
    (None, generate_text(6, 30), "web", "en"),
    (None, None, None, None),
]
