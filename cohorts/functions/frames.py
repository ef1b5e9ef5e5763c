"""Helpers to create, union and size DataFrames, and to collect them with a row limit."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model parameters, coalesced to write as a single file."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising above ``max_rows`` rather than exhausting driver memory."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def materialize_in_memory(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Materialize a small DataFrame in driver memory instead of storage, raising above ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return df.sparkSession.createDataFrame(arrow_table, df.schema).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_struct_subquery(df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a scalar subquery returning a struct, avoiding a join."""
    return df.select(F.struct("*")).scalar()


def as_array_subquery(df: DataFrame) -> Column:
    """Convert a DataFrame of bounded size to a scalar subquery returning a sorted array of structs."""
    return df.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` once per row however many filters reference it.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it.
    The optimizer cannot push a filter past the generator that produces its input.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
