"""Top-N selection, random sampling and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohorts.functions.frames import estimate_size_bytes, get_shuffle_partitions
from cohorts.workspace import materialize

SortOrder = Sequence[Column | str]

SALTS = 1000
BYTES_PER_SCAN_TASK = 128 * 2**20


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Use only for groups of bounded size."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(f"{rank} <= {limit}")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1, for groups of any size.

    Spark's window group limit keeps ``limit`` rows per group in each input partition, before the shuffle.
    If even those could be too many for one task, groups are salted and ranked in two stages: per salt,
    then overall. Salting by input partition ID preserves the pre-shuffle limit.
    """
    if not _is_group_limit_sufficient(df, limit):
        salted_df = df.withColumn("_slice", F.spark_partition_id() % SALTS)
        df = rank_within_group(
            salted_df, [*group_cols, "_slice"], order, limit, "_place"
        ).drop("_slice", "_place")
    return rank_within_group(df, group_cols, order, limit, rank)


def top_n_overall(
    df: DataFrame, order: SortOrder, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows of the DataFrame, ranked from 1."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def collect_smallest_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Aggregate each group's ``limit`` smallest values of ``value_col`` into the sorted array ``output_col``."""
    smallest_df = top_n_per_group(
        df.select(*group_cols, value_col), group_cols, [value_col], limit
    )
    return smallest_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(value_col)).alias(output_col)
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the keys and seed to a uniform value in [0, 1) that is independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def draw(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement. ``key`` must be unique."""
    return df.orderBy(uniform(seed, key), key).limit(size)


def with_running_total(
    df: DataFrame, order: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows as ``output_col``. ``order`` must have no ties.

    Rows are range-partitioned and summed in parallel. Only one subtotal per shuffle partition is
    gathered and broadcast. The partitioned data is materialized because the range bounds are sampled
    and would differ between evaluations.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(F.sum(weight).alias("_sum"))
    offsets_df = subtotals_df.selectExpr(
        "_range", "sum(_sum) OVER (ORDER BY _range) - _sum AS _offset"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            output_col,
            F.col("_offset") + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop("_range", "_offset")
    )


def _is_group_limit_sufficient(df: DataFrame, limit: int) -> bool:
    """Return whether the window group limit applies and ``df`` is estimated to have at most ``SALTS`` partitions."""
    spark = df.sparkSession
    uses_group_limit = limit <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return (
        uses_group_limit
        and max(
            get_shuffle_partitions(spark),
            estimate_size_bytes(df) // BYTES_PER_SCAN_TASK,
        )
        <= SALTS
    )
