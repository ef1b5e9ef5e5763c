"""Skew-safe joins for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses the partitioning. Joining rows to their own aggregate breaks the first condition
and aggregating afterwards breaks the second, so hot keys are handled explicitly here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import (
    estimate_size_bytes,
    union_by_name,
    get_shuffle_partitions,
)
from cohorts.functions.sieve import BloomFilter
from cohorts.workspace import is_materialized, materialize

HOT_KEY_SAMPLE = 0.01
# At most a million keys can each account for this share of the rows.
COMMON_KEY_SHARE = 1e-6


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per join key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    found in a sample of ``rows`` are salted. The sample affects only the partitioning, never the
    result. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If ``rows`` is expensive to
    recompute, pass the upstream ``source`` of its join keys to sample instead.
    """
    table = _materialize_if_large(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    sample_df = (
        (rows if source is None else source).select(*on).sample(HOT_KEY_SAMPLE, seed=0)
    )
    return _salted_join(rows, table, on, how, _count_rows_by_key(sample_df, on))


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join possibly skewed ``rows`` on all columns of ``keys_df``, shuffling few unmatched rows."""
    keys_df = _materialize_if_large(keys_df)
    # The Bloom filter needs matching types, because equal values of different types hash differently.
    if (
        not fits_broadcast(keys_df)
        and rows.select(*keys_df.columns).dtypes == keys_df.dtypes
    ):
        rows = BloomFilter(keys_df).passing(rows)
    return lookup_join(rows, keys_df, keys_df.columns, "semi")


def join_group_aggregate(
    rows: DataFrame, group_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Join each group's aggregate back to its rows. A window would put the whole group in one task.

    Rows with a null grouping key are dropped.
    """
    agg_df = _materialize_if_large(_count_rows_by_key(rows, group_cols, agg_expr))
    if fits_broadcast(agg_df):
        return rows.join(F.broadcast(agg_df.drop("_rows")), list(group_cols))
    return _salted_join(rows, agg_df.drop("_rows"), group_cols, "inner", agg_df)


def filter_by_key_frequency(
    rows: DataFrame, key: str, min_frequency: int, weight_col: str | None = None
) -> DataFrame:
    """Keep rows whose non-null ``key`` has a row count, or ``weight_col`` sum, of at least ``min_frequency``.

    If no broadcastable key list covers most rows, a Bloom filter of the rare keys is used: rows that
    do not match it are kept without a shuffle, and only possible matches are looked up.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts_df = _materialize_if_large(
        _count_rows_by_key(
            rows,
            [key],
            F.coalesce(frequency >= min_frequency, F.lit(False)).alias("_frequent"),
        )
    )
    frequent_df = counts_df.filter("_frequent").drop("_frequent")
    if fits_broadcast(frequent_df.select(key)) or _should_broadcast_common_keys(
        frequent_df
    ):
        return filter_by_key_lists(rows, frequent_df)
    rare_key_filter = BloomFilter(counts_df.filter("NOT _frequent").select(key))
    flagged_df = rare_key_filter.mark(rows.filter(F.col(key).isNotNull()), "_doubtful")
    verified_df = filter_by_key_lists(
        flagged_df.filter("_doubtful"), rare_key_filter.passing(frequent_df)
    )
    return union_by_name([flagged_df.filter("NOT _doubtful"), verified_df]).drop(
        "_doubtful"
    )


def filter_by_key_lists(rows: DataFrame, *key_lists: DataFrame) -> DataFrame:
    """Keep rows whose keys appear in all ``key_lists``, in at most two scans.

    Each list has two columns: a key column of ``rows`` and the approximate row count per key. When a
    list is too large to broadcast, its common keys usually still fit and cover most of the rows.
    Those rows are kept without a shuffle, and only the long tail is shuffled.
    """
    columns, large_key_lists = rows.columns, {}
    for key_list_df in key_lists:
        key = key_list_df.columns[0]
        counts_df = _materialize_if_large(key_list_df.toDF(key, "_rows"))
        if fits_broadcast(counts_df.select(key)):
            rows = rows.join(F.broadcast(counts_df.select(key)), key, "semi")
        else:
            large_key_lists[key] = counts_df

    matched_dfs = []
    common_key_dfs = list(map(_find_common_keys, large_key_lists.values()))
    if common_key_dfs and all(map(fits_broadcast, common_key_dfs)):
        for key, keys_df in zip(large_key_lists, common_key_dfs):
            rows = rows.join(
                F.broadcast(keys_df.withColumn(f"_common_{key}", F.lit(True))),
                key,
                "left",
            )
        is_common = F.expr(
            " AND ".join(f"_common_{key} IS NOT NULL" for key in large_key_lists)
        )
        matched_dfs, rows = [rows.filter(is_common)], rows.filter(~is_common)
    # The tail of a single list has no hot keys, but a row can be in the tail of one list and hot in another.
    skip_salting = matched_dfs and len(large_key_lists) == 1
    for key, counts_df in large_key_lists.items():
        keys_df = counts_df.select(key)
        rows = (
            rows.join(keys_df, key, "semi")
            if skip_salting
            else _salted_join(rows, keys_df, [key], "semi", counts_df)
        )
    return union_by_name(df.select(*columns) for df in [*matched_dfs, rows])


def _materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a seemingly large table to get its real size, as estimates after joins and aggregations are inflated."""
    return (
        table if is_materialized(table) or fits_broadcast(table) else materialize(table)
    )


def _count_rows_by_key(
    rows: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(F.count("*").alias("_rows"), *agg_exprs)


def _share(sizes: DataFrame) -> Column:
    return F.col("_rows") / sizes.agg(F.sum("_rows")).scalar()


def _find_common_keys(sizes: DataFrame) -> DataFrame:
    return materialize(sizes.filter(_share(sizes) >= COMMON_KEY_SHARE).drop("_rows"))


def _should_broadcast_common_keys(sizes: DataFrame) -> bool:
    """Return whether the common keys cover at least half of the rows and can be broadcast."""
    (total_count,) = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()
    (common_count,) = (
        sizes.filter(F.col("_rows") >= total_count * COMMON_KEY_SHARE)
        .agg(F.sum("_rows"))
        .first()
    )
    return 2 * (common_count or 0) >= total_count and fits_broadcast(
        _find_common_keys(sizes)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, sizes: DataFrame
) -> DataFrame:
    hot_keys_df = F.broadcast(materialize(_find_hot_keys(sizes, on)))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", F.xxhash64(*on)).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Salt by input partition ID: it spreads even duplicate rows, and a retried task sends
    # every row to the same shuffle partition as the first attempt.
    salted_df = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find keys with more than one partition's share of the rows. There are fewer such keys than partitions."""
    num_salts = F.ceil(_share(sizes) * get_shuffle_partitions(sizes.sparkSession)).cast(
        "int"
    )
    hot_keys_df = sizes.select(
        F.xxhash64(*on).alias("_key"), num_salts.alias("_salts")
    ).filter("_salts > 1")
    return hot_keys_df.groupBy("_key").agg(F.max("_salts").alias("_salts"))
