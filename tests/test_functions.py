"""Tests for shared helpers: text normalization, skew-safe joins and ranking, quantiles, substrings and batch sums."""

import random
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohorts import workspace
from cohorts.functions import joins, passes, quantiles, ranking, substrings, text
from cohorts.functions.frames import collect_bounded
from cohorts.functions.joins import (
    join_group_aggregate,
    filter_by_key_frequency,
    semi_join,
    lookup_join,
)
from cohorts.functions.ranking import draw, with_running_total, top_n_per_group
from cohorts.functions.substrings import match_terms
from cohorts.functions.threads import run_concurrently, once
from cohorts.functions.vectors import mean_and_covariance, with_nearest_center
from tests.brute_force import as_points
from tests.support import NO_BROADCAST, assert_rows, rows, settings, table


def apply_column_function(spark, function, values, data_type="string"):
    input_df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [value for _, value in rows(input_df.select("place", function("value")))]


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.fixture
def half_copies(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, 40_000, 1, 16).selectExpr("if(id % 2 = 0, 0, id) AS key")


def test_strip_removes_only_unicode_whitespace(spark):
    values = [" a b　", "\t\n", "​x", None]
    assert apply_column_function(spark, text.strip, values) == ["a b", "", "​x", None]


def test_slug(spark):
    values = ["  Ann--Marie! ", "?!", "Éa éx", "ΟΔΟΣ", "__½ 猫__"]
    assert apply_column_function(spark, text.slug, values) == [
        "ann_marie",
        "group",
        "éa_e_x",
        "οδοσ",
        "½_猫",
    ]


def test_format_decimal_matches_python_rounding(spark):
    values = [71974.75, 0.03125, 0.00005, -0.00001, 1234567.89995]
    formatted = apply_column_function(
        spark, lambda value: text.format_decimal(value, 4), [*values, None], "double"
    )
    assert formatted == [*(f"{value:.4f}" for value in values), "nan"]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, either_join, how):
    left = spark.range(0, 9000, 1, 5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    right = spark.range(3000).selectExpr("id DIV 2 AS key", "id AS value")
    assert_rows(lookup_join(left, right, ["key"], how), left.join(right, ["key"], how))


def test_lookup_join_reuses_materialized_table(spark):
    materialized_df = workspace.materialize(spark.range(10))
    with settings(spark, NO_BROADCAST):
        assert set(materialized_df.inputFiles()) <= set(
            lookup_join(spark.range(5), materialized_df, ["id"]).inputFiles()
        )


def test_semi_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    join_spy = Mock(wraps=lookup_join)
    monkeypatch.setattr(joins, "lookup_join", join_spy)
    keys = spark.range(0, 40_000, 40)
    with settings(spark, NO_BROADCAST):
        assert_rows(semi_join(spark.range(40_000), keys), keys)
        assert join_spy.call_args.args[0].count() < 3000
        assert_rows(
            semi_join(spark.range(40_000), keys.selectExpr("int(id) AS id")), keys
        )


def test_joins_spread_hot_key_across_partitions(spark, half_copies):
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        keys = spark.range(40_000).toDF("key")
        assert largest_partition_share(half_copies.join(keys, "key")) > 0.5
        assert largest_partition_share(lookup_join(half_copies, keys, ["key"])) < 0.35
        assert (
            largest_partition_share(filter_by_key_frequency(half_copies, "key", 1))
            < 0.35
        )


def test_hot_keys_skip_shuffle_when_full_key_set_exceeds_broadcast_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "COMMON_KEY_SHARE", 0.01)
    key_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN md5(string(id DIV 8)) WHEN 2 THEN string(id) END AS key"
    input_df = workspace.materialize(spark.range(40_000).selectExpr("id", key_expr))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered_df = filter_by_key_frequency(input_df, "key", 2)
        filtered_df.explain()
        assert_rows(filtered_df, input_df.filter("id % 4 < 2"))
    plan = capsys.readouterr().out
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


@pytest.mark.parametrize(("words", "most_moved"), [(2**19, 0.05), (1, 1)])
def test_frequent_keys_stay_in_their_partitions_without_broadcast(
    spark, monkeypatch, words, most_moved
):
    monkeypatch.setattr("cohorts.functions.sieve.MAX_WORDS", words)
    key_expr = "CASE WHEN id < 30000 THEN id % 5000 WHEN id < 39000 THEN id END AS key"
    input_df = spark.range(0, 40_000, 1, 4).selectExpr("id", key_expr)
    with settings(spark, NO_BROADCAST):
        actual = rows(
            filter_by_key_frequency(input_df, "key", 2).select(
                "id", F.spark_partition_id()
            )
        )
    assert [row_id for row_id, _ in actual] == list(range(30_000))
    assert sum(
        partition_id != row_id // 10_000 for row_id, partition_id in actual
    ) <= most_moved * len(actual)


def test_group_helpers_drop_null_keys(spark, either_join):
    input_df = table(spark, "key string", [("a",), ("a",), ("b",), (None,), (None,)])
    assert rows(filter_by_key_frequency(input_df, "key", 2)) == [("a",), ("a",)]
    assert rows(join_group_aggregate(input_df, ["key"], F.count("*").alias("n"))) == [
        ("a", 2),
        ("a", 2),
        ("b", 1),
    ]


@pytest.mark.parametrize("salts", [3, 1000])
def test_top_n_per_group_counts_duplicates_and_limits_before_shuffle(
    spark, half_copies, capsys, monkeypatch, salts
):
    monkeypatch.setattr(ranking, "SALTS", salts)
    top_df = top_n_per_group(
        half_copies.selectExpr("key % 2 AS odd", "key"), ["odd"], [F.desc("key")], 2
    )
    assert rows(top_df) == [(0, 0, 1), (0, 0, 2), (1, 39_997, 2), (1, 39_999, 1)]
    top_df.explain()
    plan = capsys.readouterr().out
    assert "2, Partial" in plan
    assert ("_slice" in plan) == (salts == 3)


def test_top_n_per_group_uses_salting_above_window_group_limit_threshold(
    spark, half_copies, capsys
):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1000"}):
        top_df = top_n_per_group(half_copies, ["key"], ["key"], 1500)
        assert top_df.count() == 20_000 + 1500
        top_df.explain()
    assert "_slice" in capsys.readouterr().out


def test_running_total_spans_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_total(
            spark.range(500).repartition(4), ["id"], F.col("id"), "earlier"
        )
        assert rows(totals) == [(row_id, sum(range(row_id))) for row_id in range(500)]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    ids = spark.range(10_000).selectExpr("format_string('u%05d', id) AS id")
    sample = rows(draw(ids, "id", 1000, seed=1))
    assert (
        sample
        == rows(draw(ids.repartition(7), "id", 1000, seed=1))
        != rows(draw(ids, "id", 1000, seed=2))
    )
    assert all(
        60 < count < 140
        for count in Counter(user_id[2] for (user_id,) in sample).values()
    )


@pytest.mark.parametrize("small_histogram", [0, 1000])
def test_exact_quantiles(spark, monkeypatch, small_histogram):
    monkeypatch.setattr(quantiles, "SMALL_HISTOGRAM", small_histogram)
    rng = np.random.default_rng(1)
    continuous = rng.normal(size=400)
    tied = rng.integers(3, size=400)
    input_df = table(
        spark,
        "smooth double, absent double, tied bigint",
        zip(continuous, [None] * 400, tied),
    )
    probabilities = [0, 0.33, 0.5, 1]
    actual = quantiles.exact_quantiles(input_df, input_df.columns, probabilities)
    assert actual["smooth"] == pytest.approx(
        np.quantile(continuous, probabilities), abs=1e-14
    )
    assert actual["tied"] == np.quantile(tied, probabilities).tolist()
    assert actual["absent"] == [None] * 4


@pytest.mark.parametrize("shard_characters", [150, 10**6])
def test_match_terms_matches_brute_force(
    spark, either_join, monkeypatch, shard_characters
):
    monkeypatch.setattr(substrings, "SHARD_CHARACTERS", shard_characters)
    rng = random.Random(3)

    def make_word(length_bound):
        return "".join(rng.choices("ab🎵", [5, 5, 1], k=rng.randrange(length_bound)))

    texts = [(make_word(30), make_word(5)) for _ in range(80)] + [
        (None, "ab"),
        (None, None),
        ("b" * 5000 + "%end", ""),
    ] * 2
    terms = {make_word(13) for _ in range(200)} | {"%end", "_", "b" * 3000}
    actual = match_terms(
        table(spark, "a string, b string", texts),
        [F.col("a"), F.col("b")],
        table(spark, "term string", [(term,) for term in [*terms, *terms, None]]),
    )
    expected = [
        (*pair, term)
        for pair in texts
        for term in terms - {""}
        if any(term in (text or "") for text in pair)
    ]
    assert_rows(actual, expected)


def test_nearest_center_breaks_ties_by_lowest_index(spark):
    centers = np.array([[5.0, 5.0], [1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]])
    actual = with_nearest_center(
        as_points(spark, [[0, 0], [-1, 3], [2, 0]]).drop("cluster"), centers
    )
    assert [row[1:] for row in rows(actual.drop("vector"))] == [
        (1, 1.0),
        (2, 3.0),
        (1, 1.0),
    ]


def test_mean_and_covariance(spark):
    vectors = np.random.default_rng(2).normal(1, 2, size=(50, 3))
    mean, covariance = mean_and_covariance(as_points(spark, vectors), 3)
    np.testing.assert_allclose(mean, vectors.mean(axis=0))
    np.testing.assert_allclose(covariance, np.cov(vectors.T, bias=True))


@pytest.mark.parametrize("tasks", [None, 8])
def test_sum_batches_includes_all_batches_and_partitions(spark, tasks):
    vectors = np.arange(10.0).reshape(5, 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        points = as_points(spark, vectors).repartition(8, F.expr("vector[0] < 5"))
        assert passes.sum_batches(
            points, lambda batch: batch.sum(axis=0), tasks
        ).tolist() == [20, 25]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_once_shares_cached_value_across_threads(spark):
    class SlowComputation:
        @once
        def value(self):
            time.sleep(0.05)
            return object()

    computation = SlowComputation()
    assert len(set(run_concurrently(spark, *[lambda: computation.value] * 4))) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_space_removes_only_its_own_tables(spark):
    def check_files_exist(df):
        return [Path(urlparse(uri).path).exists() for uri in df.inputFiles()]

    outer_df = workspace.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), workspace.scratch_space():
        (scratch_df,) = run_concurrently(spark, lambda: workspace.materialize(outer_df))
        assert all(check_files_exist(scratch_df))
        raise ZeroDivisionError
    assert all(check_files_exist(outer_df)) and not any(check_files_exist(scratch_df))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
