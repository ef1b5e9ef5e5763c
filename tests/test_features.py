"""Test feature engineering, scaling, behavior groups and PCA."""

import numpy as np
import pytest

from cohorts.operators import behavior, features, tallies
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.operators.pca import PrincipalComponents
from cohorts.operators.scaling import ClusterModel, InvalidModelError, Scaler
from cohorts.plans import features as jobs
from cohorts.plans import features_sql, log_sql, matrix_sql
from cohorts.plans.study import FullStudy
from tests import awkward_data
from tests.brute_force import as_points, scaled_vectors
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_listen,
    rows,
    table,
    write_inputs,
)

SECONDS_PER_DAY = 86_400


def test_listening_features_for_single_user(spark):
    last_offset = 100 * SECONDS_PER_DAY - 1
    listens = [
        make_listen("u", "A", "Intro"),
        make_listen("u", "A", "Intro"),
        make_listen("u", "A", None),
        make_listen("u", "B", "Intro", last_offset),
    ]
    result_df = features.listening_features(
        tallies.aggregate_by_name(
            tallies.from_listens(table(spark, "listens", listens)), 1
        ),
        1,
    )
    assert rows(result_df) == [
        ("u", 4, 2, 1, 0.5, 0.25, 99, at(), at(last_offset), 0.04, 0.75)
    ]


def test_aggregate_by_name_emits_each_metric_once(spark):
    listens = [
        make_listen("u", "A", "Intro", 1),
        make_listen("u", "A", None, 2),
        make_listen("u", "B", "Intro", 3),
    ]
    assert_rows(
        tallies.aggregate_by_name(
            tallies.from_listens(table(spark, "listens", listens)), 1
        ),
        [
            ("u", "A", None, 2, None, None),
            ("u", "B", None, 1, None, None),
            ("u", None, "Intro", None, None, None),
            ("u", None, None, None, at(1), at(3)),
        ],
    )


def test_listening_features_prune_unused_columns(spark, small_data, capsys):
    jobs.listening_features(spark, small_data).explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sorted(line.count(",") + 1 for line in read_schemas) == [1, 4]


@pytest.mark.parametrize(
    "listens", [awkward_data.tables()["listens"], []], ids=["awkward", "empty"]
)
def test_study_features_play_counts_and_statistics_match_reference_sql(
    spark, either_join, tmp_path, listens
):
    data_dir = write_inputs(spark, tmp_path, listens=listens)
    study = FullStudy(spark, data_dir)
    assert_matches_sql(
        study.listening_features, features_sql.LISTENING_FEATURES, data_dir
    )
    assert_matches_sql(study.play_counts, matrix_sql.PLAY_COUNTS, data_dir)
    assert_matches_sql(study.statistics, log_sql.DATASET_STATISTICS, data_dir)


def test_imputes_missing_ages_with_median_of_input_users(spark):
    users_df = table(spark, "userid string", [(userid,) for userid in "abcd"])
    profiles = [
        ("a", "m", 20.0),
        ("a", "m", 20.0),
        ("b", "F", 25.0),
        ("c", "f", float("nan")),
        ("other", "m", 90.0),
    ]
    result_df = features.add_demographics(
        users_df, table(spark, "userid string, gender string, age double", profiles)
    )
    assert rows(result_df) == [
        ("a", 20.0, 1, 0),
        ("b", 25.0, 0, 0),
        ("c", 22.5, 0, 1),
        ("d", 22.5, 0, 0),
    ]


def test_age_stays_null_when_all_ages_are_missing(spark):
    result_df = features.add_demographics(
        table(spark, "userid string", [("a",)]), table(spark, "profiles", [])
    )
    assert rows(result_df) == [("a", None, 0, 0)]


@pytest.mark.parametrize(
    ("method", "scaled"),
    [("standard", [-(1.5**0.5), 0.0, 1.5**0.5]), ("minmax", [0.0, 0.5, 1.0])],
)
def test_scaler_skips_strings_and_zeroes_constant_and_null_columns(
    spark, method, scaled
):
    users = [(f"u{x}", x, 0.1, None) for x in range(3)]
    input_df = table(spark, "userid string, x int, same double, absent double", users)
    expected = [(f"u{x}", scaled[x], 0.0, 0.0) for x in range(3)]
    assert_rows(Scaler.fit(input_df, method=method).transform(input_df), expected)


def test_rejects_unknown_scaling_method(spark):
    with pytest.raises(ValueError, match="unknown scaling method"):
        Scaler.fit(spark.range(1), method="robust")


def test_reloaded_scaler_reproduces_scaled_features(spark, small_data, store, options):
    scaled_df = jobs.minmax_scaled_features(spark, small_data, options)
    scaler = Scaler.from_table(store.read("minmax_scaler"), NUMERIC_FEATURES)
    assert_rows(
        scaler.transform(jobs.user_features(spark, small_data)), scaled_df, tolerance=0
    )


@pytest.mark.parametrize(
    ("second_row", "complaint"),
    [
        (("other", 0.0, 1.0, [1.0, 2.0]), "lacks the features y"),
        (("x", 0.0, 1.0, [1.0, 2.0]), "lacks the features y"),
        (("y", 0.0, 1.0, [1.0]), "uneven"),
        (("y", float("nan"), 1.0, [1.0, 2.0]), "non-finite figure in scaler_mean"),
        (("y", 0.0, 1.0, [1.0, float("inf")]), "non-finite figure in centers"),
        (("y", 0.0, 1.0, [1.0, None]), "non-finite figure in centers"),
    ],
)
def test_rejects_invalid_model(spark, second_row, complaint):
    with pytest.raises(InvalidModelError, match=complaint):
        ClusterModel.from_table(
            table(spark, "saved_model", [("x", 0.0, 1.0, [1.0, 2.0]), second_row]),
            ["x", "y"],
        )


def test_users_at_both_thresholds_are_classified_as_high(spark):
    identical_users_df = table(
        spark, "total_plays bigint, artist_diversity double", [(30, 0.1)] * 4
    )
    classified_df = behavior.classify(
        identical_users_df, behavior.compute_thresholds(identical_users_df)
    )
    assert rows(classified_df.select("behavior_group")) == [("Power Explorers",)] * 4


def test_approximate_thresholds_are_close_to_exact_quantiles(spark, medium_data):
    pdf = jobs.behavior_groups_approx(spark, medium_data).toPandas()
    for metric, column in {
        "plays": "total_plays",
        "diversity": "artist_diversity",
    }.items():
        for level, quantile in {"low": 0.33, "high": 0.66}.items():
            (threshold,) = set(pdf[f"{metric}_{level}"])
            assert (
                (pdf[column] < threshold).mean() - 0.01
                <= quantile
                <= (pdf[column] <= threshold).mean() + 0.01
            )


@pytest.mark.parametrize("columns", [None, "userid string", "behavior_group string"])
def test_behavior_group_defaults_to_na_when_table_is_missing_or_invalid(spark, columns):
    groups_df = columns and table(spark, columns, [("u",)])
    assert rows(
        behavior.with_behavior_group(table(spark, "userid string", [("u",)]), groups_df)
    ) == [("u", "N/A")]


def test_pca_components_and_projection_match_svd(spark, medium_data):
    vectors = scaled_vectors(medium_data)
    _, singular_values, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = np.array([axis * np.sign(axis[abs(axis).argmax()]) for axis in axes[:2]])
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (i + 1, NUMERIC_FEATURES[j], loading, variance_ratios[i])
        for (i, j), loading in np.ndenumerate(axes)
    ]
    assert_rows(jobs.pca_components(spark, medium_data), expected)

    projection_pdf = (
        jobs.pca_projection(spark, medium_data).toPandas().sort_values("userid")
    )
    np.testing.assert_allclose(
        projection_pdf[["pc1", "pc2"]], vectors @ axes.T, atol=1e-9
    )
    assert 0 < projection_pdf.kmeans_cluster.isna().sum() < len(projection_pdf)


def test_pca_breaks_sign_ties_by_first_feature(spark):
    pca = PrincipalComponents.fit(
        as_points(spark, [[1, -1], [-1, 1], [3, -3]]), ["x", "y"], count=1
    )
    np.testing.assert_allclose(pca.components, [[0.5**0.5, -(0.5**0.5)]])


def test_pca_returns_no_components_for_zero_variance(spark):
    points_df = as_points(spark, np.zeros((2, 2)))
    pca = PrincipalComponents.fit(points_df, ["x", "y"])
    assert pca.loadings(spark).isEmpty()
    assert rows(pca.project(points_df).select("pc1", "pc2")) == [(0.0, 0.0)] * 2
