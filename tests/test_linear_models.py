"""Tests for least-squares models, using NumPy's solution on the same rows as a reference."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.models.base import Dataset
from scoreloom.models.linear import LeastSquares
from scoreloom.operators.feature_set import FeatureSet, Signature
from scoreloom.presets import LAB_FEATURE_COLUMNS, USER_STATS
from scoreloom.queries import feature_store
from scoreloom.sources import synthetic
from scoreloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import build_churn_matrix, column, is_number, labelled
from tests.comparison import run_sql
from tests.helpers import create_df, collect_sorted_rows


def fit(samples_df, feature_columns):
    return LeastSquares().fit(
        Dataset.of(
            samples_df, "sample_id", "target", Signature.of_columns(feature_columns)
        )
    )


def test_recovers_known_weights_across_multiple_tasks_and_batches(spark):
    model = fit(
        synthetic.generate_regression_samples(spark, 300_000), LAB_FEATURE_COLUMNS
    )
    assert (model.intercept, *model.weights) == pytest.approx(
        (0, *synthetic.SAMPLE_WEIGHTS), abs=0.005
    )


def test_handles_constant_collinear_and_large_offset_features(spark):
    samples_df = synthetic.generate_regression_samples(
        spark, 500, (4.0, 1.0), noise=0
    ).withColumns(
        {
            "copy": F.col("feature_0"),
            "constant": F.lit(0.1),
            "far_off": F.col("feature_1") + 1e8,
        }
    )
    model = fit(samples_df, ["feature_0", "copy", "constant", "far_off"])
    assert (
        model.weights == pytest.approx((2, 2, 0, 1), abs=1e-7) and model.weights[2] == 0
    )


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    samples_df = create_df(
        spark, "sample_id int, x double, target double", [(1, 2.0, 7.0)]
    )
    assert fit(samples_df, ["x"]).coefficients == {"intercept": 7, "x": 0}
    with pytest.raises(MissingDataError):
        fit(samples_df.where("x < 0"), ["x"])


def test_fits_with_only_categorical_features(spark):
    houses_df = create_df(
        spark,
        "id int, town string, price int",
        [(1, "a", 10), (2, "b", 30), (3, "b", 50)],
    )
    model = LeastSquares().fit(
        Dataset.whole(houses_df, FeatureSet.by_types(houses_df, "id", "price"))
    )
    assert column(
        collect_sorted_rows(model.score(houses_df, "estimate")), "estimate"
    ) == pytest.approx([10, 40, 40])


def test_point_in_time_model_matches_reference_fit_on_joined_purchases(spark, any_dir):
    purchases_sql = f"""
        SELECT DISTINCT * FROM ({feature_store.POINT_IN_TIME_JOIN_SQL})
        JOIN user_activity USING (activity_id, user_id, ts) WHERE activity_type = 'purchase'"""
    required_columns = ["amount", *USER_STATS.features]
    rows = [
        row
        for row in run_sql(purchases_sql, any_dir).to_pylist()
        if all(is_number(row[name]) for name in required_columns)
    ]
    feature_matrix = np.column_stack(
        [column(rows, name) for name in USER_STATS.features]
    )
    actual_terms = feature_store.point_in_time_model(spark, any_dir).collect()
    assert [(row.term, row.n_rows) for row in actual_terms] == [
        (term, len(rows)) for term in ["intercept", *required_columns[1:]]
    ]
    np.testing.assert_allclose(
        column(actual_terms, "coefficient"),
        brute_force.fit_least_squares(feature_matrix, column(rows, "amount")),
    )
