from __future__ import annotations

import math
from bisect import bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scoreloom.functions import dates
from scoreloom.functions.arrays import count_less_or_equal, one_hot_slices
from scoreloom.functions.behaviour import behaviour_columns
from scoreloom.functions.draws import KeyedRandom
from scoreloom.functions.ids import format_id
from scoreloom.functions.numeric import (
    as_float32,
    clip,
    finite_or_null,
    logistic,
    smoothed_ratio,
    weighted_sum,
)
from scoreloom.functions.risk import (
    HIGH,
    LOW,
    MEDIUM,
    is_high_risk,
    unbounded_risk_band,
    risk_band,
)
from scoreloom.presets import BASELINE_WEIGHTS
from tests.helpers import evaluate_expression, create_table_df
from tests.odd_tables import CUSTOMER, MISSING_VALUES

SCORES = [-0.1, 0.0, 0.3, 0.7, 1.0, 1.1]


def test_risk_band_uses_right_closed_intervals(spark):
    bands = evaluate_expression(
        spark, risk_band("x"), "double", SCORES + MISSING_VALUES
    )
    assert bands == [None, None, LOW, MEDIUM, HIGH, None] + [None] * 4


def test_unbounded_risk_band_uses_left_closed_intervals(spark):
    bands = evaluate_expression(
        spark, unbounded_risk_band("x"), "double", SCORES + MISSING_VALUES
    )
    assert bands == [LOW, LOW, MEDIUM, HIGH, HIGH, HIGH] + [None] * 4


def test_only_finite_scores_above_threshold_are_high_risk(spark):
    high_risk_flags = evaluate_expression(
        spark, is_high_risk("x"), "double", [0.7, 0.71, 1.1, math.nan, math.inf]
    )
    assert high_risk_flags == [False, True, True, False, False]


def test_non_finite_values_become_null(spark):
    assert evaluate_expression(
        spark, finite_or_null("x"), "double", [*MISSING_VALUES, 1e308]
    ) == [None] * 4 + [1e308]


def test_as_float32_maps_overflow_and_missing_values_to_zero(spark):
    assert evaluate_expression(
        spark, as_float32("x"), "double", [1e39, -1e39, 0.5, *MISSING_VALUES]
    ) == [0, 0, 0.5, 0, 0, 0, 0]


def test_clip_preserves_null_and_nan(spark):
    *clipped, nan = evaluate_expression(
        spark, clip("x", 0, 1), "double", [-1.0, 0.5, math.inf, None, math.nan]
    )
    assert clipped == [0, 0.5, 1, None] and math.isnan(nan)


def test_smoothed_ratio_handles_zero_divisor_and_max_bigint(spark):
    assert evaluate_expression(
        spark, smoothed_ratio(F.lit(1.0), "x"), "bigint", [-1, 3, 2**63 - 1]
    ) == [None, 0.25, 2.0**-63]


def test_logistic_is_bounded(spark):
    assert evaluate_expression(spark, logistic("x"), "double", [-1e18, 0.0, 1e18]) == [
        0,
        0.5,
        1,
    ]


def test_computes_features_and_baseline_score_for_typical_customer(spark):
    columns = {**behaviour_columns(), "logit": weighted_sum(BASELINE_WEIGHTS)}
    features_df = (
        create_table_df(spark, "customer_days", [CUSTOMER])
        .withColumns(columns)
        .select(*columns, logistic("logit"))
    )
    assert tuple(features_df.first()) == pytest.approx(
        (46.153846, 300, 4.4, 0, 0, -3.165, 0.040504), abs=1e-6
    )


def test_week_starts_on_monday(spark):
    days = [datetime(2024, 1, 1), datetime(2024, 1, 6), datetime(2024, 1, 7), None]
    assert evaluate_expression(
        spark, dates.calendar_columns("x")["day_of_week"], "timestamp_ntz", days
    ) == [0, 5, 6, None]
    assert evaluate_expression(spark, dates.is_weekend("x"), "timestamp_ntz", days) == [
        0,
        1,
        1,
        0,
    ]


def test_business_hours_include_9am_and_exclude_6pm(spark):
    timestamps = [
        datetime(2024, 1, 6, *time) for time in [(8, 59), (9, 0), (17, 59), (18, 0)]
    ]
    assert evaluate_expression(
        spark, dates.is_business_hours("x"), "timestamp_ntz", timestamps
    ) == [0, 1, 1, 0]


def test_parse_time_applies_offset_in_wall_clock_time(spark):
    timestamps = evaluate_expression(
        spark,
        dates.parse_time("x", F.lit(9000)),
        "string",
        ["2025-03-09", "2025-02-30"],
    )
    assert timestamps == [datetime(2025, 3, 9, 2, 30), None]


def test_format_id_zero_pads_without_truncating(spark):
    assert evaluate_expression(
        spark, format_id("CUST_", "x"), "bigint", [7, 1234567]
    ) == ["CUST_000007", "CUST_1234567"]


@pytest.mark.parametrize(
    "values", [[], [3], [1, 3], [1, 3, 3, 5], [0, 1, 2, 3, 4, 5, 6]]
)
def test_binary_search_matches_bisect(spark, values):
    search_expr = count_less_or_equal(
        F.lit(values).cast("array<int>"), len(values), F.col("x")
    )
    assert evaluate_expression(spark, search_expr, "int", list(range(-1, 8))) == [
        bisect_right(values, x) for x in range(-1, 8)
    ]


def test_one_hot_slices_sets_only_selected_element(spark):
    one_hot_expr = F.concat(
        *one_hot_slices(F.lit([0, 0, 0]), F.lit([1, 2, 3]), F.col("x"))
    )
    assert evaluate_expression(spark, one_hot_expr, "int", [0, 1, 2, 3]) == [
        [0, 0, 0],
        [1, 0, 0],
        [0, 2, 0],
        [0, 0, 3],
    ]


def test_keyed_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = KeyedRandom("id")
    distributions = {
        "uniform": (rng.uniform("a"), 0.5, 12**-0.5),
        "normal": (rng.normal("b", 3, 2), 3, 2),
        "exponential": (rng.exponential("c", 4), 4, 4),
        "poisson": (rng.poisson("d", 9), 9, 3),
        "choice": (
            (rng.choice("e", {"x": 0.2, "y": 0.5, "z": 0.3}) == "y").cast("int"),
            0.5,
            0.5,
        ),
    }
    samples_df = spark.range(200_000).withColumns(
        {name: expr for name, (expr, _, _) in distributions.items()}
    )
    for name, (_, mean, stddev) in distributions.items():
        assert tuple(
            samples_df.agg(F.avg(name), F.stddev(name)).first()
        ) == pytest.approx((mean, stddev), rel=0.015)
    for other_uniform in (rng.uniform("b"), KeyedRandom("id", seed=43).uniform("a")):
        assert abs(samples_df.agg(F.corr("uniform", other_uniform)).first()[0]) < 0.01
