"""Tests for query plans, task retries and scratch data locations."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from scoreloom.errors import ScoreloomError
from scoreloom.models.base import Dataset
from scoreloom.models.linear import LeastSquares
from scoreloom.operators import asof
from scoreloom.operators.reports import paginate_high_risk_customers
from scoreloom.operators.sampling import exact_split
from scoreloom.operators.scaling import apply_scalers, fit_scalers
from scoreloom.presets import CHURN, LAB_NUMERIC
from scoreloom.queries import (
    feature_store,
    monitoring,
    preparation,
    requests,
    row_features,
    tracking,
)
from scoreloom.session import new_scratch_path, get_shared_dir
from scoreloom.sources import synthetic
from scoreloom.sources.tables import read_deduplicated, read_table
from scoreloom.sources.usage_lines import parse_lines
from tests.helpers import get_query_plan


def count_shuffles(df) -> int:
    return get_query_plan(df).count(") Exchange")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (row_features.behaviour_features, 0),
        (preparation.one_hot_frozen_levels, 0),
        (preparation.impute_median, 0),
        (preparation.standardize_batch, 0),
        (preparation.prepare_like_training, 0),
        (requests.flatten_request_records, 1),
        (monitoring.prediction_provenance, 1),
        (monitoring.risk_distribution, 2),
        (feature_store.point_in_time_join, 2),
        (feature_store.rolling_user_features, 2),
    ],
)
def test_plans_avoid_extra_shuffles_python_udfs_and_cross_joins(
    spark, odd_dir, query, expected
):
    result_df = query(spark, odd_dir)
    assert count_shuffles(result_df) <= expected
    assert not any(
        node in get_query_plan(result_df)
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [(feature_store.point_in_time_join, 4), (feature_store.rolling_user_features, 5)],
)
def test_large_input_is_partitioned_by_user_and_time_slice(
    spark, odd_dir, small_shares, monkeypatch, query, expected
):
    monkeypatch.setattr(asof, "INLINE_HISTORY_ROWS", 0)
    result_df = query(spark, odd_dir)
    user_partitionings = re.findall(
        r"hashpartitioning\(user_id[^)]*\)", get_query_plan(result_df)
    )
    # Only the slice aggregates (one row per slice) are partitioned by user_id alone.
    assert (
        sorted("_slice" in keys for keys in user_partitionings) == [False, True]
        and count_shuffles(result_df) <= expected
    )


def test_splitting_and_scaling_do_not_shuffle_records(spark, odd_dir):
    records_df = CHURN.derive(read_table(spark, odd_dir, "customer_days"))
    split_df = exact_split(records_df, CHURN.key, by=["ds"])
    assert (
        count_shuffles(
            apply_scalers(
                split_df, fit_scalers(records_df, CHURN, ["ds"]), CHURN, ["ds"]
            )
        )
        == 0
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    assert "ReadSchema: struct<record_id:bigint>" in get_query_plan(
        preparation.stable_fraction_split(spark, odd_dir)
    )
    assert "GreaterThan(churn_probability,0.7)" in get_query_plan(
        monitoring.top_risk_alerts(spark, odd_dir)
    )


@pytest.mark.parametrize("query", [monitoring.top_risk_alerts, tracking.recent_runs])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, odd_dir, query):
    plan_lines = get_query_plan(query(spark, odd_dir)).splitlines()
    assert any(
        "row_number()" in line and line.endswith("Partial") for line in plan_lines
    )


def test_plans_parse_csv_and_json_only_once(spark, odd_dir):
    parsed_df = parse_lines(read_table(spark, odd_dir, "usage_csv_lines"))
    assert (
        get_query_plan(parsed_df.where("category IS NOT NULL AND value > 0")).count(
            "RLIKE"
        )
        == 1
    )
    assert (
        get_query_plan(requests.flatten_request_records(spark, odd_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_high_risk_customer_pages_respect_size_limit(spark, data_dir):
    pages_df = paginate_high_risk_customers(
        read_deduplicated(spark, data_dir, "prediction_log"), page_ids=8
    )
    assert pages_df.agg(F.max(F.size("high_risk_customers"))).first()[0] <= 8


def test_fit_is_unaffected_by_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    def fit_coefficients(df):
        return (
            LeastSquares().fit(Dataset.with_split(df, LAB_NUMERIC).train).coefficients
        )

    samples_df = synthetic.generate_regression_samples(
        spark, 2_000, (1.0, 2.0, 3.0, 4.0, 5.0), noise=1
    )
    assert fit_coefficients(
        samples_df.mapInArrow(fail_first_attempt, samples_df.schema)
    ) == pytest.approx(fit_coefficients(samples_df), abs=1e-12)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ScoreloomError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
