from __future__ import annotations

import math
from datetime import date
from itertools import groupby

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from scoreloom.models.linear import LinearModel
from scoreloom.operators import encoding
from scoreloom.operators.cleaning import float32_features
from scoreloom.operators.feature_set import FeatureSet
from scoreloom.operators.sampling import exact_split, stable_split
from scoreloom.operators.scaling import apply_scalers, fit_scalers, scaler_to_signature
from scoreloom.presets import (
    CHURN,
    LAB_FEATURE_COLUMNS,
    NON_TEXT_INPUTS,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
)
from scoreloom.queries import intake, preparation
from scoreloom.session import checkpoint
from scoreloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import column, read_rows
from tests.helpers import get_query_plan, collect_sorted_rows

FIRST = date(2025, 3, 7)
SINGLE = date(2025, 3, 8)
LAST = date(2025, 4, 1)


def held_out(df) -> set:
    return {row[0] for row in df.where("split = 'test'").collect()}


def test_daily_preparation_matches_brute_force(spark, any_dir):
    result = {
        row.record_id: row
        for row in preparation.daily_preparation(spark, any_dir).collect()
    }
    records = sorted(read_rows(any_dir, "customer_days"), key=lambda row: row["ds"])
    assert len(result) == len(records)
    for day, group in groupby(records, key=lambda row: row["ds"]):
        rows = list(group)
        actual = [result[row["record_id"]] for row in rows]
        expected = brute_force.standardize(brute_force.build_churn_matrix(rows)[1])
        np.testing.assert_allclose(
            column(actual, "features"), expected, rtol=0, atol=1e-10
        )
        np.testing.assert_equal(
            [row.churn_probability for row in actual],
            [row["churn_probability"] for row in rows],
        )
        assert sum(column(actual, "split") == "test") == math.ceil(len(rows) / 5)
        assert set(column(actual, "ds")) == {day}


def test_exact_split_holds_out_20_percent_per_group(spark):
    sizes = [1, 2, 5, 6, 15, 1001, 100_003]
    df = spark.range(1).select(F.explode(F.lit(sizes)).alias("size"))
    df = df.select("size", F.explode(F.sequence(F.lit(1), "size")).alias("n"))
    split_df = exact_split(
        df.withColumn("key", F.concat_ws("/", "size", "n")), "key", by=["size"]
    )
    counts = split_df.groupBy("size").agg(
        F.count_if(F.col("split") == "test"), F.count_if(F.col("split") == "train")
    )
    assert collect_sorted_rows(counts) == [
        (size, math.ceil(size / 5), size * 4 // 5) for size in sizes
    ]


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    test_ids = held_out(exact_split(spark.range(5_000), "id"))
    assert (
        held_out(exact_split(spark.range(4_999, -1, -1).repartition(7), "id"))
        == test_ids
    )
    assert len(held_out(exact_split(spark.range(5_000), "id", seed=1)) & test_ids) < 300


def test_exact_split_raises_when_duplicate_keys_prevent_exact_count(spark):
    with pytest.raises(PySparkException, match="unique values of key"):
        exact_split(spark.range(5_000).withColumn("key", F.lit(1)), "key")


def test_exact_split_handles_empty_input(spark):
    assert exact_split(spark.range(0), "id").collect() == []


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    test_ids = held_out(stable_split(spark.range(3_000), "id"))
    assert held_out(stable_split(spark.range(1_000), "id")) == {
        key for key in test_ids if key < 1_000
    }


@pytest.mark.parametrize(
    "query", [preparation.train_test_split, preparation.stable_fraction_split]
)
def test_splits_are_uniform_across_id_ranges(spark, data_dir, query):
    is_test = column(collect_sorted_rows(query(spark, data_dir)), "split") == "test"
    assert len(is_test) == len(read_rows(data_dir, "customer_days"))
    for chunk in [is_test, *np.array_split(is_test, 25)]:
        assert abs(chunk.mean() - 0.2) < 2 / math.sqrt(len(chunk))


def test_scaler_is_fit_on_training_rows_only(spark, any_dir):
    result = collect_sorted_rows(preparation.scale_on_train_only(spark, any_dir))
    samples = read_rows(any_dir, "lab_samples")
    raw = np.array(
        [
            [brute_force.to_float_or_zero(row[name]) for name in LAB_FEATURE_COLUMNS]
            for row in samples
        ]
    )
    is_train = column(result, "split") == "train"
    assert sum(~is_train) == math.ceil(len(samples) / 5)
    np.testing.assert_allclose(
        [row[2:] for row in result],
        brute_force.standardize(raw, raw[is_train]),
        atol=1e-10,
    )


def test_approx_median_imputation_is_within_rank_error_bounds(spark, any_dir):
    result = collect_sorted_rows(preparation.approx_median_impute(spark, any_dir))
    records = read_rows(any_dir, "customer_days")
    missing_counts = np.zeros(len(records))
    for name in NUMERIC_INPUTS:
        is_present = np.array([brute_force.is_number(row[name]) for row in records])
        imputed = column(result, name)
        observed = column(records, name)[is_present]
        assert list(imputed[is_present]) == list(observed)
        ranked, (fill_value,) = sorted(observed), set(imputed[~is_present])
        assert (
            ranked[math.floor(0.499 * len(ranked)) - 1]
            <= fill_value
            <= ranked[math.ceil(0.501 * len(ranked)) - 1]
        )
        missing_counts += ~is_present
    assert list(column(result, "missing_count")) == list(missing_counts)


def test_high_cardinality_levels_are_indexed_in_parallel_and_one_hot_encoded(
    spark, small_shares
):
    df = spark.range(12_000).select(
        "id", F.format_string("r%05d", "id").alias("region")
    )
    levels = encoding.fit_levels(df, ["region"], drop_first=True)
    assert "hashpartitioning(_slice" in get_query_plan(levels)
    for row in encoding.one_hot(
        df.where("id IN (0, 1, 11999)"), levels, {"region": "flags"}
    ).collect():
        assert row.flags == [int(index == row.id) for index in range(1, 12_000)]


def test_high_cardinality_day_is_prepared_without_affecting_other_days(spark, odd_dir):
    base_df = CHURN.derive(read_table(spark, odd_dir, "customer_days"))
    day = date(2025, 5, 1)
    high_cardinality_df = spark.range(10_002).select(
        F.col("id").alias("record_id"), F.lit(day).alias("ds")
    )
    high_cardinality_df = high_cardinality_df.withColumn(
        "region", F.format_string("r%05d", "record_id")
    )
    records = base_df.unionByName(high_cardinality_df, allowMissingColumns=True)
    scalers = checkpoint(fit_scalers(records, CHURN, ["ds"]))
    other_scalers = scalers.where(F.col("ds") != day)
    base_scalers = fit_scalers(base_df, CHURN, ["ds"])
    assert sorted(other_scalers.collect()) == sorted(base_scalers.collect())

    record_df = records.where((F.col("ds") == day) & (F.col("record_id") == 5_000))
    signature = scaler_to_signature(scalers.where(F.col("ds") == day))
    expected = [0.0] * 12 + [
        10_001**0.5 if level == 5_000 else -(10_001**-0.5) for level in range(1, 10_002)
    ]
    for prepared_df in (
        apply_scalers(record_df, scalers, CHURN, ["ds"]),
        signature.prepare(record_df),
    ):
        np.testing.assert_allclose(prepared_df.first().features, expected)
    model = LinearModel(signature, 0.5, tuple(map(float, range(len(expected)))))
    assert model.score(record_df, "score").first().score == pytest.approx(
        0.5 + np.dot(model.weights, expected), abs=1e-6
    )


def test_features_are_selected_by_type_and_unknown_exclusions_are_ignored(
    spark, odd_dir
):
    records = read_table(spark, odd_dir, "customer_days")
    feature_set = FeatureSet.by_types(
        records, CHURN.key, CHURN.label, exclude=["customer_id", "no such column"]
    )
    assert (feature_set.numeric, feature_set.categorical) == (
        NON_TEXT_INPUTS,
        TEXT_INPUTS,
    )
    assert float32_features(
        records, CHURN.key, [CHURN.label, "no such column"]
    ).columns[1:] == list(NON_TEXT_INPUTS)


@pytest.mark.parametrize(
    ("query", "one_in", "damage"),
    [
        (intake.inject_nulls, 20, lambda value: None),
        (intake.inject_outliers, 50, lambda value: value and value * 10),
    ],
)
def test_fault_injection_modifies_exact_fraction_of_rows_per_day(
    spark, any_dir, query, one_in, damage
):
    result = query(spark, any_dir)
    value_col, flag_col = result.columns[2:]
    for _, row_count, injected_count in (
        result.groupBy("ds").agg(F.count(flag_col), F.count_if(flag_col)).collect()
    ):
        assert injected_count == row_count // one_in
    for row, record in zip(
        collect_sorted_rows(result), read_rows(any_dir, "customer_days"), strict=True
    ):
        np.testing.assert_equal(
            row[value_col],
            damage(record[value_col]) if row[flag_col] else record[value_col],
        )
