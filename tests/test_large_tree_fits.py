"""Tests for the cost of training and scoring trees when the rows or nodes do not fit in a single task."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from scoreloom.models.base import Dataset
from scoreloom.models.tree_walk import InputBinner, TreeArrays
from scoreloom.operators.feature_set import Signature


@pytest.fixture(scope="module")
def dataset(spark) -> Dataset:
    feature_columns = {name: F.pmod(F.xxhash64("id", F.lit(name)), 9) for name in "abc"}
    df = (
        spark.range(0, 3000, 1, 2)
        .withColumns(feature_columns)
        .withColumn("y", F.expr("a * b - c + id % 7"))
    )
    return Dataset.of(df, "id", "y", Signature.of_columns("abc"))


def run_and_count_jobs(spark, action: Callable) -> tuple:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def collect_sorted_nodes(model) -> list:
    return sorted(model.nodes.collect())


def test_binning_uses_one_byte_per_value_and_preserves_threshold_comparisons():
    thresholds = np.array([-np.inf, -1.5, 0.0, 2.0, np.finfo(float).max])
    values = np.array(
        [[-1e300, -1.5, np.nextafter(-1.5, 0), -0.0, 5e-324, 2.0, 2.5, 1e308]]
    ).T
    binner = InputBinner((thresholds,))
    bin_indices = binner.encode(values)
    assert bin_indices.nbytes == len(values)
    np.testing.assert_array_equal(
        binner.decode(bin_indices) > thresholds, values > thresholds
    )


def test_traversal_steps_are_bounded_by_tree_depth(monkeypatch):
    node_ids = range(1, 64)
    feature_indices = [
        node_id.bit_length() - 1 if node_id < 32 else None for node_id in node_ids
    ]
    nodes = {"tree_no": [0] * 63, "node_no": node_ids, "input_no": feature_indices}
    trees = TreeArrays(
        pa.table(nodes | {"threshold": [0.5] * 63, "node_value": [0.0] * 63})
    )
    step_calls, original_step = [], trees._step
    monkeypatch.setattr(
        trees, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    binary_features = np.arange(32)[:, None] >> np.arange(4, -1, -1) & 1
    assert list(trees.node_no[trees.stops(binary_features)[:, 0]]) == list(
        range(32, 64)
    )
    assert len(step_calls) == 5
