"""Test training job outputs and rerun behavior."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest
from scoreloom.models.linear import LeastSquares
from scoreloom.plans import experiments
from scoreloom.plans.full_cycle import FullCycle
from scoreloom.plans.scoring import score_customers, score_days
from scoreloom.sources.tables import read_table
from tests.helpers import get_file_mtimes

SINGLE, DAY = date(2025, 3, 8), date(2025, 4, 1)


@dataclass(frozen=True)
class FailingEstimator(LeastSquares):
    def fit(self, dataset):
        raise RuntimeError("this candidate always fails")


def csv_lines(directory: str) -> list[str]:
    return [
        line
        for path in get_file_mtimes(directory)
        for line in Path(path).read_text().splitlines()
    ]


def test_pipeline_resumes_after_last_completed_stage_and_registers_once(
    spark, lake, odd_dir
):
    class FailAfterRegistrationPipeline(FullCycle):
        def train(self):
            super().train()
            raise InterruptedError

    customer_days_df = read_table(spark, odd_dir, "customer_days")
    with pytest.raises(InterruptedError):
        FailAfterRegistrationPipeline(lake, "march").run(customer_days_df)
    mtimes_before = get_file_mtimes(lake.path("cycles/march/records"))
    scores_df = FullCycle(lake, "march").run(customer_days_df)
    assert scores_df.groupBy("model_version").count().collect() == [
        (1, customer_days_df.count())
    ]
    assert get_file_mtimes(lake.path("cycles/march/records")) == mtimes_before
    assert (lake.registry.versions.count(), lake.registry.runs.count()) == (1, 1)
    assert lake.registry.terms.groupBy("feature").count().where("count > 1").isEmpty()


def test_linear_experiment_logs_params_metrics_and_artifact_and_increments_version(
    spark, lake, data_dir
):
    samples_df = read_table(spark, data_dir, "lab_samples")
    registry = lake.registry
    result = experiments.register_linear_model(registry, samples_df)
    sample_count = str(result.predictions.count())
    assert registry.runs.first().params == dict(
        n_samples=sample_count, n_features="5", test_size="0.2", random_state="42"
    )
    logged_metrics = {
        row.metric_key: row.metric_value for row in registry.metrics.collect()
    }
    assert logged_metrics.keys() >= {
        "train_mse",
        "test_mse",
        "train_r2",
        "test_r2",
        "intercept",
    }
    assert (
        tuple(logged_metrics[f"coefficient_{index}"] for index in range(5))
        == result.model.weights
    )
    assert len(csv_lines(registry.artifact(result.run.run_id, "sample_data"))) == 101

    experiments.register_linear_model(registry, samples_df)
    assert sorted(row.model_version for row in registry.versions.collect()) == [1, 2]
