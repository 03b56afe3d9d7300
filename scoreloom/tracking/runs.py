"""Queries over training runs and their metrics across all experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.operators.ranking import get_top_k_per_group

FINISHED, FAILED = "FINISHED", "FAILED"

# Tag shared by all runs of the same training job.
TRAINING_ID_TAG = "dag_run_id"

# Candidate models of a training job, in tie-breaking order.
CANDIDATE_ORDER = (
    "linear_regression",
    "random_forest_0",
    "random_forest_1",
    "random_forest_2",
    "gradient_boosting",
)

RECENT_RUN_COUNT = 5


def get_tag(name: str) -> Column:
    """Return a run or version tag value, or null if the tag or the tags map is missing."""
    return F.try_element_at("tags", F.lit(name))


def get_latest_metric_entry(condition: Column | None = None) -> Column:
    """Return an aggregate that selects the latest metric entry: the maximum by step, then timestamp, then value."""
    entry = F.struct("step", "logged_at", "metric_value")
    return F.max(entry if condition is None else F.when(condition, entry))


def with_metrics(
    runs: DataFrame, metrics: DataFrame, metric_keys: Sequence[str]
) -> DataFrame:
    """Add a column per metric key with each run's latest value, or null if the run never logged that metric."""
    key_col = F.col("metric_key")
    agg_exprs = [
        get_latest_metric_entry(key_col == name)["metric_value"].alias(name)
        for name in metric_keys
    ]
    return runs.join(
        metrics.where(key_col.isin(*metric_keys)).groupBy("run_id").agg(*agg_exprs),
        "run_id",
        "left",
    )


def get_latest_runs(
    runs: DataFrame,
    metrics: DataFrame,
    metric_keys: Sequence[str] = ("test_rmse", "test_r2"),
    limit: int = RECENT_RUN_COUNT,
) -> DataFrame:
    """Return the latest runs per experiment with their metrics, breaking ties by lowest run ID."""
    latest_runs = get_top_k_per_group(
        runs, ["experiment"], [F.desc("start_time"), "run_id"], limit, "recency_rank"
    )
    columns = [
        "experiment",
        "recency_rank",
        "run_id",
        "run_name",
        "status",
        "start_time",
    ]
    return with_metrics(latest_runs, metrics, metric_keys).select(
        *columns, *metric_keys
    )


def best_runs(
    runs: DataFrame,
    metrics: DataFrame,
    candidate_order: Sequence[str] = CANDIDATE_ORDER,
) -> DataFrame:
    """Return one row per training job with its ``candidate_count`` and the candidate with the lowest ``test_rmse``.

    A candidate is a finished run with a finite RMSE. Ties are broken by the run name's position in
    ``candidate_order``, then by run ID. Training jobs with no candidates are retained with null run columns.
    """
    position = F.array_position(F.lit(list(candidate_order)), F.col("run_name"))
    priority = (
        F.when(position > 0, position)
        .otherwise(len(candidate_order) + 1)
        .alias("_place")
    )
    run_struct = F.struct(
        "test_rmse",
        priority,
        "run_id",
        "run_name",
        "start_time",
        get_tag("model_type").alias("model_type"),
    )
    candidate = F.when(
        (F.col("status") == FINISHED) & is_finite("test_rmse"), run_struct
    )
    return (
        with_metrics(
            runs.where(get_tag(TRAINING_ID_TAG).isNotNull()), metrics, ["test_rmse"]
        )
        .groupBy("experiment", get_tag(TRAINING_ID_TAG).alias(TRAINING_ID_TAG))
        .agg(
            F.count(candidate).alias("candidate_count"),
            F.min(candidate).alias("_winner"),
        )
        .select("experiment", TRAINING_ID_TAG, "candidate_count", "_winner.*")
        .drop("_place")
    )
