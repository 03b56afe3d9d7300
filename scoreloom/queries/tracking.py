"""Experiment tracking and model registry queries: runs, metrics, versions and stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal
from scoreloom.lake import Lake
from scoreloom.queries.common import create_lake_with_registry
from scoreloom.tracking import runs, versions
from scoreloom.tracking.registry import Registry
from scoreloom.tracking.versions import DEPLOYMENT_TAG


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metrics into an empty log in two batches, split at the midpoint in time, and return the current values."""
    metric_log = Lake.scratch(spark).metric_log
    metrics_df = Registry(spark, data_dir).metrics
    min_ts, max_ts = metrics_df.agg(F.min("logged_at"), F.max("logged_at")).first()
    in_first_batch = F.col("logged_at") <= time_literal(
        min_ts and min_ts + (max_ts - min_ts) / 2
    )
    metric_log.load(metrics_df.where(in_first_batch))
    metric_log.load(metrics_df.where(~in_first_batch))
    return metric_log.current.read()


CURRENT_METRICS_SQL = """
SELECT *, count(*) OVER (PARTITION BY run_id, metric_key) AS entry_count FROM (SELECT DISTINCT * FROM run_metrics)
QUALIFY row_number() OVER (PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""


def _current_metric_sql(key: str) -> str:
    return f"(SELECT run_id, metric_value AS {key} FROM ({CURRENT_METRICS_SQL}) WHERE metric_key = '{key}')"


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest runs of each experiment with their test metrics."""
    registry = Registry(spark, data_dir)
    return runs.get_latest_runs(registry.runs, registry.metrics)


RECENT_RUNS_SQL = f"""
SELECT experiment, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id)::INT AS recency_rank,
    run_id, run_name, status, start_time, test_rmse, test_r2
FROM training_runs LEFT JOIN {_current_metric_sql("test_rmse")} USING (run_id) LEFT JOIN {_current_metric_sql("test_r2")} USING (run_id)
QUALIFY recency_rank <= 5
"""


def select_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate run with the lowest test RMSE in each training job."""
    registry = Registry(spark, data_dir)
    best_runs_df = runs.best_runs(registry.runs, registry.metrics)
    return best_runs_df.select(
        "experiment",
        runs.TRAINING_ID_TAG,
        "candidate_count",
        "run_id",
        "run_name",
        "test_rmse",
    )


SELECT_BEST_RUNS_SQL = f"""
WITH tagged AS (SELECT *, tags['dag_run_id'] AS dag_run_id FROM training_runs WHERE dag_run_id IS NOT NULL),
winners AS (
    SELECT experiment, dag_run_id, count(*) OVER (PARTITION BY experiment, dag_run_id) AS n, run_id, run_name, test_rmse
    FROM tagged JOIN {_current_metric_sql("test_rmse")} USING (run_id) WHERE status = 'FINISHED' AND isfinite(test_rmse)
    QUALIFY row_number() OVER (
        PARTITION BY experiment, dag_run_id
        ORDER BY test_rmse, list_position({list(runs.CANDIDATE_ORDER)}, run_name) NULLS LAST, run_id) = 1)
SELECT experiment, dag_run_id, coalesce(n, 0) AS candidate_count, run_id, run_name, test_rmse
FROM (SELECT DISTINCT experiment, dag_run_id FROM tagged) LEFT JOIN winners USING (experiment, dag_run_id)
"""


def register_winning_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, in a copy of the registry, every training's winner that has no version yet."""
    source_registry = Registry(spark, data_dir)
    entries_df = versions.build_registration_entries(
        runs.best_runs(source_registry.runs, source_registry.metrics)
    )
    new_versions_df = create_lake_with_registry(
        spark, data_dir, "model_versions"
    ).registry.register(entries_df)
    status = versions.deployment_status().alias(DEPLOYMENT_TAG)
    return new_versions_df.select(
        "model_name", "model_version", "run_id", "test_rmse", status
    )


REGISTER_WINNING_VERSIONS_SQL = f"""
SELECT w.experiment AS model_name,
    (SELECT coalesce(max(v.model_version), 0) FROM model_versions v WHERE v.model_name = w.experiment)
        + row_number() OVER (PARTITION BY w.experiment ORDER BY start_time, run_id) AS model_version,
    run_id, test_rmse, 'staging' AS deployment_status
FROM ({SELECT_BEST_RUNS_SQL}) w JOIN training_runs USING (run_id) ANTI JOIN model_versions USING (run_id)
"""


def resolve_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the version of each model that batch scoring would load, based on its deployment tag."""
    return versions.select_version_by_tag(Registry(spark, data_dir).versions)


RESOLVE_BY_TAG_SQL = """
SELECT model_name, model_version, run_id, source_uri,
    coalesce(tags['deployment_status'], 'unknown') AS deployment_status
FROM model_versions
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY deployment_status = 'staging' DESC, model_version DESC) = 1
"""


def current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each registered model version."""
    registry = Registry(spark, data_dir)
    return versions.with_stages(
        registry.versions.select("model_name", "model_version"), registry.stage_events
    )


CURRENT_STAGE_SQL = """
SELECT model_name, model_version, coalesce(arg_max(e.stage, seq), 'None') AS stage,
    arg_max(e.changed_at, seq) AS changed_at, count(seq) AS change_count
FROM model_versions LEFT JOIN stage_events e USING (model_name, model_version) GROUP BY model_name, model_version
"""


def resolve_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the version of each model to serve, based on its current stage."""
    registry = Registry(spark, data_dir)
    return versions.select_version_by_stage(registry.versions, registry.stage_events)


RESOLVE_BY_STAGE_SQL = f"""
SELECT * FROM (SELECT DISTINCT model_name FROM model_versions)
LEFT JOIN (
    SELECT model_name, model_version, stage, run_id
    FROM ({CURRENT_STAGE_SQL}) JOIN model_versions USING (model_name, model_version)
    WHERE stage IN ('Production', 'Staging')
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY stage, model_version DESC) = 1) USING (model_name)
"""


def resolve_data_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's training data date and the source of that date."""
    registry = Registry(spark, data_dir)
    versions_df = versions.with_data_dates(registry.versions, registry.runs)
    return versions_df.select("model_name", "model_version", "data_date", "date_source")


RESOLVE_DATA_DATE_SQL = """
SELECT model_name, model_version, coalesce(v.tags['data_date'], r.tags['data_date']) AS data_date,
    CASE WHEN v.tags['data_date'] IS NOT NULL THEN 'version' WHEN data_date IS NOT NULL THEN 'run'
        ELSE 'missing' END AS date_source
FROM model_versions v LEFT JOIN training_runs r USING (run_id)
"""


def search_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model versions tagged as production."""
    production_df = versions.search(
        Registry(spark, data_dir).versions, tags={DEPLOYMENT_TAG: "production"}
    )
    model_type = runs.get_tag("model_type").alias("model_type")
    return production_df.select(
        "model_name", "model_version", "run_id", "created_at", model_type
    )


SEARCH_VERSIONS_SQL = """
SELECT model_name, model_version, run_id, created_at, tags['model_type'] AS model_type
FROM model_versions WHERE tags['deployment_status'] = 'production'
"""


def promote_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest Staging version in a copy of the registry and return the stage transitions."""
    return create_lake_with_registry(
        spark, data_dir, "model_versions", "stage_events"
    ).registry.promote()


PROMOTE_AND_ARCHIVE_SQL = f"""
SELECT model_name, model_version, stage AS from_stage,
    CASE stage WHEN 'Staging' THEN 'Production' ELSE 'Archived' END AS to_stage
FROM (SELECT *, max(model_version) FILTER (stage = 'Staging') OVER (PARTITION BY model_name) AS candidate,
          max(model_version) FILTER (stage = 'Production') OVER (PARTITION BY model_name) AS serving
      FROM ({CURRENT_STAGE_SQL}))
WHERE candidate > coalesce(serving, candidate - 1) AND (model_version = candidate OR stage = 'Production')
"""
