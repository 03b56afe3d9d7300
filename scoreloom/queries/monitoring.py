"""Monitoring reports on the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.risk import unbounded_risk_band, risk_band
from scoreloom.lake import Lake
from scoreloom.models.evaluation import pair_with_labels, regression_metrics
from scoreloom.operators import reports
from scoreloom.operators.reports import SCORE
from scoreloom.plans.monitoring import publish_high_risk_customers, publish_summaries
from scoreloom.presets import CHURN, CHURN_MODEL
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.common import customers
from scoreloom.sources.tables import read_deduplicated
from scoreloom.tracking.registry import Registry
from scoreloom.tracking.versions import with_prediction_lineage


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prediction a risk band under both the batch rule and the single-customer rule."""
    band_columns = {
        "risk_category": risk_band(SCORE),
        "open_category": unbounded_risk_band(SCORE),
    }
    return _read_predictions(spark, data_dir).withColumns(band_columns).drop(SCORE)


RISK_BANDS_SQL = f"""
SELECT prediction_id, {sql.band("score")} AS risk_category,
    CASE WHEN score < 0.3e0 THEN 'Low Risk' WHEN score < 0.7e0 THEN 'Medium Risk'
        WHEN score IS NOT NULL THEN 'High Risk' END AS open_category
FROM {sql.PREDICTIONS}
"""


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per run date and risk band, ranking bands by descending count."""
    return reports.compute_band_distribution(
        _read_predictions(spark, data_dir, "prediction_date"), ["prediction_date"]
    )


RISK_DISTRIBUTION_SQL = f"""
SELECT prediction_date, risk_category, count(*) FILTER (risk_category = {sql.band("score")}) AS prediction_count,
    row_number() OVER (PARTITION BY prediction_date ORDER BY prediction_count DESC, tie)::INT AS band_rank
FROM {sql.PREDICTIONS}, (VALUES ('Low Risk', 1), ('Medium Risk', 2), ('High Risk', 3)) bands(risk_category, tie)
GROUP BY prediction_date, risk_category, tie
"""


def batch_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scores per run date, version and stage, and publish a JSON report for each date."""
    predictions_df = _read_predictions(
        spark, data_dir, "prediction_date", "model_version", "model_stage"
    )
    return publish_summaries(Lake.scratch(spark), predictions_df)


BATCH_SUMMARY_REPORT_SQL = f"""
SELECT prediction_date, model_version, model_stage, count(*) AS total_customers,
    count(*) FILTER (band = 'Low Risk') AS low_risk, count(*) FILTER (band = 'Medium Risk') AS medium_risk,
    count(*) FILTER (band = 'High Risk') AS high_risk, avg(score) AS score_mean, stddev_samp(score) AS score_std,
    min(score) AS score_min, max(score) AS score_max, count(*) FILTER (score > 0.7e0) AS high_risk_count
FROM (SELECT *, {sql.band("score")} AS band FROM {sql.PREDICTIONS}) GROUP BY ALL
"""


def filter_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions above the alert threshold as the target list for a retention campaign."""
    high_risk_df = reports.filter_high_risk_predictions(
        _read_predictions(
            spark, data_dir, "prediction_date", "customer_id", "model_version"
        )
    )
    return high_risk_df.select(
        "prediction_id", "prediction_date", "customer_id", "model_version", SCORE
    )


FILTER_HIGH_RISK_SQL = f"""
SELECT prediction_id, prediction_date, customer_id, model_version, churn_probability
FROM {sql.PREDICTIONS} WHERE score > 0.7e0
"""


def top_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten high-risk predictions by score for each run date."""
    return reports.get_top_alerts(
        _read_predictions(spark, data_dir, "prediction_date", "customer_id"),
        "prediction_id",
    )


TOP_RISK_ALERTS_SQL = f"""
SELECT prediction_date,
    row_number() OVER (PARTITION BY prediction_date ORDER BY score DESC, prediction_id)::INT AS alert_rank,
    prediction_id, customer_id, churn_probability, count(*) OVER (PARTITION BY prediction_date) AS high_risk_count
FROM {sql.PREDICTIONS} WHERE score > 0.7e0 QUALIFY alert_rank <= 10
"""


def call_monitoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction count, mean score and high-risk count for each scoring call."""
    return reports.compute_call_metrics(
        _read_predictions(spark, data_dir, "call_id", "model_version", "scored_at")
    )


MONITORING_AGGREGATES = "count(*) AS prediction_count, avg(score) AS avg_churn_score, count(*) FILTER (score > 0.7e0) AS high_risk_count"

CALL_MONITORING_METRICS_SQL = f"""
SELECT call_id, model_version, min(scored_at) AS scored_at, {MONITORING_AGGREGATES} FROM {sql.PREDICTIONS} GROUP BY ALL
"""


def high_risk_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-risk customers to the monitoring table and return the full list for each scoring call."""
    predictions_df = _read_predictions(
        spark, data_dir, "call_id", "model_version", "scored_at", "customer_id"
    )
    return reports.merge_high_risk_pages(
        publish_high_risk_customers(Lake.scratch(spark), predictions_df)
    )


HIGH_RISK_ROSTER_SQL = f"""
SELECT call_id, model_version, min(scored_at) AS scored_at,
    coalesce(list(customer_id ORDER BY prediction_id) FILTER (score > 0.7e0 AND customer_id IS NOT NULL), [])
        AS high_risk_customers
FROM {sql.PREDICTIONS} GROUP BY call_id, model_version
"""


def live_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to customer labels and compute daily regression metrics per model version."""
    predictions_df = _read_predictions(
        spark, data_dir, "prediction_date", "model_version", "customer_id"
    )
    labelled_df = pair_with_labels(
        predictions_df, customers(spark, data_dir), CHURN.label
    )
    return regression_metrics(labelled_df, ["prediction_date", "model_version"])


LIVE_REGRESSION_METRICS_SQL = f"""
WITH labelled AS (
    SELECT customer_id, ds AS prediction_date, {sql.finite("churn_probability")} AS label FROM customer_days
    QUALIFY row_number() OVER (PARTITION BY customer_id, ds ORDER BY record_id DESC) = 1)
SELECT prediction_date, model_version, count(*) AS pair_count, avg((label - score) ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(label - score)) AS mae,
    CASE WHEN pair_count = 1 THEN NULL WHEN min(label) = max(label) THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(label) END AS r2
FROM {sql.PREDICTIONS} JOIN labelled USING (customer_id, prediction_date)
WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY prediction_date, model_version
"""


def prediction_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's lineage: training run, training data date and model stage at scoring time."""
    registry = Registry(spark, data_dir)
    log_df = read_deduplicated(
        spark, data_dir, "prediction_log", "model_version", "scored_at"
    )
    lineage_df = with_prediction_lineage(
        log_df, CHURN_MODEL, registry.versions, registry.runs, registry.stage_events
    )
    return lineage_df.drop("scored_at")


PREDICTION_PROVENANCE_SQL = f"""
SELECT prediction_id, model_version, run_id, coalesce(v.tags['data_date'], r.tags['data_date']) AS data_date,
    coalesce((SELECT arg_max(stage, seq) FROM stage_events e
              WHERE e.model_name = 'churn_predictor' AND e.model_version = p.model_version AND changed_at <= scored_at),
        'None') AS stage_when_scored
FROM {sql.PREDICTIONS} p LEFT JOIN {sql.CHURN_VERSIONS} v USING (model_version) LEFT JOIN training_runs r USING (run_id)
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per run date and model version."""
    group_cols = ["prediction_date", "model_version"]
    return reports.compute_score_quantiles(
        _read_predictions(spark, data_dir, *group_cols), group_cols
    )


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated predictions, selecting only the ID, score and requested columns."""
    return read_deduplicated(spark, data_dir, "prediction_log", SCORE, *columns)
