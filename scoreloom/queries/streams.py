"""Queries that replay a full table through a streaming job in micro-batches and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.lake import Lake
from scoreloom.presets import USER_STATS
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.monitoring import MONITORING_AGGREGATES
from scoreloom.queries.requests import REQUEST_RECORDS
from scoreloom.queries.usage import CATEGORY_AGGREGATES, PARSE_USAGE_CSV_SQL
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.tables import table_path
from scoreloom.streaming import features, serving
from scoreloom.streaming.feed import Feed


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived features for each streamed customer record."""
    lake = Lake.scratch(spark)
    features.start_customer_stream(
        lake, _replay_table(spark, data_dir, "customer_days")
    ).awaitTermination()
    return features.read_streamed_customers(lake).select(
        "record_id", "ds", "customer_id", "hour", "spend_per_transaction"
    )


STREAM_DAILY_FEATURES_SQL = f"""
SELECT record_id, ds, customer_id, hour(ts)::INT AS hour, {sql.SPEND_PER_TRANSACTION} AS spend_per_transaction
FROM customer_days
"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the records of each valid request with the model version that was active when it was received."""
    lake = Lake.scratch(spark, registry_root=data_dir)
    serving.start_scoring_stream(
        lake, _replay_table(spark, data_dir, "scoring_requests")
    ).awaitTermination()
    return lake.live_request_scores.read()


STREAM_SCORE_REQUESTS_SQL = f"""
WITH routed AS (
    SELECT *, (SELECT max(model_version) FROM {sql.USABLE_VERSIONS} WHERE created_at <= received_at) AS model_version
    FROM {REQUEST_RECORDS})
SELECT request_id, record_pos, model_version, {sql.STORED_SCORE} AS churn_probability
FROM routed JOIN {sql.USABLE_VERSIONS} USING (model_version) JOIN model_terms USING (run_id) GROUP BY ALL
"""


def stream_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monitoring metrics by day and model version."""
    lake = Lake.scratch(spark)
    serving.start_monitoring_stream(
        lake, _replay_table(spark, data_dir, "prediction_log")
    ).awaitTermination()
    return lake.live_monitoring.read()


STREAM_MONITORING_SQL = f"""
SELECT scored_at::DATE::TIMESTAMP AS window_start, model_version, {MONITORING_AGGREGATES}
FROM {sql.PREDICTIONS} GROUP BY ALL
"""


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the user feature view and return its online table."""
    lake = Lake.scratch(spark)
    features.start_feature_view_stream(
        lake, _replay_table(spark, data_dir, "user_stats"), USER_STATS
    ).awaitTermination()
    return lake.online_table(USER_STATS).read()


def stream_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate features by category across all usage files."""
    lake = Lake.scratch(spark)
    for query in features.follow_usage(
        lake, _replay_table(spark, data_dir, "usage_csv_lines")
    ):
        query.awaitTermination()
    return lake.live_categories.read()


STREAM_CATEGORY_FEATURES_SQL = f"""
SELECT category, {CATEGORY_AGGREGATES}, max(file_date) AS last_file_date
FROM ({PARSE_USAGE_CSV_SQL}) WHERE category IS NOT NULL GROUP BY category
"""


def stream_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's purchase count, mean amount and latest purchase time."""
    lake = Lake.scratch(spark)
    features.start_purchase_stream(
        lake, _replay_table(spark, data_dir, "user_activity")
    ).awaitTermination()
    return lake.live_purchases.read()


STREAM_PURCHASE_STATS_SQL = f"""
SELECT user_id, count(*) AS total_purchases, avg(amount)::FLOAT AS avg_purchase_value, max(ts) AS last_purchase_at
FROM {sql.PURCHASES} GROUP BY user_id
"""


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return Feed.replay(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
