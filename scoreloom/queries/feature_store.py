"""Queries for user feature computation, online serving and point-in-time joins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_now
from scoreloom.lake import Lake
from scoreloom.models.linear import LeastSquares
from scoreloom.operators.user_features import rolling_features
from scoreloom.plans import feature_store
from scoreloom.plans.experiments import build_coefficient_table
from scoreloom.presets import ROLLING_FEATURES, USER_STATS
from scoreloom.queries import shared_sql as sql
from scoreloom.sources.tables import read_deduplicated, read_table, table_path

_ONLINE_RANGES = 3


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all user features into an empty online table in consecutive time ranges, and return the table."""
    lake = Lake.scratch(spark)
    timestamp_col = USER_STATS.timestamp
    resolution = timedelta.resolution
    min_ts, max_ts = (
        _read_user_stats(spark, data_dir)
        .agg(F.min(timestamp_col), F.max(timestamp_col))
        .first()
    )
    if min_ts is not None:
        source_path = table_path(data_dir, "user_stats")
        step = (max_ts - min_ts) // _ONLINE_RANGES + resolution
        feature_store.materialize_in_steps(
            lake, USER_STATS, source_path, min_ts, min_ts + _ONLINE_RANGES * step, step
        )
    return lake.online_table(USER_STATS).read()


ONLINE_FEATURES_SQL = """
SELECT user_id, * EXCLUDE (user_id) FROM user_stats
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, stat_id DESC) = 1
"""


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each active user's latest purchase count and average purchase value in the online table."""
    lake = Lake.scratch(spark)
    keys_df = read_table(spark, data_dir, "user_activity")
    feature_store.materialize(lake, USER_STATS, table_path(data_dir, "user_stats"))
    return feature_store.get_online_features(
        lake, USER_STATS, keys_df, ["total_purchases", "avg_purchase_value"]
    )


ONLINE_FEATURE_LOOKUP_SQL = f"""
SELECT user_id, stat_id IS NOT NULL AS found, event_timestamp, total_purchases, avg_purchase_value
FROM (SELECT DISTINCT user_id FROM user_activity WHERE user_id IS NOT NULL)
LEFT JOIN ({ONLINE_FEATURES_SQL}) USING (user_id)
"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to the user features valid at its event time."""
    activity_df = read_deduplicated(spark, data_dir, "user_activity", "user_id", "ts")
    return USER_STATS.join_at(
        activity_df,
        _read_user_stats(spark, data_dir),
        event_id="activity_id",
        event_time="ts",
    )


_DEDUPLICATED_USER_STATS = """(
    SELECT * FROM user_stats
    QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY stat_id DESC) = 1)"""
_IF_FRESH_TEMPLATE = (
    "CASE WHEN s.event_timestamp >= ts - INTERVAL 24 HOUR THEN s.{0} END AS {0}"
)

POINT_IN_TIME_JOIN_SQL = f"""
SELECT activity_id, a.user_id, ts, {sql.format_each(_IF_FRESH_TEMPLATE, ["stat_id", "event_timestamp", *USER_STATS.features])}
FROM (SELECT DISTINCT * FROM user_activity) a
ASOF LEFT JOIN {_DEDUPLICATED_USER_STATS} s ON a.user_id = s.user_id AND ts >= s.event_timestamp
"""


def feature_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities with fresh, expired or missing user features per day."""
    activity_df = read_deduplicated(spark, data_dir, "user_activity", "user_id", "ts")
    return USER_STATS.freshness(
        activity_df,
        _read_user_stats(spark, data_dir),
        event_id="activity_id",
        event_time="ts",
    )


FEATURE_FRESHNESS_REPORT_SQL = f"""
SELECT lookup_date,
    count(*) FILTER (seconds <= 86400) AS fresh_count, count(*) FILTER (seconds > 86400) AS expired_count,
    count(*) FILTER (seconds IS NULL) AS absent_count, avg(seconds) FILTER (seconds <= 86400) AS avg_fresh_age_seconds
FROM (SELECT ts::DATE AS lookup_date, (epoch_us(ts) - epoch_us(event_timestamp)) / 1e6 AS seconds
      FROM {sql.ACTIVITY} a ASOF LEFT JOIN {_DEDUPLICATED_USER_STATS} s ON a.user_id = s.user_id AND ts >= event_timestamp)
GROUP BY lookup_date
"""


def user_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's features as of the latest activity timestamp and write them as that date's snapshot."""
    as_of = _get_latest_activity_time(spark, data_dir)
    return feature_store.snapshot_user_stats(
        Lake.scratch(spark), read_deduplicated(spark, data_dir, "user_activity"), as_of
    )


USER_PURCHASE_STATS_SQL = f"""
SELECT user_id, event_timestamp, count(*) AS total_purchases, avg(amount)::FLOAT AS avg_purchase_value,
    event_timestamp::DATE - max(ts)::DATE AS days_since_last_purchase
FROM {sql.PURCHASES}, (SELECT max(ts) AS event_timestamp FROM user_activity) GROUP BY user_id, event_timestamp
"""


def daily_user_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each buyer's end-of-day features from their first purchase onward, partitioned by date."""
    end_date = _get_latest_activity_time(spark, data_dir).date()
    return feature_store.backfill_user_stats(
        Lake.scratch(spark),
        read_deduplicated(spark, data_dir, "user_activity"),
        end_date,
    )


DAILY_USER_STATS_BACKFILL_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM user_activity)
SELECT user_id, (day + 1)::TIMESTAMP AS event_timestamp, count(*) AS total_purchases,
    avg(amount)::FLOAT AS avg_purchase_value, day - max(ts)::DATE AS days_since_last_purchase
FROM days JOIN {sql.PURCHASES} ON ts::DATE <= day GROUP BY user_id, day
"""


def rolling_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's rolling seven-day purchase aggregates and login recency as of each activity."""
    return rolling_features(read_deduplicated(spark, data_dir, "user_activity"))


ROLLING_USER_FEATURES_SQL = f"""
SELECT activity_id, count(*) FILTER (activity_type = 'purchase') OVER week AS transaction_count_7d,
    avg({sql.finite("amount")}) FILTER (activity_type = 'purchase') OVER week AS avg_transaction_amount,
    (epoch_us(ts) - epoch_us(max(ts) FILTER (activity_type = 'login') OVER past)) // 86400000000 AS last_login_days_ago
FROM {sql.ACTIVITY}
WINDOW past AS (PARTITION BY user_id ORDER BY ts),
    week AS (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)
"""


def serve_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day feature view from raw activity, materialize it online and look up every known user."""
    lake = Lake.scratch(spark)
    source_path = feature_store.publish_rolling_features(
        lake, read_deduplicated(spark, data_dir, "user_activity")
    )
    feature_store.materialize(lake, ROLLING_FEATURES, source_path)
    active_users_df = read_table(spark, data_dir, "user_activity").select("user_id")
    keys_df = active_users_df.union(_read_user_stats(spark, data_dir).select("user_id"))
    return feature_store.get_online_features(lake, ROLLING_FEATURES, keys_df)


SERVE_ROLLING_FEATURES_SQL = f"""
WITH seen AS (SELECT *, max(ts) OVER (PARTITION BY user_id) AS latest FROM {sql.ACTIVITY}),
marked AS (SELECT *, activity_type = 'purchase' AND ts > latest - INTERVAL 168 HOUR AS counts FROM seen),
online AS (
    SELECT user_id, latest AS event_timestamp, count(*) FILTER (counts) AS transaction_count_7d,
        avg({sql.finite("amount")}) FILTER (counts) AS avg_transaction_amount,
        (epoch_us(latest) - epoch_us(max(ts) FILTER (activity_type = 'login'))) // 86400000000 AS last_login_days_ago
    FROM marked GROUP BY user_id, latest)
SELECT user_id, event_timestamp IS NOT NULL AS found, online.* EXCLUDE (user_id)
FROM (SELECT user_id FROM user_activity WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_stats)
LEFT JOIN online USING (user_id)
"""


def point_in_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of purchase amount on point-in-time features and return its coefficients."""
    activity_df = read_deduplicated(spark, data_dir, "user_activity")
    dataset = feature_store.purchase_training_set(
        Lake.scratch(spark), activity_df, _read_user_stats(spark, data_dir)
    )
    coefficients_df = build_coefficient_table(spark, LeastSquares().fit(dataset))
    return coefficients_df.withColumn(
        "n_rows", F.lit(dataset.rows.count()).cast("bigint")
    )


def _read_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_stats")


def _get_latest_activity_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the as-of time for historical activity: its latest timestamp, or the current UTC time if there is none."""
    return (
        read_table(spark, data_dir, "user_activity").agg(F.max("ts")).first()[0]
        or utc_now()
    )
