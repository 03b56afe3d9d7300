"""Row-level features, derived from a row's own values or its position in the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.behaviour import behaviour_columns
from scoreloom.functions.dates import calendar_columns, date_key, partition_path
from scoreloom.functions.numeric import logistic, weighted_sum
from scoreloom.operators.cleaning import clip_columns, float32_features
from scoreloom.operators.ranking import fill_missing_ids
from scoreloom.presets import BASELINE_WEIGHTS, CHURN, EXPECTED_RANGES, NON_TEXT_INPUTS
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.common import customers
from scoreloom.sources.tables import read_deduplicated


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and date keys for each activity."""
    features = {
        **calendar_columns("ts"),
        "date_key": date_key("ts"),
        "partition_path": partition_path("ts"),
    }
    return (
        read_deduplicated(spark, data_dir, "user_activity", "ts")
        .withColumns(features)
        .drop("ts")
    )


CALENDAR_FEATURES_SQL = """
SELECT DISTINCT activity_id, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week,
    coalesce(isodow(ts) >= 6, false)::INT AS is_weekend,
    coalesce(hour(ts) BETWEEN 9 AND 17, false)::INT AS is_business_hours,
    strftime(ts, '%Y%m%d')::INT AS date_key, strftime(ts, 'year=%Y/month=%m/day=%d') AS partition_path
FROM user_activity
"""


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending ratios, an engagement score and risk flags for each customer record."""
    features = behaviour_columns()
    return (
        customers(spark, data_dir).withColumns(features).select("record_id", *features)
    )


BEHAVIOUR_FEATURES_SQL = f"""
SELECT record_id, {sql.SPEND_PER_TRANSACTION} AS spend_per_transaction,
    {sql.smoothed_ratio("total_spend_last_30d", "num_products")} AS avg_product_value,
    CASE WHEN email_opens_last_30d IS NOT NULL
        THEN 2 * has_mobile_app::INT + 3 * least(greatest(email_opens_last_30d / 10, 0), 1) END AS engagement_score,
    coalesce(support_tickets_last_90d > 2, false)::INT AS high_support_tickets,
    coalesce(email_opens_last_30d < 2, false)::INT AS low_engagement
FROM customer_days
"""


def clean_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and boolean columns to finite 32-bit floats, excluding ID, time and label columns."""
    return float32_features(
        customers(spark, data_dir),
        CHURN.key,
        exclude=["customer_id", "ds", "ts", CHURN.label],
    )


CLEAN_NUMERIC_FEATURES_SQL = f"""
SELECT record_id, {sql.format_each("coalesce(" + sql.finite("try_cast({0} AS FLOAT)") + ", 0)::FLOAT AS {0}", NON_TEXT_INPUTS)}
FROM customer_days
"""


def clip_to_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip age, credit score and product count to their expected ranges."""
    return clip_columns(
        customers(spark, data_dir).select("record_id", *EXPECTED_RANGES),
        EXPECTED_RANGES,
    )


CLIP_TO_BOUNDS_SQL = """
SELECT record_id,
    CASE WHEN c.age < 18 THEN 18 WHEN c.age > 80 THEN 80 ELSE c.age END AS age,
    CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END AS credit_score,
    CASE WHEN c.num_products < 1 THEN 1 WHEN c.num_products > 10 THEN 10 ELSE c.num_products END AS num_products,
    coalesce(c.age NOT BETWEEN 18 AND 80, false)::INT + coalesce(c.credit_score NOT BETWEEN 300 AND 850, false)::INT
        + coalesce(c.num_products NOT BETWEEN 1 AND 10, false)::INT AS clipped_count
FROM customer_days c
"""


def logistic_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's churn score with the baseline formula, which needs no trained model."""
    logits_df = customers(spark, data_dir).select(
        "record_id", weighted_sum(BASELINE_WEIGHTS).alias("logit")
    )
    return logits_df.withColumn("score", logistic("logit"))


LOGISTIC_RISK_SCORE_SQL = """
SELECT record_id,
    -0.002e0 * coalesce(account_length_days, 0) - 0.001e0 * coalesce(credit_score, 0)
        + 0.02e0 * coalesce(support_tickets_last_90d, 0) - 0.5e0 * coalesce(has_mobile_app::INT, 0)
        - 0.01e0 * coalesce(email_opens_last_30d, 0) + 0.001e0 * coalesce(age, 0)
        - 0.3e0 * coalesce(num_products, 0) AS logit,
    1 / (1 + exp(-logit)) AS score
FROM customer_days
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential row IDs in timestamp order and use them to generate missing customer IDs."""
    numbered_df = fill_missing_ids(
        customers(spark, data_dir), "customer_id", "NEW_", time="ts", key="record_id"
    )
    return numbered_df.select("record_id", "row_id", "customer_id")


ASSIGN_ROW_IDS_SQL = """
SELECT record_id, row_id, coalesce(customer_id, printf('NEW_%06d', row_id)) AS customer_id
FROM (SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, record_id) - 1 AS row_id FROM customer_days)
"""
