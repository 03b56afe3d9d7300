"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

# The twelve customer input fields, in the order used by every table and request.
CUSTOMER_INPUTS = {
    "age": "bigint",
    "income": "double",
    "credit_score": "bigint",
    "account_length_days": "bigint",
    "num_products": "bigint",
    "total_spend_last_30d": "double",
    "num_transactions_last_30d": "bigint",
    "region": "string",
    "customer_segment": "string",
    "has_mobile_app": "boolean",
    "email_opens_last_30d": "bigint",
    "support_tickets_last_90d": "bigint",
}

CUSTOMER_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in CUSTOMER_INPUTS.items()
)
CUSTOMER_FILE_SCHEMA = (
    f"record_id bigint, customer_id string, {CUSTOMER_RECORD_SCHEMA}, ts timestamp_ntz"
)

TABLE_SCHEMAS = {
    "customer_days": (
        f"record_id bigint, ds date, customer_id string, {CUSTOMER_RECORD_SCHEMA}, ts timestamp_ntz, churn_probability double"
    ),
    "user_activity": "activity_id bigint, user_id bigint, ts timestamp_ntz, activity_type string, amount double",
    "user_stats": (
        "stat_id bigint, user_id bigint, event_timestamp timestamp_ntz, total_purchases bigint, "
        "avg_purchase_value float, days_since_last_purchase bigint"
    ),
    "usage_csv_lines": "line_id bigint, file_date date, line_text string",
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, pinned_version bigint, body string",
    "prediction_log": (
        "prediction_id bigint, call_id bigint, scored_at timestamp_ntz, prediction_date date, customer_id string, "
        "model_version bigint, model_stage string, churn_probability double"
    ),
    "lab_samples": (
        "sample_id bigint, ts timestamp_ntz, feature_0 double, feature_1 double, feature_2 double, feature_3 double, "
        "feature_4 double, category string, target double"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "training_runs": (
        "run_id string, experiment string, run_name string, start_time timestamp_ntz, status string, "
        "tags map<string, string>, params map<string, string>"
    ),
    "run_metrics": "run_id string, metric_key string, metric_value double, step bigint, logged_at timestamp_ntz",
    "model_versions": (
        "model_name string, model_version bigint, run_id string, source_uri string, created_at timestamp_ntz, "
        "tags map<string, string>"
    ),
    "stage_events": "seq bigint, model_name string, model_version bigint, stage string, changed_at timestamp_ntz",
    "model_terms": "run_id string, term_no int, feature string, train_mean double, train_std double, weight double",
    "tree_models": (
        "model_id bigint, run_id string, model_type string, saved_at timestamp_ntz, base_score double, "
        "tree_weight double, logistic boolean"
    ),
    "tree_inputs": "model_id bigint, input_no bigint, feature string, train_mean double, train_std double",
    "tree_nodes": (
        "model_id bigint, tree_no bigint, node_no bigint, input_no bigint, threshold double, levels array<string>, "
        "node_value double"
    ),
}

# The deduplication key for each table with at-least-once delivery.
DEDUPLICATION_KEYS = {
    "user_activity": "activity_id",
    "scoring_requests": "request_id",
    "prediction_log": "prediction_id",
}
