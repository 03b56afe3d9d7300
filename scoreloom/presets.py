"""Churn service configuration. Jobs pass these settings in, so operators do not depend on them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.behaviour import behaviour_columns, spend_per_transaction
from scoreloom.functions.dates import calendar_columns
from scoreloom.operators.feature_set import FeatureSet
from scoreloom.operators.feature_view import FeatureView
from scoreloom.sources.schemas import CUSTOMER_INPUTS

CHURN_MODEL = "churn_predictor"

NUMERIC_INPUTS = tuple(
    name for name, dtype in CUSTOMER_INPUTS.items() if dtype in ("bigint", "double")
)
NON_TEXT_INPUTS = tuple(
    name for name, dtype in CUSTOMER_INPUTS.items() if dtype != "string"
)
TEXT_INPUTS = tuple(
    name for name, dtype in CUSTOMER_INPUTS.items() if dtype == "string"
)
LAB_FEATURE_COLUMNS = ("feature_0", "feature_1", "feature_2", "feature_3", "feature_4")

# Records outside ALLOWED_RANGES fail validation; values outside EXPECTED_RANGES are clipped.
ALLOWED_RANGES = {"age": (18, 100), "credit_score": (300, 850), "num_products": (1, 10)}
EXPECTED_RANGES = {"age": (18, 80), "credit_score": (300, 850), "num_products": (1, 10)}

# Coefficients of the baseline churn formula, a logistic function of the weighted sum of these inputs.
BASELINE_WEIGHTS = {
    "account_length_days": -0.002,
    "credit_score": -0.001,
    "support_tickets_last_90d": 0.02,
    "has_mobile_app": -0.5,
    "email_opens_last_30d": -0.01,
    "age": 0.001,
    "num_products": -0.3,
}


def _derive_churn_inputs(fields: Mapping[str, Column]) -> dict[str, Column]:
    """Build the derived churn features. Request and sanity-check records have no timestamp, so their hour is null."""
    timestamp = fields.get("ts", F.lit(None).cast("timestamp_ntz"))
    spend = fields.get("total_spend_last_30d", F.lit(None))
    transactions = fields.get("num_transactions_last_30d", F.lit(None))
    return {
        "hour": F.hour(timestamp),
        "spend_per_transaction": spend_per_transaction(spend, transactions),
    }


def _derive_all_inputs(fields: Mapping[str, Column]) -> dict[str, Column]:
    calendar = calendar_columns(fields.get("ts", F.lit(None).cast("timestamp_ntz")))
    return calendar | behaviour_columns(
        lambda name: fields.get(name, F.lit(None).cast("double"))
    )


CHURN = FeatureSet(
    key="record_id",
    label="churn_probability",
    numeric=(*NON_TEXT_INPUTS, "hour", "spend_per_transaction"),
    categorical=TEXT_INPUTS,
    derived=_derive_churn_inputs,
)

# All features available to imported churn models. Adds seven derived features and the raw string columns.
CHURN_EXTENDED = replace(
    CHURN,
    numeric=(
        *CHURN.numeric,
        *("day_of_week", "is_weekend", "is_business_hours"),
        *(
            "avg_product_value",
            "engagement_score",
            "high_support_tickets",
            "low_engagement",
        ),
    ),
    derived=_derive_all_inputs,
    texts=TEXT_INPUTS,
)

LAB_NUMERIC = FeatureSet(key="sample_id", label="target", numeric=LAB_FEATURE_COLUMNS)

LAB_MIXED = FeatureSet(
    key="sample_id",
    label="target",
    numeric=(*LAB_FEATURE_COLUMNS, "hour", "day_of_week", "is_weekend"),
    categorical=("category",),
    drop_first=False,
    derived=lambda fields: calendar_columns(fields["ts"]),
)

USER_STATS = FeatureView(
    name="user_stats",
    entity="user_id",
    revision="stat_id",
    features={
        "total_purchases": "bigint",
        "avg_purchase_value": "float",
        "days_since_last_purchase": "bigint",
    },
    ttl=timedelta(days=1),
)

ROLLING_FEATURES = FeatureView(
    name="rolling_features",
    entity="user_id",
    revision="revision",
    features={
        "transaction_count_7d": "bigint",
        "avg_transaction_amount": "double",
        "last_login_days_ago": "bigint",
    },
    ttl=timedelta(days=7),
)
