"""Table locations and schemas for the data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from scoreloom.operators.feature_view import FeatureView
from scoreloom.operators.scaling import SCALER_SCHEMA
from scoreloom.presets import CHURN, CHURN_MODEL, CHURN_EXTENDED
from scoreloom.session import new_scratch_path
from scoreloom.sources.dated import DatePartitionedTable
from scoreloom.sources.requests import VALIDATION_ERRORS_TYPE
from scoreloom.sources.schemas import CUSTOMER_RECORD_SCHEMA, TABLE_SCHEMAS
from scoreloom.sources.upsert import BATCH, BatchLog, UpsertTable
from scoreloom.tracking.metric_log import MetricLog
from scoreloom.tracking.registry import Registry
from scoreloom.tracking.serving import RegisteredModel

_CUSTOMERS_SCHEMA = TABLE_SCHEMAS["customer_days"]
_PROCESSED_SCHEMA = f"{_CUSTOMERS_SCHEMA}, hour int, spend_per_transaction double"
_TRAINING_SETS_SCHEMA = "record_id bigint, split string, features array<double>, feature_layout bigint, churn_probability double"
_MANIFESTS_SCHEMA = "feature_columns array<string>, numeric_columns array<string>, label_col string, prepared_partition string"
_DAILY_MODELS_SCHEMA = (
    "n_rows bigint, intercept double, weights array<double>, train_rmse double, train_r2 double, "
    "signature array<struct<name: string, column: string, level: string, mean: double, scale: double>>"
)
_SCORES_SCHEMA = (
    "record_id bigint, customer_id string, churn_probability double, model_version bigint, model_stage string, "
    "risk_category string"
)
_SUMMARIES_SCHEMA = (
    "prediction_date date, total_customers bigint, model_version bigint, model_stage string, "
    "risk_distribution map<string, bigint>, "
    "churn_stats struct<mean: double, std: double, min: double, max: double, high_risk_count: bigint>"
)
_ALERTS_SCHEMA = (
    "prediction_date date, alert_rank int, record_id bigint, customer_id string, churn_probability double, "
    "high_risk_count bigint"
)
_SANITY_INPUTS_SCHEMA = (
    f"record_id bigint, customer_id string, {CUSTOMER_RECORD_SCHEMA}"
)
_CATEGORY_TOTALS_SCHEMA = "category string, avg_value double, total_value double, value_count bigint, avg_value_squared double"
_USER_STATS_SCHEMA = (
    "user_id bigint, event_timestamp timestamp_ntz, total_purchases bigint, avg_purchase_value float, "
    "days_since_last_purchase bigint"
)
_REQUEST_SCORES_SCHEMA = (
    "request_id bigint, record_pos int, model_version bigint, churn_probability double"
)
_REJECTIONS_SCHEMA = (
    f"request_id bigint, received_at timestamp_ntz, faults {VALIDATION_ERRORS_TYPE}"
)
_MONITORING_SCHEMA = (
    "window_start timestamp_ntz, model_version bigint, prediction_count bigint, avg_churn_score double, "
    "high_risk_count bigint"
)
_PURCHASES_SCHEMA = "user_id bigint, total_purchases bigint, avg_purchase_value float, last_purchase_at timestamp_ntz"


class Lake:
    """Data lake tables under one root, which may be any URI Spark can write to. Tables are created on first write.

    The model registry is also stored under the root unless ``registry_root`` is set.
    """

    def __init__(
        self, spark: SparkSession, root: str, registry_root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.registry = Registry(
            spark, str(registry_root or self.path("registry")).rstrip("/")
        )
        self.churn_model = RegisteredModel(
            self.registry, CHURN_MODEL, CHURN, CHURN_EXTENDED
        )
        self.metric_log = MetricLog(spark, self.path("metric_log"))

        self.raw_customers = self._dated("raw_data", "ds", _CUSTOMERS_SCHEMA)
        self.accepted_customers = self._dated("accepted_data", "ds", _CUSTOMERS_SCHEMA)
        self.quarantine = self._dated(
            "quarantine", "ds", f"{_CUSTOMERS_SCHEMA}, broken_rules array<string>"
        )
        self.processed_customers = self._dated(
            "processed_data", "ds", _PROCESSED_SCHEMA
        )
        self.training_sets = self._dated(
            "prepared_data/sets", "ds", _TRAINING_SETS_SCHEMA
        )
        self.scalers = self._dated("prepared_data/scalers", "ds", SCALER_SCHEMA)
        self.manifests = self._dated(
            "prepared_data/manifests", "ds", _MANIFESTS_SCHEMA, "json"
        )
        self.daily_models = self._dated(
            "daily_models", "data_date", _DAILY_MODELS_SCHEMA, flat=True
        )
        self.lab_snapshots = self._dated(
            "lab_samples", "snapshot_date", TABLE_SCHEMAS["lab_samples"], flat=True
        )

        self.predictions = self._dated(
            "predictions",
            "prediction_date",
            f"{_SCORES_SCHEMA}, is_fallback boolean",
            flat=True,
        )
        self.summaries = self._dated(
            "reports/summaries", "prediction_date", _SUMMARIES_SCHEMA, "json"
        )
        self.alerts = self._dated(
            "reports/alerts", "prediction_date", _ALERTS_SCHEMA, "json"
        )
        self.sanity_inputs = self._dated(
            "sanity/inputs", "ds", _SANITY_INPUTS_SCHEMA, flat=True
        )
        self.sanity_scores = self._dated(
            "sanity/scores", "prediction_date", _SCORES_SCHEMA, flat=True
        )

        self.usage_files = self._dated(
            "usage/files", "file_date", "line_text string", "text"
        )
        self.malformed_usage = self._dated(
            "usage/malformed", "file_date", "line_text string"
        )
        self.usage_totals = self._dated(
            "usage/totals", "file_date", _CATEGORY_TOTALS_SCHEMA, "csv"
        )
        self.category_features = self._dated(
            "features/categories",
            "file_date",
            f"{_CATEGORY_TOTALS_SCHEMA}, event_timestamp timestamp_ntz",
        )
        self.user_snapshots = self._dated(
            "features/user_snapshots", "snapshot_date", _USER_STATS_SCHEMA, flat=True
        )
        self.user_history = self._dated(
            "features/user_history", "stat_date", _USER_STATS_SCHEMA, flat=True
        )

        self.live_request_scores = BatchLog(
            spark, self.path("live/request_scores"), _REQUEST_SCORES_SCHEMA
        )
        self.live_rejections = BatchLog(
            spark, self.path("live/rejected_requests"), _REJECTIONS_SCHEMA
        )
        self.live_malformed_usage = BatchLog(
            spark, self.path("live/malformed_usage"), TABLE_SCHEMAS["usage_csv_lines"]
        )
        self.live_monitoring = self._upserted(
            "live/monitoring", _MONITORING_SCHEMA, "window_start", "model_version"
        )
        self.live_categories = self._upserted(
            "live/categories",
            f"{_CATEGORY_TOTALS_SCHEMA}, last_file_date date",
            "category",
        )
        self.live_purchases = self._upserted(
            "live/purchases", _PURCHASES_SCHEMA, "user_id"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, registry_root: str | None = None) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), registry_root)

    def path(self, name: str) -> str:
        """Return the path to ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def online_table(self, view: FeatureView) -> UpsertTable:
        """Return a view's table of latest rows per entity. Ties on timestamp and revision go to the latest batch."""
        table_path = self.path(f"online/{view.name}")
        return UpsertTable(
            self.spark,
            table_path,
            view.schema,
            [view.entity],
            lambda df: view.newest(df, BATCH),
        )

    def _dated(
        self,
        name: str,
        date_col: str,
        schema: str,
        format: str = "parquet",
        flat: bool = False,
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(name), date_col, schema, format, flat
        )

    def _upserted(self, name: str, schema: str, *keys: str) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), schema, keys)
