"""End-to-end pipeline for feature preparation, training and scoring on a full customer table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.lake import Lake
from scoreloom.models.base import Dataset, Trainer
from scoreloom.models.evaluation import split_metrics
from scoreloom.models.linear import LeastSquares
from scoreloom.operators.reports import SCORE
from scoreloom.operators.sampling import exact_split
from scoreloom.operators.scaling import (
    SCALER_SCHEMA,
    feature_layout,
    fit_scalers,
    collect_in_feature_order,
    scaler_to_signature,
)
from scoreloom.operators.validation import check_training_sets, require_passed
from scoreloom.plans.scoring import score_customers
from scoreloom.presets import CHURN, CHURN_MODEL
from scoreloom.session import run_concurrently
from scoreloom.sources import files
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.tables import write_snapshot
from scoreloom.tracking.registry import Run, derive_run_id
from scoreloom.tracking.runs import TRAINING_ID_TAG
from scoreloom.tracking.versions import NEW_VERSION_TAGS

UNLABELLED = "unlabelled"

_SCHEMAS = {
    "records": f"{TABLE_SCHEMAS['customer_days']}, features array<double>, feature_layout bigint, split string",
    "scaler": SCALER_SCHEMA,
    "scores": (
        f"record_id bigint, split string, {SCORE} double, model_version bigint, model_stage string, "
        "risk_category string"
    ),
}


class FullCycle:
    """A pipeline run identified by ``cycle_id``. A rerun resumes after the last completed stage."""

    def __init__(
        self, lake: Lake, cycle_id: str, trainer: Trainer = LeastSquares()
    ) -> None:
        self.lake = lake
        self.cycle_id = cycle_id
        self.trainer = trainer
        self.run_id = derive_run_id(CHURN_MODEL, "cycle", cycle_id)

    def run(self, customers: DataFrame) -> DataFrame:
        """Run the remaining stages and return each record's split and score."""
        self._once("prepare", lambda: self.prepare(customers))
        self._once("train", self.train)
        self._once("score", self.score)
        return self._read("scores")

    def prepare(self, customers: DataFrame) -> None:
        """Write the scaler with its category levels, and the raw records with their features partitioned by split."""
        records = CHURN.derive(customers)
        split_records, scaler = run_concurrently(
            self.lake.spark,
            [
                lambda: exact_split(records, CHURN.key, among=is_finite(CHURN.label)),
                lambda: write_snapshot(
                    fit_scalers(CHURN.labelled(customers), CHURN), self._path("scaler")
                ),
            ],
        )
        signature = scaler_to_signature(scaler)
        layout = feature_layout(F.lit(signature.names)).alias("feature_layout")
        prepared = signature.prepare(split_records).select(
            *customers.columns, "features", layout, "split"
        )
        write_snapshot(
            prepared.fillna({"split": UNLABELLED}), self._path("records"), "split"
        )

    def train(self) -> None:
        """Validate the stored train and test sets, fit and save the model, and register it for staging."""
        registry = self.lake.registry
        scaler = self._read("scaler")
        labelled_records = self._read("records").where(F.col("split") != UNLABELLED)
        manifest = scaler.agg(
            collect_in_feature_order("feature").alias("feature_columns")
        )
        require_passed(check_training_sets(labelled_records, manifest, CHURN.label))

        df = labelled_records.select(
            CHURN.key, "split", "features", F.col(CHURN.label).alias("actual")
        )
        dataset = Dataset(df, CHURN.key, scaler_to_signature(scaler))
        model_type = self.trainer.model_type
        data_date = labelled_records.agg(F.max("ds")).first()[0]
        tags = {
            "model_type": model_type,
            "data_date": data_date,
            TRAINING_ID_TAG: self.cycle_id,
        }
        run = Run(
            CHURN_MODEL, model_type, self.run_id, tags=tags, params=self.trainer.params
        )
        model = self.trainer.fit(dataset.train)
        run.metrics = split_metrics(model.predict(dataset.rows))
        registry.log_model(run, model, dataset.train)
        registry.log_run(run)
        registry.register_run(
            CHURN_MODEL,
            run,
            {**tags, "test_rmse": run.metrics["test_rmse"], **NEW_VERSION_TAGS},
        )

    def score(self) -> None:
        """Reload the registered model version and score every record from its raw columns."""
        model = self.lake.churn_model
        version = model.by_number(
            model.versions.where(F.col("run_id") == self.run_id).first().model_version
        )
        scores = score_customers(self._read("records").drop("features"), version)
        columns = [
            "record_id",
            "split",
            SCORE,
            "model_version",
            "model_stage",
            "risk_category",
        ]
        write_snapshot(scores.select(*columns), self._path("scores"))

    def _once(self, stage: str, run_stage: Callable[[], None]) -> None:
        marker = self._path(f"finished/{stage}")
        if not files.exists(self.lake.spark, marker):
            run_stage()
            files.write_bytes(self.lake.spark, marker)

    def _path(self, name: str) -> str:
        return self.lake.path(f"cycles/{self.cycle_id}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self.lake.spark.read.schema(_SCHEMAS[name]).parquet(self._path(name))
