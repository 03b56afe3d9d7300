"""Single-model experiments: train a model, evaluate it, and log the run with its artifacts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_now
from scoreloom.functions.draws import DEFAULT_SEED
from scoreloom.functions.logic import all_of
from scoreloom.functions.numeric import is_finite
from scoreloom.lake import Lake
from scoreloom.local import local_frame
from scoreloom.models.base import Dataset, Model, Trainer
from scoreloom.models.evaluation import split_metrics, with_errors
from scoreloom.models.linear import INTERCEPT, LeastSquares, LinearModel
from scoreloom.models.storage import load_model
from scoreloom.models.tree_model import TreeModel
from scoreloom.models.trees import GradientBoosting, RandomForest
from scoreloom.operators.feature_set import Signature
from scoreloom.operators.ranking import get_first_rows
from scoreloom.operators.sampling import TEST, TEST_FRACTION, exact_split
from scoreloom.presets import LAB_MIXED, LAB_NUMERIC
from scoreloom.session import run_concurrently
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.files import list_data_files
from scoreloom.sources.tables import write_json, write_snapshot
from scoreloom.tracking.registry import Registry, Run
from scoreloom.tracking.runs import get_latest_runs

LINEAR_MODEL = "lab_linear_regression"
LAB_EXPERIMENT = "lab_regression"
SAMPLE_ROWS = 100
TOP_FEATURES = 10


@dataclass(frozen=True)
class ExperimentResult:
    """A run, its model reloaded from storage, and that model's predictions on the train and test sets."""

    run: Run
    model: Model
    predictions: DataFrame


def run_experiment(
    registry: Registry, experiment: str, dataset: Dataset, trainer: Trainer
) -> ExperimentResult:
    """Fit a model on the training set, save it, and log its parameters and its train and test metrics.

    Metrics are computed with the reloaded model, so they reflect the saved artifact. A linear model's coefficients are
    also logged as metrics.
    """
    run = Run(experiment, trainer.model_type, tags={"model_type": trainer.model_type})
    registry.log_model(run, trainer.fit(dataset.train), dataset.train)
    model = load_model(registry.spark, registry.artifact(run.run_id, "model"))
    scored = model.predict(dataset.rows).drop("features")
    predictions = write_snapshot(scored, registry.artifact(run.run_id, "predictions"))

    run.metrics = split_metrics(predictions)
    if isinstance(model, LinearModel):
        run.metrics |= {
            INTERCEPT: model.intercept,
            **{f"coefficient_{i}": w for i, w in enumerate(model.weights)},
        }
    run.params = {
        "n_samples": int(run.metrics["n_train"] + run.metrics["n_test"]),
        "n_features": len(dataset.signature.features),
        "test_size": TEST_FRACTION,
        "random_state": DEFAULT_SEED,
        **trainer.params,
    }
    registry.log_run(run)
    return ExperimentResult(run, model, predictions)


def register_linear_model(
    registry: Registry, samples: DataFrame, name: str = LINEAR_MODEL
) -> ExperimentResult:
    """Fit a linear model on the unscaled numeric features of complete samples, and register it as a new version."""
    key = LAB_NUMERIC.key
    label = LAB_NUMERIC.label
    numeric_cols = LAB_NUMERIC.numeric
    complete_rows = samples.where(
        all_of(map(is_finite, (*numeric_cols, label)))
    ).select(key, *numeric_cols, label)
    dataset = Dataset.of(
        exact_split(complete_rows, key), key, label, Signature.of_columns(numeric_cols)
    )
    result = run_experiment(registry, name, dataset, LeastSquares())
    write_csv(
        get_first_rows(complete_rows, key, SAMPLE_ROWS),
        registry.artifact(result.run.run_id, "sample_data"),
    )
    registry.register_run(name, result.run, result.run.tags)
    return result


def run_forest_experiment(
    lake: Lake,
    samples: DataFrame,
    forest: RandomForest = RandomForest(),
    run_date: date | None = None,
) -> ExperimentResult:
    """Snapshot the samples, fit a random forest on their numeric, categorical and time features, and log artifacts.

    The top feature importances and the test residuals are written as CSV. The experiment's latest runs and a listing
    of this run's files are written as JSON.
    """
    registry, spark = lake.registry, lake.spark
    lake.lab_snapshots.write(
        samples.withColumn("snapshot_date", F.lit(run_date or utc_now().date()))
    )
    result = run_experiment(
        registry, LAB_EXPERIMENT, Dataset.with_split(samples, LAB_MIXED), forest
    )

    def artifact_path(name: str) -> str:
        return registry.artifact(result.run.run_id, name)

    residuals = (
        with_errors(result.predictions)
        .where(F.col("split") == TEST)
        .select("actual", "predicted", "error")
    )
    latest_runs = get_latest_runs(
        registry.runs.where(F.col("experiment") == LAB_EXPERIMENT), registry.metrics
    )
    run_concurrently(
        spark,
        [
            lambda: write_csv(
                get_top_importances(spark, result.model).coalesce(1),
                artifact_path("feature_importances"),
            ),
            lambda: write_csv(residuals, artifact_path("residuals")),
            lambda: write_json(latest_runs, artifact_path("recent_runs")),
        ],
    )
    write_json(list_data_files(spark, artifact_path("")), artifact_path("files"))
    return result


def get_top_importances(
    spark: SparkSession, forest: TreeModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return the forest's ``top_n`` features by importance, ranked from 1 with ties broken by name."""
    ranked = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))[
        :top_n
    ]
    rows = [
        {"importance_rank": rank, "feature": feature, "importance": importance}
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return local_frame(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return a linear model's coefficients, one row per term."""
    rows = [
        {"term": term, "coefficient": value}
        for term, value in model.coefficients.items()
    ]
    return local_frame(spark, rows, "term string, coefficient double")


def log_boosting_curve(
    registry: Registry,
    experiment: str,
    dataset: Dataset,
    trainer: GradientBoosting = GradientBoosting(),
) -> DataFrame:
    """Log and return the train and test RMSE after each boosting round, using the round number as the metric step."""
    run = Run(
        experiment,
        trainer.model_type,
        tags={"model_type": trainer.model_type},
        params=trainer.params,
    )
    model = trainer.fit(dataset.train)
    train_rmse = model.staged_rmse(dataset.train)
    test_rmse = model.staged_rmse(dataset.where(F.col("split") == TEST))
    run.curves = {"train_rmse": train_rmse, "test_rmse": test_rmse}
    registry.log_run(run)
    rows = [
        {"round_no": i + 1, "train_rmse": train_rmse[i], "test_rmse": test_rmse[i]}
        for i in range(len(train_rmse))
    ]
    return local_frame(
        registry.spark, rows, "round_no int, train_rmse double, test_rmse double"
    )
