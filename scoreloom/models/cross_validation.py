"""K-fold cross-validation with folds assigned deterministically from row keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.local import local_frame
from scoreloom.models.absorbed_levels import crowded_indicators
from scoreloom.models.base import Dataset, Model, Trainer
from scoreloom.models.evaluation import regression_metrics
from scoreloom.models.least_squares import fetch_triangles, mean_squared_error, solve
from scoreloom.models.linear import LeastSquares
from scoreloom.operators.sampling import assign_folds
from scoreloom.session import checkpoint, run_concurrently

DEFAULT_NUM_FOLDS = 5

# Up to this many rows, fit all folds concurrently, since passes are so short that cores would idle between them. Above
# it, a single fit saturates the cluster, and concurrent fits would only multiply the cached copies of the data.
CONCURRENT_FOLD_ROWS = 50_000_000

_FOLD_FITS_SCHEMA = (
    "fold int, _intercept double, _weights array<double>, fold_rmse double"
)
_COMPARISON_SCHEMA = "model_type string, n_rows bigint, fold_rmse array<double>, mean_rmse double, is_best boolean"


def predict_out_of_fold_linear(
    dataset: Dataset, folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Return each row's ``fold``, its out-of-fold least-squares prediction and that fold's RMSE."""
    folded_df = assign_folds(dataset.rows, dataset.key, folds)
    fits_df = local_frame(
        folded_df.sparkSession,
        _fit_linear_folds(replace(dataset, rows=folded_df)),
        _FOLD_FITS_SCHEMA,
    )
    terms = F.zip_with("features", "_weights", lambda value, weight: value * weight)
    predicted = F.aggregate(
        terms, F.col("_intercept"), lambda acc, term: acc + term
    ).alias("predicted")
    return folded_df.join(F.broadcast(fits_df), "fold", "left").select(
        dataset.key, "fold", "actual", predicted, "fold_rmse"
    )


def compare_trainers(
    dataset: Dataset, trainers: Sequence[Trainer], folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Cross-validate each trainer on the same folds.

    ``is_best`` marks the trainer with the lowest mean RMSE. Ties go to the first one listed.
    """
    spark = dataset.rows.sparkSession
    folded = replace(
        dataset, rows=checkpoint(assign_folds(dataset.rows, dataset.key, folds))
    )
    fold_sizes = dict(folded.rows.groupBy("fold").count().collect())
    _require_folds(len(fold_sizes), folds)
    row_count = sum(fold_sizes.values())
    parallelism = folds if row_count <= CONCURRENT_FOLD_ROWS else 1
    fold_rmses = run_concurrently(
        spark,
        [
            partial(_cross_validate, folded, trainer, folds, parallelism)
            for trainer in trainers
        ],
    )
    mean_rmses = [fmean(rmses) for rmses in fold_rmses]
    results = [
        {
            "model_type": trainer.model_type,
            "n_rows": row_count,
            "fold_rmse": fold_rmses[index],
            "mean_rmse": mean_rmses[index],
            "is_best": index == mean_rmses.index(min(mean_rmses)),
        }
        for index, trainer in enumerate(trainers)
    ]
    return local_frame(spark, results, _COMPARISON_SCHEMA)


def _cross_validate(
    folded: Dataset, trainer: Trainer, folds: int, at_once: int
) -> list[float]:
    if isinstance(trainer, LeastSquares):
        return [fit["fold_rmse"] for fit in _fit_linear_folds(folded)]
    tasks = [partial(_evaluate_fold, folded, trainer, fold) for fold in range(folds)]
    return [
        rmse for _, rmse in run_concurrently(folded.rows.sparkSession, tasks, at_once)
    ]


def _evaluate_fold(folded: Dataset, trainer: Trainer, fold: int) -> tuple[Model, float]:
    model = trainer.fit(folded.where(F.col("fold") != fold))
    return (
        model,
        regression_metrics(model.predict(folded.rows.where(F.col("fold") == fold)))
        .first()
        .rmse,
    )


def _fit_linear_folds(folded: Dataset) -> list[dict]:
    if not crowded_indicators(folded.signature):
        return _fit_folds_from_r_factors(folded.rows)
    fold_ids = sorted(
        fold for (fold,) in folded.rows.select("fold").distinct().collect()
    )
    _require_folds(len(fold_ids), 2)
    results = run_concurrently(
        folded.rows.sparkSession,
        [partial(_evaluate_fold, folded, LeastSquares(), fold) for fold in fold_ids],
    )
    return [
        {
            "fold": fold,
            "_intercept": model.intercept,
            "_weights": model.weights,
            "fold_rmse": rmse,
        }
        for fold, (model, rmse) in zip(fold_ids, results)
    ]


def _fit_folds_from_r_factors(df: DataFrame) -> list[dict]:
    """Fit and evaluate all folds in one pass, stacking the per-fold R factors to form each training set."""
    r_factors = fetch_triangles(df, F.col("fold"))
    _require_folds(len(r_factors), 2)
    fits = []
    for fold in sorted(r_factors):
        intercept, weights = solve(
            np.vstack(
                [r_factors[other] for other in sorted(r_factors) if other != fold]
            )
        )
        rmse = math.sqrt(mean_squared_error(r_factors[fold], intercept, weights))
        fits.append(
            {
                "fold": fold,
                "_intercept": intercept,
                "_weights": weights.tolist(),
                "fold_rmse": rmse,
            }
        )
    return fits


def _require_folds(num_nonempty: int, folds: int) -> None:
    if num_nonempty < folds:
        raise MissingDataError(f"there are too few rows to fill {folds} folds")
