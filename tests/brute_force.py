"""NumPy reference implementations for test inputs that fit in memory."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from scoreloom.presets import NON_TEXT_INPUTS


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def is_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def to_float_or_zero(value: float | None) -> float:
    return float(value) if is_number(value) else 0.0


def labelled(rows: list[dict], label_col: str = "churn_probability") -> list[dict]:
    return [row for row in rows if is_number(row[label_col])]


def column(rows: list, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def build_churn_matrix(rows: list[dict]) -> tuple[list[str], np.ndarray]:
    """Return the churn feature names and unscaled feature matrix, inferring categorical levels from ``rows``."""
    features = {
        name: [to_float_or_zero(row[name]) for row in rows] for name in NON_TEXT_INPUTS
    }
    features["hour"] = [row["ts"].hour if row["ts"] else 0 for row in rows]
    features["spend_per_transaction"] = [
        (
            to_float_or_zero(row["total_spend_last_30d"]) / (count + 1)
            if count not in (None, -1)
            else 0
        )
        for row in rows
        for count in [row["num_transactions_last_30d"]]
    ]
    for name in ("region", "customer_segment"):
        for level in sorted({row[name] for row in rows} - {None})[1:]:
            features[f"{name}_{level}"] = [row[name] == level for row in rows]
    return list(features), np.array(list(features.values()), dtype=float).T


def standardize(
    matrix: np.ndarray, train_matrix: np.ndarray | None = None
) -> np.ndarray:
    train_matrix = matrix if train_matrix is None else train_matrix
    has_variance = np.ptp(train_matrix, axis=0) > 0
    means = np.where(has_variance, train_matrix.mean(axis=0), train_matrix[0])
    return (matrix - means) / np.where(has_variance, train_matrix.std(axis=0), 1)


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def fit_least_squares(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(add_intercept_column(matrix), labels, rcond=1e-10)[0]


def predictions(
    matrix: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit least squares on the rows selected by ``train_mask`` and return predictions for all rows."""
    scaled = standardize(matrix, matrix[train_mask])
    return add_intercept_column(scaled) @ fit_least_squares(
        scaled[train_mask], labels[train_mask].astype(float)
    )


def rmse(actual: np.ndarray, predicted: np.ndarray) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - rmse(actual, predicted) ** 2 / np.var(actual) if np.ptp(actual) else 1.0
