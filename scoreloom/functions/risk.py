"""Risk bands for churn scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.numeric import as_column, finite_or_null, is_finite

# Risk bands in ascending order, and the score thresholds between them.
LOW, MEDIUM, HIGH = BANDS = ("Low Risk", "Medium Risk", "High Risk")
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7

UNBANDED = "Unbanded"


def risk_band(score: Column | str, default: str | None = None) -> Column:
    """Bucket a batch score into (0, 0.3], (0.3, 0.7] or (0.7, 1]. Return ``default`` for any other score."""
    score = as_column(score)
    band = (
        F.when(score <= MEDIUM_RISK_THRESHOLD, LOW)
        .when(score <= HIGH_RISK_THRESHOLD, MEDIUM)
        .otherwise(HIGH)
    )
    return F.when((score > 0) & (score <= 1), band).otherwise(default)


def unbounded_risk_band(score: Column | str) -> Column:
    """Bucket a single-customer score. Lower bounds are inclusive and the outer bands are unbounded."""
    score = finite_or_null(score)
    return (
        F.when(score < MEDIUM_RISK_THRESHOLD, LOW)
        .when(score < HIGH_RISK_THRESHOLD, MEDIUM)
        .when(score >= HIGH_RISK_THRESHOLD, HIGH)
    )


def is_high_risk(score: Column | str) -> Column:
    """Check whether a score should trigger an alert. Finite scores above 1 do, despite having no batch risk band."""
    return (as_column(score) > HIGH_RISK_THRESHOLD) & is_finite(score)
