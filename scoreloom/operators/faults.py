"""Fault injection: add a known fraction of nulls or outliers to a table to test cleaning and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.draws import DEFAULT_SEED
from scoreloom.operators.sampling import mark_exact_sample

NULL_FRACTION = 0.05
OUTLIER_FRACTION = 0.02
OUTLIER_FACTOR = 10


def blank_values(
    df: DataFrame,
    key: str,
    column: str,
    *,
    fraction: float = NULL_FRACTION,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``column`` to null in exactly ``floor(fraction * n)`` of each group's n rows, flagged ``is_blanked``."""
    flagged_df = mark_exact_sample(df, key, fraction, "is_blanked", by=by, seed=seed)
    return flagged_df.withColumn(column, F.when(~F.col("is_blanked"), F.col(column)))


def inflate_values(
    df: DataFrame,
    key: str,
    column: str,
    *,
    fraction: float = OUTLIER_FRACTION,
    factor: float = OUTLIER_FACTOR,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply ``column`` in exactly ``floor(fraction * n)`` of each group's n rows, flagged ``is_inflated``."""
    flagged_df = mark_exact_sample(df, key, fraction, "is_inflated", by=by, seed=seed)
    return flagged_df.withColumn(
        column, F.col(column) * F.when(F.col("is_inflated"), factor).otherwise(1)
    )
