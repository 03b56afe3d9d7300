"""Numeric expressions that treat null, NaN and infinite values as missing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    # Spark orders NaN above infinity, so one comparison covers NaN and both infinities.
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str, data_type: str = "double") -> Column:
    """Cast to double, replacing missing values with null. Boolean true becomes 1.

    Pass the value's SQL type as ``data_type`` to skip the check for integers and booleans. This matters in wide
    projections: the JVM won't JIT-compile a generated method larger than 8,000 bytes.
    """
    number = as_column(value).cast("double")
    return (
        F.when(F.abs(number) < math.inf, number)
        if data_type in ("float", "double", "string")
        else number
    )


def finite_or_zero(value: Column | str, data_type: str = "double") -> Column:
    """Cast to double, replacing missing values with 0."""
    return F.coalesce(finite_or_null(value, data_type), F.lit(0.0))


def as_float32(value: Column | str) -> Column:
    """Cast to the nearest 32-bit float, returning 0 if the value is missing or overflows."""
    float_value = as_column(value).cast("float")
    return F.when(is_finite(float_value), float_value).otherwise(F.lit(0).cast("float"))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves null and NaN."""
    value = as_column(value)
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def smoothed_ratio(total: Column | str, count: Column | str) -> Column:
    """Compute ``total / (count + 1)``; null if either input is missing or the divisor is 0."""
    return F.try_divide(finite_or_null(total), finite_or_null(count) + 1)


def pairwise_sum(terms: Iterable[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    mid = len(terms) // 2
    return pairwise_sum(terms[:mid]) + pairwise_sum(terms[mid:])


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Compute the weighted sum of the named columns, treating missing values as 0."""
    return pairwise_sum(
        finite_or_zero(name) * weight for name, weight in weights.items()
    )


def logistic(logit: Column | str) -> Column:
    """Apply the sigmoid function to map a logit to a score from 0 to 1."""
    return 1 / (1 + F.exp(-as_column(logit)))
