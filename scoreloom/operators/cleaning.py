"""Selection, casting and clipping of feature columns. All of these are simple projections."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from scoreloom.functions.numeric import (
    pairwise_sum,
    as_float32,
    clip,
    finite_or_zero,
    finite_or_null,
    flag,
)

Bounds = Mapping[str, tuple[float, float]]

NUMERIC_TYPES = (NumericType, BooleanType)
CATEGORICAL_TYPES = (StringType,)


def columns_of_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns with the given types, in schema order. Names in ``exclude`` need not exist."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def finite_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that cast the columns to double, replacing NaN and infinite values with null."""
    dtypes = dict(df.dtypes)
    return {name: finite_or_null(name, dtypes[name]) for name in columns}


def zero_filled_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that cast the columns to double, replacing null, NaN and infinite values with 0."""
    dtypes = dict(df.dtypes)
    return {name: finite_or_zero(name, dtypes[name]) for name in columns}


def float32_features(
    df: DataFrame, key: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the key, plus all other non-excluded numeric and boolean columns as finite 32-bit floats."""
    feature_cols = columns_of_type(df, NUMERIC_TYPES, exclude=[key, *exclude])
    return df.select(key, *[as_float32(name).alias(name) for name in feature_cols])


def clip_columns(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column to its bounds and add ``clipped_count``, the number of values clipped in each row."""
    clipped = {
        name: clip(name, lower, upper) for name, (lower, upper) in bounds.items()
    }
    clipped_count = pairwise_sum(
        flag(value != F.col(name)) for name, value in clipped.items()
    )
    return df.withColumn("clipped_count", clipped_count).withColumns(clipped)


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``missing_count``, the number of ``columns`` that are null, NaN or infinite in each row."""
    values = finite_columns(df, columns).values()
    return df.withColumn(
        "missing_count", pairwise_sum(flag(value.isNull()) for value in values)
    )
