"""Feature standardization using the mean and population standard deviation.

Spark ML's ``StandardScaler`` uses the sample standard deviation and fits one dataset at a time. These functions fit
all groups at once and represent the fitted scalers as a table with one row per group and feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.functions.arrays import array_position_or_zero, one_hot_slices
from scoreloom.functions.numeric import as_column
from scoreloom.operators.cleaning import zero_filled_columns, finite_columns
from scoreloom.operators.encoding import fit_levels, indicator_name
from scoreloom.operators.feature_set import Feature, FeatureSet, Signature
from scoreloom.operators.joins import materialize_if_small, lookup_join
from scoreloom.operators.medians import exact_medians, sketch_medians

SCALER_SCHEMA = "feature_no int, feature string, column_name string, level string, mean double, scale double"
_SCALER_COLUMNS = ("feature_no", "feature", "column_name", "level", "mean", "scale")


def standardize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Standardize each column using the per-group statistics of its finite values. Missing values become null."""
    finite_df = df.withColumns(finite_columns(df, columns))
    stats_df = finite_df.groupBy(*by).agg(
        *[_mean(name).alias(f"_mean_{name}") for name in columns],
        *[_scale(name).alias(f"_scale_{name}") for name in columns],
    )
    scaled_cols = {name: _scale_value(name, F.col(name)) for name in columns}
    return (
        lookup_join(finite_df, stats_df, by)
        .withColumns(scaled_cols)
        .select(*df.columns)
    )


def fill_and_standardize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute each column's missing values with the group median, then :func:`standardize` it.

    The imputed column's moments are derived from the median and the observed values' moments, avoiding an extra pass.
    """
    finite_cols = finite_columns(df, columns)
    moments = [
        F.struct(
            _mean(name).alias("mean"),
            F.var_pop(name).alias("spread"),
            _has_variance(name).alias("varies"),
        ).alias(name)
        for name in columns
    ]
    summaries = materialize_if_small(
        sketch_medians(df, columns, by, F.count("*").alias("_rows"), *moments)
    )
    medians = exact_medians(df, columns, by, summaries.drop("_rows", *columns))
    scaler_cols = {}
    for name in columns:
        observed_stats = F.col(name)
        missing_rate = 1 - F.col(f"_size_{name}") / F.col("_rows")
        delta = F.col(f"_median_{name}") - observed_stats["mean"]
        stddev = F.sqrt(
            (1 - missing_rate)
            * (observed_stats["spread"] + missing_rate * delta * delta)
        )
        scaler_cols[f"_mean_{name}"] = observed_stats["mean"] + missing_rate * delta
        scaler_cols[f"_scale_{name}"] = F.when(
            observed_stats["varies"], stddev
        ).otherwise(1.0)
    medians = medians.withColumnsRenamed({name: f"_median_{name}" for name in columns})
    stats_df = (
        lookup_join(medians, summaries, by)
        .withColumns(scaler_cols)
        .select(*medians.columns, *scaler_cols)
    )
    scaled_cols = {
        name: _scale_value(name, F.coalesce(finite_cols[name], f"_median_{name}"))
        for name in columns
    }
    return lookup_join(df, stats_df, by).withColumns(scaled_cols).select(*df.columns)


def fit_scalers(
    df: DataFrame, features: FeatureSet, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a scaler per group, with numeric features first, then one-hot indicators for the group's categorical levels.

    Missing values are treated as 0. Rows for numeric features also include the group's ``record_count``.
    """
    feature_stats = [
        F.struct(
            F.lit(index),
            F.lit(name),
            F.lit(name),
            F.lit(None),
            _mean(name),
            _scale(name),
        )
        for index, name in enumerate(features.numeric)
    ]
    row_count = F.count("*")
    stats_array = F.when(
        row_count > 0, F.array(*feature_stats).cast(f"array<struct<{SCALER_SCHEMA}>>")
    )
    numeric_scalers = (
        df.withColumns(zero_filled_columns(df, features.numeric))
        .groupBy(*by)
        .agg(stats_array.alias("_entries"), row_count.alias("record_count"))
        .select(*by, F.inline("_entries"), "record_count")
    )
    if not features.categorical:
        return numeric_scalers
    return numeric_scalers.unionByName(
        _fit_indicators(df, features, by), allowMissingColumns=True
    )


def apply_scalers(
    df: DataFrame, scalers: DataFrame, features: FeatureSet, by: Sequence[str]
) -> DataFrame:
    """Apply each group's scaler to its rows, adding the ``features`` array and its ``feature_layout`` hash."""
    group_scalers = scalers.groupBy(*by).agg(
        feature_layout(collect_in_feature_order("feature")).alias("feature_layout"),
        *[
            _get_feature_statistic(name, "mean").alias(f"_mean_{name}")
            for name in features.numeric
        ],
        *[
            _get_feature_statistic(name, "scale").alias(f"_scale_{name}")
            for name in features.numeric
        ],
        *[_indicator_values(name).alias(f"_{name}") for name in features.categorical],
    )
    positions = {
        f"_at_{name}": array_position_or_zero(F.col(f"_{name}.levels"), F.col(name))
        for name in features.categorical
    }
    subarrays = [
        F.array(
            *[
                _scale_value(name, value)
                for name, value in zero_filled_columns(df, features.numeric).items()
            ]
        )
    ]
    for name in features.categorical:
        subarrays += one_hot_slices(
            F.col(f"_{name}.off"), F.col(f"_{name}.on"), F.col(f"_at_{name}")
        )
    joined_df = lookup_join(df, group_scalers, by, "inner").withColumns(positions)
    return joined_df.select(
        *df.columns, F.concat(*subarrays).alias("features"), "feature_layout"
    )


def scaler_to_signature(scaler: DataFrame) -> Signature:
    """Convert a single group's scaler to a signature. Only one row per feature is collected to the driver."""
    rows = sorted(scaler.select(*_SCALER_COLUMNS).collect())
    if not rows:
        raise MissingDataError("there are no rows to fit a scaler on")
    return Signature(
        tuple(
            Feature(row.feature, row.column_name, row.level, row.mean, row.scale)
            for row in rows
        )
    )


def compute_feature_drift(
    df: DataFrame, signature: Signature, by: Sequence[str]
) -> DataFrame:
    """Compute each scaled feature's mean and standard deviation per group. The training baselines are 0 and 1."""
    scaled_df = df.withColumns(
        {f"_value_{index}": value for index, value in enumerate(signature.inputs(df))}
    )
    feature_stats = [
        F.struct(
            F.lit(name),
            F.count("*"),
            F.avg(f"_value_{index}"),
            F.stddev_pop(f"_value_{index}"),
        )
        for index, name in enumerate(signature.names)
    ]
    report_schema = "array<struct<feature: string, record_count: bigint, scaled_mean: double, scaled_std: double>>"
    stats_df = scaled_df.groupBy(*by).agg(
        F.array(*feature_stats).cast(report_schema).alias("_entries")
    )
    return stats_df.select(*by, F.inline("_entries"))


def collect_in_feature_order(
    value: Column | str, condition: Column | None = None
) -> Column:
    """Collect ``value`` from scaler rows into an array ordered by ``feature_no``, with an optional row filter."""
    entry = F.struct("feature_no", as_column(value).alias("value"))
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )["value"]


def feature_layout(names: Column) -> Column:
    """Hash the ordered feature names so that stored feature arrays can be validated against a manifest."""
    return F.xxhash64(names)


def _fit_indicators(
    df: DataFrame, features: FeatureSet, by: Sequence[str]
) -> DataFrame:
    """Derive each indicator's mean and scale from its level's relative frequency, without one-hot encoding any rows."""
    frequency = F.col("share")
    return fit_levels(
        df, features.categorical, by, drop_first=features.drop_first
    ).select(
        *by,
        (F.col("indicator_no") + len(features.numeric)).cast("int").alias("feature_no"),
        indicator_name(F.col("column_name"), F.col("level")).alias("feature"),
        "column_name",
        "level",
        frequency.alias("mean"),
        F.when(frequency < 1, F.sqrt(frequency * (1 - frequency)))
        .otherwise(1.0)
        .alias("scale"),
    )


def _scale_value(column: str, value: Column) -> Column:
    return (value - F.col(f"_mean_{column}")) / F.col(f"_scale_{column}")


def _get_feature_statistic(name: str, statistic: str) -> Column:
    return F.max(F.when(F.col("feature") == name, F.col(statistic)))


def _indicator_values(column: str) -> Column:
    """Collect a categorical column's levels and the scaled values of 0 and 1 for each indicator."""
    matches_column = F.col("column_name") == column
    mean = F.col("mean")
    scale = F.col("scale")
    return F.struct(
        collect_in_feature_order("level", matches_column).alias("levels"),
        collect_in_feature_order((0 - mean) / scale, matches_column).alias("off"),
        collect_in_feature_order((1 - mean) / scale, matches_column).alias("on"),
    )


def _has_variance(column: str) -> Column:
    # Floating-point error can give a constant column a tiny standard deviation, which must not be scaled up to 1.
    return (F.min(column) < F.max(column)) & (F.stddev_pop(column) > 0)


def _mean(column: str) -> Column:
    return F.when(_has_variance(column), F.avg(column)).otherwise(F.min(column))


def _scale(column: str) -> Column:
    return F.when(_has_variance(column), F.stddev_pop(column)).otherwise(1.0)
