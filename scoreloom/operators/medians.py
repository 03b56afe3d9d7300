"""Distributed medians and median imputation for groups too large for one task.

Spark's built-in ``median`` holds every distinct value of a group in the memory of a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.cleaning import finite_columns
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.running import RunningAggregate, add_running_aggregates
from scoreloom.session import checkpoint

# A quantile sketch's relative rank error is at most 1 / accuracy. A coarse sketch is enough to bracket an exact median.
MEDIAN_ACCURACY = 10_000
_BRACKET_ACCURACY = 1_000
_BRACKET = [0.5 - 3 / _BRACKET_ACCURACY, 0.5 + 3 / _BRACKET_ACCURACY]


def approximate_medians(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the approximate median of each column's finite values per group, in a single pass."""
    finite_df = frame.withColumns(finite_columns(frame, columns))
    return finite_df.groupBy(*by).agg(
        *[
            F.percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias(name)
            for name in columns
        ]
    )


def sketch_medians(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Run the first pass of :func:`exact_medians`, also computing any ``extra_aggs`` over the finite values."""
    return (
        frame.withColumns(finite_columns(frame, columns))
        .groupBy(*by)
        .agg(
            *[F.count(name).alias(f"_size_{name}") for name in columns],
            *[
                F.percentile_approx(name, _BRACKET, _BRACKET_ACCURACY).alias(
                    f"_bracket_{name}"
                )
                for name in columns
            ],
            *extra_aggs,
        )
    )


def exact_medians(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of each column's finite values per group, averaging the middle two for even counts.

    A quantile sketch bounds the median. A second pass counts the values below and above the bounds and each distinct
    value between them, so less than 1% of the values are shuffled and ranked. Groups with no finite values are omitted.
    """
    finite_df = frame.withColumns(finite_columns(frame, columns)).select(*by, *columns)
    bounds_df = sketch_medians(frame, columns, by) if sketches is None else sketches
    column_structs = [
        F.struct(
            F.lit(index).alias("_column"),
            F.col(name).alias("_value"),
            F.col(f"_size_{name}").alias("_size"),
            F.col(f"_bracket_{name}").alias("_bracket"),
        )
        for index, name in enumerate(columns)
    ]
    value = F.col("_value")
    size = F.col("_size")
    bounds = F.col("_bracket")
    candidate_value = F.when(value.between(bounds[0], bounds[1]), value)
    counts_df = (
        lookup_join(finite_df, bounds_df, by)
        .select(*by, F.inline(F.array(*column_structs)))
        .where(value.isNotNull())
        .groupBy(
            *by,
            "_column",
            "_size",
            (value > bounds[1]).alias("_above"),
            candidate_value.alias("_value"),
        )
        .agg(F.count("*").alias("_count"))
    )
    rank_agg = {"_rank": RunningAggregate(F.sum, F.col("_count"))}
    ranked_df = add_running_aggregates(
        checkpoint(counts_df), [*by, "_column"], ["_above", "_value"], rank_agg
    )
    median_rows = ranked_df.where(
        (2 * F.col("_rank") >= size) & (2 * (F.col("_rank") - F.col("_count")) <= size)
    )
    checked_value = F.coalesce(
        value, F.raise_error(F.lit("the quantile sketch missed a median"))
    )
    return median_rows.groupBy(*by).agg(
        *[
            F.avg(F.when(F.col("_column") == index, checked_value)).alias(name)
            for index, name in enumerate(columns)
        ]
    )


def fill_with_medians(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    exact: bool = True,
) -> DataFrame:
    """Cast the columns to double and impute missing values with the group median, or null if the group has none."""
    medians = (exact_medians if exact else approximate_medians)(frame, columns, by)
    joined_df = lookup_join(
        frame,
        medians.withColumnsRenamed({name: f"_median_{name}" for name in columns}),
        by,
    )
    imputed = {
        name: F.coalesce(value, f"_median_{name}")
        for name, value in finite_columns(frame, columns).items()
    }
    return joined_df.withColumns(imputed).select(*frame.columns)
