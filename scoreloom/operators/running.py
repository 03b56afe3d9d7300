"""Skew-resistant running aggregates that spread large keys across tasks.

A window partitioned by key sorts each key in a single task. Here, rows are first range-partitioned by key and sort
order into buckets of roughly equal size. Each bucket gets its own window, offset by the aggregate of earlier buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.logic import all_of, any_of
from scoreloom.functions.numeric import flag
from scoreloom.local import SortedRows
from scoreloom.operators.skew import SAMPLES_PER_BUCKET, sample_for_partitioning

_BUCKET = "_slice"
_IS_ROW = "_is_row"


class RunningAggregate(NamedTuple):
    """An aggregate function and its input. The function must also merge its own partial results: sum, min or max."""

    combine: Callable[[str], Column]
    value: Column


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    *,
    sample_by: Sequence[str] = (),
) -> DataFrame:
    """Add each running aggregate, computed per key up to and including the current row.

    ``order`` sorts ascending with nulls first. End it with a unique id, since tied rows can't be split across buckets.
    ``df`` is scanned more than once, so checkpoint it if it is expensive to compute. If its rows come from an explode,
    pass the source rows' id in ``sample_by`` so that sampling is pushed down below the explode.
    """
    values_df = df.withColumns(
        {name: agg.value for name, agg in aggs.items()}
    ).withColumn(_IS_ROW, F.lit(True))
    sort_keys_df = df.select(*keys, *order)
    sample_df = sample_for_partitioning(sort_keys_df, sample_by)
    bounds = (
        SortedRows([], sort_keys_df.schema)
        if sample_df is None
        else SortedRows.fetch(sample_df, every=SAMPLES_PER_BUCKET)
    )
    bucketed_df = _assign_range_buckets(values_df, bounds)
    if bounds:
        bucketed_df = bucketed_df.unionByName(
            _compute_bucket_offsets(values_df, bounds, keys, aggs),
            allowMissingColumns=True,
        )
    return (
        _accumulate(bucketed_df, [*keys, _BUCKET], [_IS_ROW, *order], aggs)
        .where(_IS_ROW)
        .drop(_BUCKET, _IS_ROW)
    )


def add_row_numbers(
    df: DataFrame, output_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, or across the whole DataFrame if ``by`` is empty."""
    numbered_df = add_running_aggregates(
        df, by, order, {output_col: RunningAggregate(F.sum, F.lit(1))}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: agg.combine(name).over(window) for name, agg in aggs.items()}
    )


def _assign_range_buckets(df: DataFrame, bounds: SortedRows) -> DataFrame:
    """Add each row's bucket index, the number of range bounds less than or equal to its sort key.

    The binary search is unrolled into one projection per step, which keeps it in generated code. Each step determines
    one bit of the index and embeds only the bounds reachable at that step. Don't filter on the result directly:
    Catalyst would push the predicate down through every step, doubling its size each time.
    """
    bucket = F.col(_BUCKET)
    sort_key = F.struct(*bounds.schema.names).cast(bounds.schema.toNullable())
    df = df.withColumns({"_position": sort_key, _BUCKET: F.lit(0)})
    for step in reversed(range(len(bounds).bit_length())):
        pivots = bounds[(1 << step) - 1 :: 2 << step].literal()
        df = df.withColumn(
            _BUCKET, 2 * bucket + flag(F.get(pivots, bucket) <= F.col("_position"))
        )
    return df.drop("_position")


def _compute_bucket_offsets(
    df: DataFrame,
    bounds: SortedRows,
    keys: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one offset row per range bound, holding the aggregates that its key carries into the next bucket."""
    bound = F.col("_cut")
    offset_marker = F.lit(False).alias(_IS_ROW)
    upper_bound = F.get(bounds.literal(), F.col(_BUCKET))
    matches_bound_key = all_of(bound[key].eqNullSafe(F.col(key)) for key in keys)
    bucketed_df = _assign_range_buckets(
        df.where(any_of(F.col(name).isNotNull() for name in aggs)), bounds
    )
    carryover_df = bucketed_df.withColumn("_cut", upper_bound).select(
        _BUCKET,
        offset_marker,
        *[F.when(matches_bound_key, F.col(name)).alias(name) for name in aggs],
    )
    # Buckets with no contributing rows must still propagate the offset from earlier buckets.
    all_buckets = df.sparkSession.range(0, len(bounds), 1, 1).select(
        F.col("id").cast("int").alias(_BUCKET), offset_marker
    )
    bucket_totals = (
        carryover_df.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy(_BUCKET, _IS_ROW)
        .agg(*[agg.combine(name).alias(name) for name, agg in aggs.items()])
        .withColumns({key: upper_bound[key] for key in keys})
    )
    return _accumulate(bucket_totals, [*keys, _IS_ROW], [_BUCKET], aggs).withColumn(
        _BUCKET, F.col(_BUCKET) + 1
    )
