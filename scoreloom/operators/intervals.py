"""Point-in-interval aggregation: the maximum value over the intervals that cover each timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal
from scoreloom.operators.joins import lookup_join

# Number of bits needed to represent any timestamp in the years 1 to 9999 in microseconds.
_TIME_BITS = 59


def max_over_covering_intervals(
    points: DataFrame, time_col: str, intervals: DataFrame, value_col: str
) -> DataFrame:
    """Return each distinct covered timestamp with the maximum ``value_col`` of the intervals that cover it.

    Intervals are half-open, ``[since, until)``, and unbounded if ``until`` is null. As in a segment tree, time is split
    into blocks of every power-of-two size. An interval maps to its first and last complete block of each size, which
    together cover it, and a point joins to its enclosing block of each size. This avoids a range join between points
    and intervals, however many of them overlap.
    """
    size = F.col("_size")
    block_sizes = F.explode(F.lit([1 << bits for bits in range(_TIME_BITS + 1)])).alias(
        "_size"
    )
    first = F.call_function("div", _to_micros("since") + size - 1, size)
    last = (
        F.call_function(
            "div", F.coalesce(_to_micros("until"), F.lit(1 << _TIME_BITS)), size
        )
        - 1
    )
    interval_blocks = (
        intervals.select("*", block_sizes)
        .where(first <= last)
        .withColumn("_block", F.explode(F.array(first, last)))
    )
    block_maxima = interval_blocks.groupBy("_size", "_block").agg(
        F.max(value_col).alias(value_col)
    )
    block_index = F.call_function("div", _to_micros(time_col), size)
    point_blocks = (
        points.select(time_col)
        .distinct()
        .select(time_col, block_sizes)
        .withColumn("_block", block_index)
    )
    return (
        lookup_join(point_blocks, block_maxima, ["_size", "_block"], "inner")
        .groupBy(time_col)
        .agg(F.max(value_col).alias(value_col))
    )


def _to_micros(time_col: str) -> Column:
    return (
        (F.col(time_col) - time_literal(datetime.min)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")
