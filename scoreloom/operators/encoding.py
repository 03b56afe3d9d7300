"""Categorical levels and one-hot encoding.

A level is any non-null string, compared exactly and ordered by code point. Indicators are stored as arrays rather than
columns, because levels such as 'North' and 'north' would produce column names that are ambiguous in Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.arrays import one_hot_slices
from scoreloom.operators.joins import materialize_if_small, lookup_join
from scoreloom.operators.running import add_row_numbers
from scoreloom.session import checkpoint


def indicator_name(column_name: Column, level: Column) -> Column:
    """Build the feature name for a level, such as ``region_North``."""
    return F.concat(column_name, F.lit("_"), level)


def count_levels(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``record_count`` per group, ``column_name`` and ``level``. Null values are counted under a null level."""
    unpivoted_df = df.unpivot(list(by), list(columns), "column_name", "level")
    return unpivoted_df.groupBy(*by, "column_name", "level").agg(
        F.count("*").alias("record_count")
    )


def vocabulary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return every level with its index and its feature name under drop-first encoding. Cardinality is not capped."""
    levels_df = checkpoint(
        count_levels(df, columns, by).where(F.col("level").isNotNull())
    )
    index = F.col("level_index")
    return add_row_numbers(
        levels_df, "level_index", ["level"], by=[*by, "column_name"]
    ).select(
        *by,
        "column_name",
        "level",
        index.cast("int"),
        F.when(index > 0, indicator_name(F.col("column_name"), F.col("level"))).alias(
            "feature_name"
        ),
        "record_count",
    )


def fit_levels(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), *, drop_first: bool
) -> DataFrame:
    """Return the levels to one-hot encode, each with its ``share`` of the group's rows. Cardinality is not capped.

    ``indicator_no`` is a zero-based index within each group, ordered by column and then by level.
    """
    counts_df = checkpoint(count_levels(df, columns, by))
    aggregates = F.sum("record_count").alias("_all"), F.min("level").alias("_first")
    column_stats_df = counts_df.groupBy(*by, "column_name").agg(*aggregates)
    is_encoded = (
        F.col("level") != F.col("_first") if drop_first else F.col("level").isNotNull()
    )
    levels_df = lookup_join(counts_df, column_stats_df, [*by, "column_name"]).where(
        is_encoded
    )
    indexed_df = levels_df.withColumn(
        "_column_no", F.array_position(F.lit(list(columns)), F.col("column_name"))
    )
    numbered_df = add_row_numbers(
        indexed_df, "indicator_no", ["_column_no", "level"], by
    )
    share = (F.col("record_count") / F.col("_all")).alias("share")
    return numbered_df.select(*by, "column_name", "level", "indicator_no", share)


def one_hot(
    df: DataFrame, levels_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """One-hot encode columns as 0/1 arrays. ``output_cols`` maps each input column to its output column.

    ``levels_df`` is the ungrouped output of :func:`fit_levels`. Values not found in it are encoded as all zeros. The
    arrays are built only after the level indices have been joined to the rows.
    """
    levels_df = materialize_if_small(levels_df)
    indexed_df = df
    encoded_cols = {}
    spans_df = levels_df.groupBy("column_name").agg(F.min("indicator_no"), F.count("*"))
    spans = {name: span for name, *span in spans_df.collect()}
    for column, output_col in output_cols.items():
        offset, num_levels = spans.get(column, (0, 0))
        position = (
            (F.col("indicator_no") - offset + 1).cast("int").alias(f"_at_{column}")
        )
        lookup_df = levels_df.where(F.col("column_name") == column).select(
            F.col("level").alias(column), position
        )
        indexed_df = lookup_join(indexed_df, lookup_df, [column])
        zeros = F.array_repeat(F.lit(0), num_levels)
        ones = F.array_repeat(F.lit(1), num_levels)
        encoded_cols[output_col] = F.concat(
            *one_hot_slices(zeros, ones, F.coalesce(f"_at_{column}", F.lit(0)))
        )
    return indexed_df.withColumns(encoded_cols).select(
        *dict.fromkeys([*df.columns, *encoded_cols])
    )


def find_unseen_levels(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], day: str
) -> DataFrame:
    """Return the levels in ``df`` that are absent from ``train_df``, with record counts and first and last day seen."""
    daily_counts_df = count_levels(df, columns, [day]).where(F.col("level").isNotNull())
    totals_df = daily_counts_df.groupBy("column_name", "level").agg(
        F.sum("record_count").alias("record_count"),
        F.min(day).alias(f"first_{day}"),
        F.max(day).alias(f"last_{day}"),
    )
    return totals_df.join(
        count_levels(train_df, columns), ["column_name", "level"], "left_anti"
    )
