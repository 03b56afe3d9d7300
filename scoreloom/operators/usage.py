"""Per-category features aggregated from usage records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_features(
    usage_df: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate batch or streaming usage values by group and category, excluding rows with a null category."""
    return (
        usage_df.where(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(
            F.avg("value").alias("avg_value"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
            F.count("value").alias("value_count"),
            F.avg("value_squared").alias("avg_value_squared"),
            *extra,
        )
    )
