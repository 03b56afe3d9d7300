"""Build a date-partitioned table of category features from daily usage CSV files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal, utc_now
from scoreloom.lake import Lake
from scoreloom.operators.usage import category_features
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sources.tables import write_snapshot
from scoreloom.sources.usage_lines import parse_lines


def store_parsed_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Parse lines once and write the result. Malformed lines go to a separate partition with their raw text."""
    parsed = parse_lines(lines).withColumns(
        {
            "line_text": F.when(~F.col("is_valid"), F.col("line_text")),
            "outcome": F.when(F.col("is_valid"), "valid").otherwise("malformed"),
        }
    )
    return write_snapshot(parsed, lake.path("usage/parsed"), "outcome").drop("outcome")


def publish_category_features(
    lake: Lake, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Aggregate usage by category for one stored date, a date range or all dates, and return the features.

    For each date, write the malformed lines, the totals as CSV and the feature table with the run timestamp.
    """
    run_dates = lake.usage_files.run_dates(start_date, end_date)
    usage = parse_lines(lake.usage_files.read(run_dates))
    totals = category_features(usage, ["file_date"])
    features = checkpoint(totals.withColumn("event_timestamp", time_literal(utc_now())))
    run_concurrently(
        lake.spark,
        [
            lambda: lake.malformed_usage.write(
                usage.where(~F.col("is_valid")), run_dates
            ),
            lambda: lake.usage_totals.write(features, run_dates),
            lambda: lake.category_features.write(features, run_dates),
        ],
    )
    return features
