"""Publish monitoring reports from the prediction log. Each function expects one row per prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreloom.lake import Lake
from scoreloom.operators.reports import (
    summarize_batches,
    nest_summaries,
    paginate_high_risk_customers,
)
from scoreloom.session import checkpoint
from scoreloom.sources.tables import write_snapshot


def publish_summaries(lake: Lake, predictions: DataFrame) -> DataFrame:
    """Overwrite the JSON report for each run date in ``predictions``, and return the summaries as a flat table."""
    summaries = checkpoint(summarize_batches(predictions))
    lake.summaries.write(nest_summaries(summaries).repartition("prediction_date"))
    return summaries


def publish_high_risk_customers(lake: Lake, predictions: DataFrame) -> DataFrame:
    """Overwrite and return the paginated monitoring table of high-risk customers per scoring call."""
    return write_snapshot(
        paginate_high_risk_customers(predictions),
        lake.path("reports/high_risk_rosters"),
    )
