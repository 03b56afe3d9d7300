"""Streaming queries that score requests and monitor served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.lake import Lake
from scoreloom.operators.reports import SCORE, build_monitoring_aggregates
from scoreloom.plans.requests import OK, serve_requests_as_deployed
from scoreloom.session import cached
from scoreloom.sources.requests import parse_requests
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.streaming.copies import deduplicate_stream
from scoreloom.streaming.feed import Feed


def start_scoring_stream(lake: Lake, source: Feed) -> StreamingQuery:
    """Score each incoming request once, even if retried late, and quarantine rejected requests with their errors.

    The registry is reloaded for every micro-batch, so new model versions are picked up without a restart.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            serve_requests_as_deployed(lake.churn_model, batch_df)
        ) as responses:
            scores = responses.select(
                "*", F.posexplode_outer("predictions").alias("record_pos", SCORE)
            )
            lake.live_request_scores.put(
                scores.where(F.col("record_pos").isNotNull()), batch_id
            )
            lake.live_rejections.put(responses.where(F.col("status") != OK), batch_id)

    requests = deduplicate_stream(
        source.read(lake.spark, TABLE_SCHEMAS["scoring_requests"]), "request_id"
    )
    return source.for_each_batch(
        lake, "requests", parse_requests(requests), score_batch
    )


def start_monitoring_stream(lake: Lake, source: Feed) -> StreamingQuery:
    """Update monitoring metrics per day and model version. Late rows count toward their event date."""
    predictions = deduplicate_stream(
        source.read(lake.spark, TABLE_SCHEMAS["prediction_log"]), "prediction_id"
    )
    window_start = (
        F.col("scored_at").cast("date").cast("timestamp_ntz").alias("window_start")
    )
    metrics = predictions.groupBy(window_start, "model_version").agg(
        *build_monitoring_aggregates()
    )
    return source.for_each_batch(
        lake, "monitoring", metrics, lake.live_monitoring.upsert
    )
