"""Compare every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from scoreloom.queries import (
    feature_store,
    intake,
    monitoring,
    preparation,
    requests,
    row_features,
    streams,
    tracking,
    usage,
)
from tests.comparison import assert_matches_sql

SIZE_DEPENDENT_QUERIES = [
    row_features.assign_row_ids,
    intake.scan_days_with_fallback,
    preparation.impute_median,
    preparation.standardize_batch,
    preparation.one_hot_frozen_levels,
    preparation.scaler_fit,
    requests.score_requests,
    requests.score_requests_by_stage,
    feature_store.point_in_time_join,
    feature_store.feature_freshness_report,
    feature_store.rolling_user_features,
    monitoring.live_regression_metrics,
    monitoring.prediction_provenance,
    tracking.register_winning_versions,
    tracking.promote_and_archive,
    streams.stream_score_requests,
]


@pytest.fixture(scope="module")
def results(request, spark, any_dir) -> dict[object, Future]:
    """Return a future for each selected test's query. Queries run concurrently as they mostly wait on small jobs."""
    queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if "query_matches_its_sql" in item.name
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, any_dir).toArrow())
            for query in queries
        }


def test_category_features_match_sql_except_for_event_timestamp(spark, any_dir):
    features = usage.category_feature_batch(spark, any_dir)
    assert_matches_sql(
        features.drop("event_timestamp"), usage.DAILY_CATEGORY_TOTALS_SQL, any_dir
    )
    (timestamp_row,) = features.select("event_timestamp").distinct().collect()
    assert timestamp_row.event_timestamp is not None
