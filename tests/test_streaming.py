"""Test that streaming output matches the reference SQL after failures, restarts and batch retries."""

from __future__ import annotations

import json
import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.lake import Lake
from scoreloom.presets import USER_STATS
from scoreloom.queries import feature_store, streams
from scoreloom.queries.usage import PARSE_USAGE_CSV_SQL
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.upsert import BatchLog
from scoreloom.streaming import features, serving
from scoreloom.streaming.feed import STATE_DEFAULTS, Feed
from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted_rows
from tests.odd_tables import CUSTOMER, START, generate_table_rows, write_table

# Source table -> (function that starts its streams, output table reader, reference SQL).
JOBS = {
    "user_activity": (
        lambda lake, source: [features.start_purchase_stream(lake, source)],
        lambda lake: lake.live_purchases.read(),
        streams.STREAM_PURCHASE_STATS_SQL,
    ),
    "user_stats": (
        lambda lake, source: [
            features.start_feature_view_stream(lake, source, USER_STATS)
        ],
        lambda lake: lake.online_table(USER_STATS).read(),
        feature_store.ONLINE_FEATURES_SQL,
    ),
    "usage_csv_lines": (
        features.follow_usage,
        lambda lake: lake.live_categories.read(),
        streams.STREAM_CATEGORY_FEATURES_SQL,
    ),
    "prediction_log": (
        lambda lake, source: [serving.start_monitoring_stream(lake, source)],
        lambda lake: lake.live_monitoring.read(),
        streams.STREAM_MONITORING_SQL,
    ),
    "scoring_requests": (
        lambda lake, source: [serving.start_scoring_stream(lake, source)],
        lambda lake: lake.live_request_scores.read(),
        streams.STREAM_SCORE_REQUESTS_SQL,
    ),
}


@pytest.mark.parametrize("table", JOBS)
def test_failure_between_batch_write_and_commit_creates_no_duplicates(
    spark, tmp_path, odd_dir, monkeypatch, table
):
    start_streams, read_output, expected_sql = JOBS[table]
    lake = Lake(spark, str(tmp_path / "lake"), odd_dir)
    source = Feed(str(tmp_path / "in"))
    rows = generate_table_rows(table)
    original_put = BatchLog.put

    def put_then_fail(*args):
        original_put(*args)
        raise InterruptedError("stopped for the test")

    write_table(tmp_path / "in", table, rows[len(rows) // 2 :], "later half")
    for query in start_streams(lake, source):
        query.awaitTermination()
    write_table(tmp_path / "in", table, rows[: len(rows) // 2], "earlier half")
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "put", put_then_fail)
        for query in start_streams(lake, source):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                query.awaitTermination()
    for query in start_streams(lake, source):
        query.awaitTermination()

    assert_matches_sql(read_output(lake), expected_sql, odd_dir)
    if table == "usage_csv_lines":
        malformed_sql = f"SELECT l.* FROM usage_csv_lines l JOIN ({PARSE_USAGE_CSV_SQL}) USING (line_id) WHERE NOT is_valid"
        assert_matches_sql(lake.live_malformed_usage.read(), malformed_sql, odd_dir)


def test_customer_files_are_ingested_once_across_restarts_regardless_of_mtime(
    lake, tmp_path, odd_dir
):
    rows = generate_table_rows("customer_days")
    for index, file_rows in enumerate([rows[:100], [], rows[100:]]):
        path = write_table(tmp_path / "in", "customer_days", file_rows, f"part-{index}")
        mtime = time.time() - index * 30 * 86_400
        os.utime(path, (mtime, mtime))
        features.start_customer_stream(
            lake, Feed(str(tmp_path / "in"))
        ).awaitTermination()
    raw_df = features.read_streamed_customers(lake).drop(
        "hour", "spend_per_transaction"
    )
    assert_matches_sql(raw_df, "SELECT * FROM customer_days", odd_dir)


def test_running_stream_loads_new_model_versions_and_skips_those_without_terms(
    spark, tmp_path
):
    registry_dir = tmp_path / "registry"
    rows_by_version = {
        row["model_version"]: row for row in generate_table_rows("model_versions")[:5]
    }
    write_table(registry_dir, "model_terms", generate_table_rows("model_terms"))
    (tmp_path / "in").mkdir()
    lake = Lake(spark, str(tmp_path))
    request = {
        "received_at": START + timedelta(days=30),
        "body": json.dumps({"customers": [CUSTOMER]}),
    }

    query = serving.start_scoring_stream(
        lake, Feed(str(tmp_path / "in"), poll="200 milliseconds")
    )
    try:
        for version in (1, 2, 9, 10):
            write_table(
                registry_dir / "model_versions.parquet",
                "model_versions",
                [rows_by_version[version]],
                f"v{version}",
            )
            request_df = spark.createDataFrame(
                [request | {"request_id": version}], TABLE_SCHEMAS["scoring_requests"]
            )
            request_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row[::2] for row in collect_sorted_rows(lake.live_request_scores.read())
    ] == [(2, 2), (9, 2), (10, 10)]
    (rejected,) = lake.live_rejections.read().collect()
    assert (rejected.request_id, rejected.faults[0].reason) == (1, "no_model")


def test_replay_runs_multiple_batches_with_rocksdb_state_and_restores_session_config(
    spark, lake, odd_dir
):
    source = Feed.replay(
        spark, f"{odd_dir}/user_activity.parquet", TABLE_SCHEMAS["user_activity"]
    )
    query = features.start_purchase_stream(lake, source)
    query.awaitTermination()
    assert lake.live_purchases.changes.numbers() == [0, 1, 2]
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert not STATE_DEFAULTS.keys() & spark.conf.getAll.keys()
    assert Feed.replay(spark, source.folder, TABLE_SCHEMAS["user_activity"]) == source
