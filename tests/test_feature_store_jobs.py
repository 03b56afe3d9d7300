from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from scoreloom.operators.user_features import rolling_features
from scoreloom.plans import feature_store
from scoreloom.presets import ROLLING_FEATURES, USER_STATS
from scoreloom.queries.feature_store import ONLINE_FEATURES_SQL
from scoreloom.sources.tables import read_deduplicated, table_path
from tests.comparison import assert_matches_sql
from tests.helpers import get_file_mtimes, collect_sorted_rows, create_table_df
from tests.odd_tables import generate_table_rows, write_table

DATE_BOUNDARIES = [datetime(2025, 3, day) for day in (1, 11, 21, 31)]
DATE_RANGES = list(zip(DATE_BOUNDARIES, DATE_BOUNDARIES[1:]))


def test_materialization_is_order_independent_and_idempotent(lake, odd_dir):
    for start, end in [*reversed(DATE_RANGES), DATE_RANGES[1]]:
        feature_store.materialize(
            lake, USER_STATS, table_path(odd_dir, "user_stats"), start, end
        )
    assert_matches_sql(
        lake.online_table(USER_STATS).read(), ONLINE_FEATURES_SQL, odd_dir
    )


def test_interrupted_load_resumes_and_next_load_applies_late_correction(
    lake, odd_dir, tmp_path, monkeypatch
):
    source = table_path(odd_dir, "user_stats")
    online_table = lake.online_table(USER_STATS)
    original_materialize = feature_store.materialize

    def fail_on_last_step(lake, view, source, start, end):
        if end == DATE_BOUNDARIES[3]:
            raise InterruptedError
        original_materialize(lake, view, source, start, end)

    def run_load(source):
        feature_store.materialize_in_steps(
            lake,
            USER_STATS,
            source,
            DATE_BOUNDARIES[0],
            DATE_BOUNDARIES[3],
            timedelta(days=10),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_store, "materialize", fail_on_last_step)
        run_load(source)
    run_load(source)
    assert online_table.changes.numbers() == [0, 1, 2]
    assert_matches_sql(online_table.read(), ONLINE_FEATURES_SQL, odd_dir)

    correction = online_table.read().first().asDict() | {
        "stat_id": 10**6,
        "total_purchases": 777,
    }
    write_table(
        tmp_path, "user_stats", [*generate_table_rows("user_stats"), correction]
    )
    run_load(table_path(tmp_path, "user_stats"))
    assert online_table.read().where("total_purchases = 777").count() == 1


def test_late_arriving_activity_updates_online_rolling_features(spark, lake):
    purchase = {
        "activity_id": 1,
        "user_id": 5,
        "ts": DATE_BOUNDARIES[1],
        "activity_type": "purchase",
        "amount": 10.0,
    }
    late_purchase = purchase | {
        "activity_id": 2,
        "ts": DATE_BOUNDARIES[1] - timedelta(days=1),
        "amount": 0.0,
    }
    for rows, expected in [
        ([purchase], (1, 10.0)),
        ([purchase, late_purchase], (2, 5.0)),
        ([late_purchase], (2, 5.0)),
    ]:
        activity_df = create_table_df(spark, "user_activity", rows)
        feature_store.materialize(
            lake,
            ROLLING_FEATURES,
            feature_store.publish_rolling_features(lake, activity_df),
        )
        online_df = feature_store.get_online_features(
            lake, ROLLING_FEATURES, activity_df
        )
        assert online_df.collect() == [(5, True, DATE_BOUNDARIES[1], *expected, None)]


def test_rolling_mean_keeps_precision_after_large_amount_leaves_window(spark):
    amounts_by_day = {
        0: 1e300,
        3: 2e15,
        8: None,
        9: 0.25,
        11: None,
        20: 1.7e308,
        21: 1.7e308,
        30: -(2.0**50),
    }
    purchase = {"user_id": 1, "activity_type": "purchase"}
    rows = [
        purchase
        | {
            "activity_id": day,
            "ts": DATE_BOUNDARIES[0] + timedelta(days=day),
            "amount": amount,
        }
        for day, amount in amounts_by_day.items()
    ]
    features_df = rolling_features(create_table_df(spark, "user_activity", rows))
    means = [row.avg_transaction_amount for row in collect_sorted_rows(features_df)]
    assert means == pytest.approx(
        [1e300, 5e299, 2e15, 1e15 + 0.125, 0.25, 1.7e308, 1.7e308, -(2.0**50)],
        rel=1e-15,
    )


def test_lookup_rejects_unknown_feature(lake):
    online_df = lake.online_table(USER_STATS).read()
    with pytest.raises(ValueError, match="shoe_size"):
        USER_STATS.lookup(online_df, online_df, ["shoe_size"])


def test_snapshot_excludes_future_purchases_and_is_overwritten_on_rerun(
    spark, lake, odd_dir
):
    activity_df = read_deduplicated(spark, odd_dir, "user_activity")
    snapshot_time = datetime(2025, 3, 12, 12)
    feature_store.snapshot_user_stats(
        lake, activity_df, snapshot_time + timedelta(hours=11)
    )
    stats = feature_store.snapshot_user_stats(
        lake, activity_df, snapshot_time
    ).collect()
    purchases = [
        row
        for row in activity_df.dropna(subset=["user_id", "ts"]).collect()
        if row.activity_type == "purchase"
    ]
    assert sum(row.total_purchases for row in stats) == sum(
        row.ts <= snapshot_time for row in purchases
    )
    assert lake.user_snapshots.read().count() == len(stats)


def test_single_day_backfill_is_idempotent_and_rewrites_only_its_partition(
    spark, lake, odd_dir
):
    activity_df = read_deduplicated(spark, odd_dir, "user_activity")
    day = date(2025, 3, 15)
    feature_store.backfill_user_stats(lake, activity_df, date(2025, 3, 20))
    mtimes_before = get_file_mtimes(lake.root)
    expected_rows = sorted(lake.user_history.read([day]).drop("stat_date").collect())
    assert (
        sorted(feature_store.backfill_user_stats(lake, activity_df, day, day).collect())
        == expected_rows
    )
    changed_paths = {
        path for path, _ in mtimes_before.items() ^ get_file_mtimes(lake.root).items()
    }
    assert changed_paths and all(
        "stat_date=2025-03-15" in path for path in changed_paths
    )
