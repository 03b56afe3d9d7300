"""Test model registry write operations, with a focus on idempotency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoreloom.errors import MissingModelError
from scoreloom.presets import CHURN_MODEL
from scoreloom.queries.tracking import CURRENT_METRICS_SQL
from scoreloom.tracking import runs, versions
from scoreloom.tracking.registry import Registry
from tests.comparison import assert_matches_sql
from tests.helpers import get_file_mtimes, create_table_df
from tests.odd_tables import generate_table_rows


@pytest.fixture
def registry(spark, lake, odd_dir) -> Registry:
    tables = ("training_runs", "run_metrics", "model_versions", "stage_events")
    lake.registry.import_tables(Registry(spark, odd_dir), *tables)
    return lake.registry


def test_best_runs_are_registered_once_with_tags(registry):
    mtimes_before = get_file_mtimes(registry.root)
    entries_df = versions.build_registration_entries(
        runs.best_runs(registry.runs, registry.metrics)
    )
    new_versions_df = registry.register(entries_df)
    stored_versions = registry.versions.join(
        new_versions_df, ["model_name", "model_version", "run_id"], "left_semi"
    ).collect()
    assert len(stored_versions) == new_versions_df.count() > 0
    for version in stored_versions:
        assert version.tags.keys() >= {"model_type", "test_rmse"}
        assert version.tags.items() >= versions.NEW_VERSION_TAGS.items()

    mtimes_after = get_file_mtimes(registry.root)
    assert mtimes_after.items() > mtimes_before.items()
    assert (
        registry.register(entries_df).isEmpty()
        and get_file_mtimes(registry.root) == mtimes_after
    )


def test_promotion_leaves_one_production_version_and_is_idempotent(registry):
    last_seq = registry.stage_events.agg(F.max("seq")).first()[0]
    transitions_df = registry.promote()
    appended_seqs = sorted(
        row.seq
        for row in registry.stage_events.where(F.col("seq") > last_seq).collect()
    )
    assert appended_seqs and appended_seqs == list(
        range(last_seq + 1, last_seq + 1 + transitions_df.count())
    )

    production_df = versions.with_stages(
        registry.versions, registry.stage_events
    ).where("stage = 'Production'")
    version_counts_df = (
        production_df.join(transitions_df, "model_name", "left_semi")
        .groupBy("model_name")
        .count()
    )
    assert {row["count"] for row in version_counts_df.collect()} == {1}

    mtimes_after = get_file_mtimes(registry.root)
    assert (
        registry.promote().isEmpty() and get_file_mtimes(registry.root) == mtimes_after
    )


def test_version_stage_can_be_set_manually(lake, registry):
    def get_serving_version() -> int:
        return (
            versions.select_version_by_stage(
                lake.churn_model.versions, registry.stage_events
            )
            .first()
            .model_version
        )

    assert get_serving_version() == 3
    registry.set_stage(CHURN_MODEL, 3, versions.ARCHIVED)
    assert get_serving_version() == 2
    with pytest.raises(MissingModelError):
        registry.set_stage(CHURN_MODEL, 4, versions.STAGING)
    with pytest.raises(ValueError):
        registry.set_stage(CHURN_MODEL, 2, "Live")


def test_metric_log_handles_overlapping_batches_interruption_and_replay(
    spark, lake, odd_dir, monkeypatch
):
    def fail_upsert(*_):
        raise InterruptedError

    rows = generate_table_rows("run_metrics")
    metric_log = lake.metric_log
    first_batch_df = create_table_df(spark, "run_metrics", rows[1000:])
    second_batch_df = create_table_df(spark, "run_metrics", rows[:1200])
    metric_log.load(first_batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(metric_log.current, "upsert", fail_upsert)
        metric_log.load(second_batch_df)
    metric_log.load(second_batch_df)
    assert_matches_sql(metric_log.current.read(), CURRENT_METRICS_SQL, odd_dir)
    assert_matches_sql(
        metric_log.entries.read(), "SELECT DISTINCT * FROM run_metrics", odd_dir
    )

    mtimes_before = get_file_mtimes(lake.root)
    metric_log.load(first_batch_df)
    assert get_file_mtimes(lake.root) == mtimes_before
