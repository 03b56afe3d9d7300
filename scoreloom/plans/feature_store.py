"""Build the user feature view, materialize it to its online table, and create training sets from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal
from scoreloom.functions.logic import all_of
from scoreloom.functions.numeric import is_finite
from scoreloom.lake import Lake
from scoreloom.models.base import Dataset
from scoreloom.operators.feature_set import Signature
from scoreloom.operators.feature_view import FeatureView
from scoreloom.operators.user_features import (
    compute_daily_purchase_stats,
    compute_purchase_stats,
    purchases,
    rolling_features,
)
from scoreloom.presets import ROLLING_FEATURES, USER_STATS
from scoreloom.sources import files
from scoreloom.sources.tables import write_snapshot

MATERIALIZE_STEP = timedelta(days=7)

_PATH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


def snapshot_user_stats(lake: Lake, activity: DataFrame, as_of: datetime) -> DataFrame:
    """Write and return the user features at ``as_of``, overwriting any existing snapshot for that date."""
    stats = compute_purchase_stats(activity, as_of).withColumn(
        "snapshot_date", F.lit(as_of.date())
    )
    return lake.user_snapshots.replace(stats, [as_of.date()]).drop("snapshot_date")


def backfill_user_stats(
    lake: Lake, activity: DataFrame, end_date: date, start_date: date | None = None
) -> DataFrame:
    """Write and return end-of-day user features from ``start_date`` (default: the earliest) through ``end_date``."""
    history = lake.user_history
    history.write(
        compute_daily_purchase_stats(activity, end_date, start_date),
        history.stored_days(start_date, end_date),
    )
    return history.read(history.stored_days(start_date, end_date)).drop("stat_date")


def publish_rolling_features(lake: Lake, activity: DataFrame) -> str:
    """Overwrite the rolling feature table with one row per user and activity timestamp, and return its path."""
    view = ROLLING_FEATURES
    path = lake.path("features/rolling")
    df = (
        rolling_features(activity, carried=[view.entity, "ts"])
        .distinct()
        .withColumnRenamed("ts", view.timestamp)
    )
    write_snapshot(df.withColumn(view.revision, F.lit(0).cast("bigint")), path)
    return path


def materialize(
    lake: Lake,
    view: FeatureView,
    source: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Upsert the view's latest rows in ``[start, end)`` into its online table. Either bound may be omitted.

    Ranges may be loaded in any order. Reloading a range picks up late-arriving and corrected rows.
    """
    event_time = F.col(view.timestamp)
    df = lake.spark.read.schema(view.schema).parquet(source)
    df = df if start is None else df.where(event_time >= time_literal(start))
    df = df if end is None else df.where(event_time < time_literal(end))
    lake.online_table(view).upsert(view.newest(df))


def materialize_in_steps(
    lake: Lake,
    view: FeatureView,
    source: str,
    start: datetime,
    end: datetime,
    step: timedelta = MATERIALIZE_STEP,
) -> None:
    """Materialize a long time range in chunks of ``step``.

    If the previous load of the same range was interrupted, resume after its last completed chunk. Otherwise load the
    full range, even if it was loaded before, to pick up late-arriving rows.
    """
    if step <= timedelta(0):
        raise ValueError("the step must be positive")
    progress_dir = lake.path(
        f"online/{view.name}/loads/{start:{_PATH_TIMESTAMP_FORMAT}}-{end:{_PATH_TIMESTAMP_FORMAT}}"
    )
    completed_loads = len(
        files.glob_paths(lake.spark, progress_dir, f"*/{end:{_PATH_TIMESTAMP_FORMAT}}")
    )
    for last_marker in files.glob_paths(
        lake.spark, f"{progress_dir}/{completed_loads}", "[0-9]*"
    )[-1:]:
        start = datetime.strptime(last_marker, _PATH_TIMESTAMP_FORMAT)
    while start < end:
        chunk_end = min(start + step, end)
        materialize(lake, view, source, start, chunk_end)
        files.write_bytes(
            lake.spark,
            f"{progress_dir}/{completed_loads}/{chunk_end:{_PATH_TIMESTAMP_FORMAT}}",
        )
        start = chunk_end


def get_online_features(
    lake: Lake,
    view: FeatureView,
    keys: DataFrame,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Look up ``features`` (default: all) for each distinct key, reading only the view's online table."""
    return view.lookup(
        keys,
        lake.online_table(view).read(),
        list(view.features) if features is None else features,
    )


def purchase_training_set(lake: Lake, activity: DataFrame, stats: DataFrame) -> Dataset:
    """Write and return a training set from a point-in-time join of purchases to user features, with amount as label.

    Purchases with a missing or non-finite amount or feature value are dropped.
    """
    joined = USER_STATS.join_at(
        purchases(activity), stats, event_id="activity_id", event_time="ts"
    )
    complete_rows = joined.where(
        all_of(map(is_finite, ["amount", *USER_STATS.features]))
    )
    snapshot = write_snapshot(
        complete_rows, lake.path("features/purchase_training_set")
    )
    return Dataset.of(
        snapshot, "activity_id", "amount", Signature.of_columns(USER_STATS.features)
    )
