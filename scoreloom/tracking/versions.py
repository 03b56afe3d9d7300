"""Queries over registered model versions and their stages across all models.

A version has two independent statuses: its ``deployment_status`` tag, set at registration, and its stage,
which is updated by events in the stage log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.logic import all_of, all_not_null
from scoreloom.operators.asof import asof_join
from scoreloom.operators.intervals import max_over_covering_intervals
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranking import get_max_row_per_key
from scoreloom.operators.running import add_row_numbers
from scoreloom.session import checkpoint
from scoreloom.tracking.runs import TRAINING_ID_TAG, get_tag

NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

DEPLOYMENT_TAG = "deployment_status"
STAGING_STATUS = "staging"
UNKNOWN_STATUS = "unknown"

# Initial tags for a version registered by a training job.
NEW_VERSION_TAGS = {"status": "ready", DEPLOYMENT_TAG: STAGING_STATUS}

_VERSION_KEY_COLUMNS = ["model_name", "model_version"]


def search(
    versions: DataFrame,
    model_name: str | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter versions by model name and exact tag values. Both filters are optional."""
    matches = versions.where(
        all_of(get_tag(key) == value for key, value in (tags or {}).items())
    )
    return (
        matches
        if model_name is None
        else matches.where(F.col("model_name") == model_name)
    )


def deployment_status() -> Column:
    """Return a version's deployment tag, defaulting to 'unknown'."""
    return F.coalesce(get_tag(DEPLOYMENT_TAG), F.lit(UNKNOWN_STATUS))


def select_version_by_tag(versions: DataFrame) -> DataFrame:
    """Select each model's latest version tagged for staging, falling back to its latest version overall."""
    candidates = versions.select(
        *_VERSION_KEY_COLUMNS,
        "run_id",
        "source_uri",
        deployment_status().alias(DEPLOYMENT_TAG),
    )
    return get_max_row_per_key(
        candidates,
        ["model_name"],
        [F.col(DEPLOYMENT_TAG) == STAGING_STATUS, "model_version"],
    )


def with_stages(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Add each version's ``change_count`` and the ``stage`` and ``changed_at`` of its latest event."""
    history = events.groupBy(*_VERSION_KEY_COLUMNS).agg(
        F.max_by("stage", "seq").alias("stage"),
        F.max_by("changed_at", "seq").alias("changed_at"),
        F.count("*").alias("change_count"),
    )
    return versions.join(history, _VERSION_KEY_COLUMNS, "left").fillna(
        {"stage": NO_STAGE, "change_count": 0}
    )


def select_version_by_stage(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Select each model's latest Production version, falling back to Staging. Models with neither get nulls."""
    max_rank = F.max(_serving_rank("run_id")).alias("_best")
    return (
        with_stages(versions, events)
        .groupBy("model_name")
        .agg(max_rank)
        .select("model_name", "_best.*")
        .drop("_live")
    )


def build_serving_version_history(
    model_versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the version, if any, that :func:`select_version_by_stage` would select for one model at each ``changed_at``.

    A version's point-in-time stage comes from its event with the highest ``seq`` up to that time.
    """
    model_events = events.join(model_versions, _VERSION_KEY_COLUMNS, "semi")
    version_window = Window.partitionBy("model_version").orderBy("changed_at", "seq")
    stage_intervals = model_events.select(
        "model_version",
        F.max(F.struct("seq", "stage")).over(version_window)["stage"].alias("stage"),
        F.col("changed_at").alias("since"),
        F.lead("changed_at").over(version_window).alias("until"),
    )
    serving_intervals = stage_intervals.withColumn("_best", _serving_rank()).where(
        all_not_null("_best")
    )
    return (
        max_over_covering_intervals(
            model_events, "changed_at", serving_intervals, "_best"
        )
        .select("changed_at", "_best.*")
        .drop("_live")
    )


def _serving_rank(*extra_columns: str) -> Column:
    """Build a sort key that prefers Production over Staging, then the higher version. Null for other stages."""
    stage = F.col("stage")
    rank = F.struct(
        (stage == PRODUCTION).alias("_live"), "model_version", stage, *extra_columns
    )
    return F.when(stage.isin(PRODUCTION, STAGING), rank)


def with_requested_version(requests: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Add ``model_version`` from each request's ``pinned_version``, defaulting to the given model's latest version."""
    latest_version = model_versions.agg(F.max("model_version").alias("_latest"))
    requested_version = F.coalesce("pinned_version", "_latest")
    return (
        lookup_join(requests, latest_version, [])
        .withColumn("model_version", requested_version)
        .drop("_latest")
    )


def resolve_request_versions(
    requests: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Resolve each request against one model's versions. There is no fallback for an unregistered pinned version."""
    version_lookup = model_versions.select(
        "model_version", "run_id", "source_uri", F.lit(True).alias("resolved")
    )
    joined = lookup_join(
        with_requested_version(requests, model_versions),
        version_lookup,
        ["model_version"],
    )
    is_resolved = F.col("resolved").isNotNull()
    return joined.withColumns(
        {
            "resolved": is_resolved,
            "model_version": F.when(is_resolved, F.col("model_version")),
        }
    )


def with_data_dates(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each version's training date and its ``date_source``, preferring the version tag over the run tag."""
    version_date = get_tag("data_date")
    run_date = F.col("_run_date")
    date_source = (
        F.when(version_date.isNotNull(), "version")
        .when(run_date.isNotNull(), "run")
        .otherwise("missing")
    )
    return versions.join(
        runs.select("run_id", get_tag("data_date").alias("_run_date")), "run_id", "left"
    ).select(
        *versions.columns,
        F.coalesce(version_date, run_date).alias("data_date"),
        date_source.alias("date_source"),
    )


def with_prediction_lineage(
    predictions: DataFrame,
    model_name: str,
    versions: DataFrame,
    runs: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Enrich one model's predictions with their version's run ID, training date and ``stage_when_scored``."""
    history = events.where(F.col("model_name") == model_name).select(
        "model_version", "seq", "changed_at", "stage"
    )
    predictions_with_stage = asof_join(
        predictions,
        history,
        ["model_version"],
        event_id="prediction_id",
        event_time="scored_at",
        history_time="changed_at",
        prefer=["seq"],
    )
    lineage = with_data_dates(search(versions, model_name), runs).select(
        "model_version", "run_id", "data_date"
    )
    return lookup_join(predictions_with_stage, lineage, ["model_version"]).select(
        *predictions.columns,
        "run_id",
        "data_date",
        F.coalesce("stage", F.lit(NO_STAGE)).alias("stage_when_scored"),
    )


def build_registration_entries(best_runs_df: DataFrame) -> DataFrame:
    """Convert ``best_runs`` output to entries for :func:`assign_version_numbers`, using the experiment as model name."""
    tags = {
        "model_type": F.coalesce("model_type", "run_name", F.lit(UNKNOWN_STATUS)),
        "test_rmse": F.col("test_rmse").cast("string"),
        TRAINING_ID_TAG: F.col(TRAINING_ID_TAG),
        **{key: F.lit(value) for key, value in NEW_VERSION_TAGS.items()},
    }
    return best_runs_df.where(all_not_null("run_id")).select(
        F.col("experiment").alias("model_name"),
        "run_id",
        "start_time",
        "test_rmse",
        F.map_from_arrays(F.lit(list(tags)), F.array(*tags.values())).alias("tags"),
    )


def assign_version_numbers(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return entries for unregistered runs, assigning each model's next version numbers in ``start_time`` order."""
    registered_run_ids = (
        versions.where(all_not_null("run_id")).select("run_id").distinct()
    )
    new_entries = checkpoint(entries.join(registered_run_ids, "run_id", "left_anti"))
    numbered_entries = add_row_numbers(
        new_entries, "_place", ["start_time", "run_id"], by=["model_name"]
    )
    latest_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("_highest")
    )
    version = F.coalesce("_highest", F.lit(0)) + F.col("_place") + 1
    return lookup_join(numbered_entries, latest_versions, ["model_name"]).select(
        *entries.columns, version.alias("model_version")
    )


def plan_promotions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return transitions that promote each model's latest Staging version and archive its current Production versions.

    Models that already have a newer version in Production are skipped.
    """
    stage = F.col("stage")
    version = F.col("model_version")
    active_versions = (
        with_stages(versions, events)
        .where(stage.isin(STAGING, PRODUCTION))
        .select(*_VERSION_KEY_COLUMNS, "stage")
    )
    latest_versions = get_max_row_per_key(
        active_versions, ["model_name"], ["model_version"]
    )
    versions_to_promote = latest_versions.where(stage == STAGING).select(
        "model_name", version.alias("_promoted")
    )
    return (
        lookup_join(active_versions, versions_to_promote, ["model_name"], "inner")
        .where((stage == PRODUCTION) | (version == F.col("_promoted")))
        .select(
            *_VERSION_KEY_COLUMNS,
            stage.alias("from_stage"),
            F.when(stage == STAGING, PRODUCTION).otherwise(ARCHIVED).alias("to_stage"),
        )
    )
