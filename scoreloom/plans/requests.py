"""Serve JSON scoring requests in bulk. Each function expects one row per request, with retries deduplicated."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal, utc_now
from scoreloom.lake import Lake
from scoreloom.models.base import Model
from scoreloom.models.linear import score_packed_model
from scoreloom.operators.asof import asof_join
from scoreloom.operators.joins import materialize_if_small, lookup_join
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sources.requests import (
    parse_requests,
    build_request_error,
    explode_request_records,
)
from scoreloom.sources.schemas import CUSTOMER_INPUTS
from scoreloom.sources.tables import write_json, write_snapshot
from scoreloom.tracking.serving import RegisteredModel
from scoreloom.tracking.versions import (
    build_serving_version_history,
    with_requested_version,
)

OK = "ok"
INVALID = "invalid"
NO_MODEL = "no_model"


def validate_and_store_requests(
    lake: Lake, requests: DataFrame, output_dir: str = "requests"
) -> DataFrame:
    """Write parsed requests partitioned into accepted and rejected. Return the rejected requests with their errors."""
    outcome = F.when(F.col("records").isNull(), "rejected").otherwise("accepted")
    validated = parse_requests(requests).withColumn("outcome", outcome)
    return write_snapshot(
        validated, lake.path(f"{output_dir}/screened"), "outcome"
    ).where(F.col("outcome") == "rejected")


def serve_requests(
    lake: Lake,
    requests: DataFrame,
    output_dir: str = "requests",
    releases: DataFrame | None = None,
) -> DataFrame:
    """Score each request with its pinned model version and return the results.

    Unpinned requests use the highest version or, if ``releases`` is given, the highest of those versions that existed
    at arrival time. Responses and rejected requests with their errors are written as JSON under ``output_dir`` in the
    lake. If a version fails to load, only the requests routed to it are rejected.
    """
    model = lake.churn_model
    parsed = parse_requests(requests)
    if releases is None:
        routed = with_requested_version(parsed, model.versions)
    else:
        routed = _join_as_of_arrival(
            parsed,
            releases.select("model_version", "created_at"),
            "created_at",
            "model_version",
        )
        routed = routed.withColumn(
            "model_version", F.coalesce("pinned_version", "model_version")
        )
    return _publish_responses(
        lake,
        _score_routed_requests(routed, model, *_load_servable_versions(model, routed)),
        output_dir,
    )


def serve_requests_by_stage(
    lake: Lake,
    model: RegisteredModel,
    requests: DataFrame,
    output_dir: str = "requests",
) -> DataFrame:
    """Like :func:`serve_requests`, but use the version in Production at arrival time, falling back to Staging.

    The service reloads on every stage transition, so promotions and rollbacks change the served version. If a reload
    finds no version or fails to load it, the previous version stays in use. Version pins are ignored.
    """
    serving_history = checkpoint(
        build_serving_version_history(model.versions, model.registry.stage_events)
    )
    servable_versions, saved_models = _load_servable_versions(model, serving_history)
    reloads = serving_history.join(
        servable_versions, "model_version", "semi"
    ).withColumnRenamed("stage", "model_stage")
    routed = _join_as_of_arrival(
        parse_requests(requests), reloads, "changed_at", "changed_at"
    )
    return _publish_responses(
        lake,
        _score_routed_requests(
            routed, model, servable_versions, saved_models, "model_stage"
        ),
        output_dir,
    )


def serve_requests_as_deployed(model: RegisteredModel, parsed: DataFrame) -> DataFrame:
    """Score each parsed request with the highest usable version at arrival time, ignoring version pins.

    If a version fails to load, the previous version stays in use.
    """
    usable_versions = materialize_if_small(model.usable_versions())
    while True:
        routed = _join_as_of_arrival(
            parsed,
            usable_versions.select("model_version", "created_at"),
            "created_at",
            "model_version",
        )
        saved_models, failed_versions = _load_saved_models(
            model, usable_versions, routed
        )
        if not failed_versions:
            return _score_routed_requests(routed, model, usable_versions, saved_models)
        usable_versions = usable_versions.where(
            ~F.col("model_version").isin(failed_versions)
        )


def _join_as_of_arrival(
    parsed: DataFrame, history: DataFrame, time_col: str, priority_col: str
) -> DataFrame:
    event_cols = {"event_id": "request_id", "event_time": "received_at"}
    joined = asof_join(
        parsed, history, [], **event_cols, history_time=time_col, prefer=[priority_col]
    )
    return joined.drop(time_col)


def _load_servable_versions(
    model: RegisteredModel, requested: DataFrame
) -> tuple[DataFrame, dict[int, Model]]:
    """Return the usable versions, excluding ``requested`` ones that fail to load, and the loaded models by version."""
    usable_versions = materialize_if_small(model.usable_versions())
    saved_models, failed_versions = _load_saved_models(
        model, usable_versions, requested
    )
    return (
        usable_versions.where(~F.col("model_version").isin(failed_versions)),
        saved_models,
    )


def _load_saved_models(
    model: RegisteredModel, usable_versions: DataFrame, requested: DataFrame
) -> tuple[dict[int, Model], list[int]]:
    """Load the ``requested`` versions with no packed linear model. Return the models and the failed version numbers."""
    artifact_versions = usable_versions.where(F.col("model").isNull())
    if artifact_versions.isEmpty():
        return {}, []
    versions_to_load = (
        requested.select("model_version")
        .distinct()
        .join(artifact_versions, "model_version", "semi")
    )
    version_numbers = [version for (version,) in versions_to_load.collect()]
    saved_models = model.load_all(version_numbers)
    return saved_models, [
        version for version in version_numbers if version not in saved_models
    ]


def _score_routed_requests(
    routed: DataFrame,
    model: RegisteredModel,
    usable_versions: DataFrame,
    saved_models: Mapping[int, Model],
    *passthrough_cols: str,
) -> DataFrame:
    """Score parsed requests with their ``model_version``. Packed linear models score without exploding the records."""

    def score_record(record: Column) -> Column:
        return score_packed_model(
            F.col("model"),
            {name: record[name] for name in CUSTOMER_INPUTS},
            model.features,
        )

    # Checkpoint to avoid reparsing the requests for each saved model.
    routed = checkpoint(routed) if saved_models else routed
    models = usable_versions.select(
        "model_version", "model", F.lit(True).alias("_usable")
    )
    scored = lookup_join(routed, models, ["model_version"])
    predictions = F.when(
        F.col("model").isNotNull(), F.transform("records", score_record)
    )
    if saved_models:
        scored = scored.join(
            _score_by_saved_models(routed, model, saved_models), "request_id", "left"
        )
        predictions = predictions.otherwise(F.col("_scores"))

    status = (
        F.when(F.col("records").isNull(), INVALID)
        .when(F.col("_usable"), OK)
        .otherwise(NO_MODEL)
    )
    return scored.select(
        "request_id",
        "received_at",
        status.alias("status"),
        F.when(status == OK, model.name).alias("model_name"),
        *[
            F.when(status == OK, F.col(name)).alias(name)
            for name in ("model_version", *passthrough_cols)
        ],
        F.when(status == OK, predictions).alias("predictions"),
        F.when(status == NO_MODEL, build_request_error("model_version", NO_MODEL))
        .otherwise(F.col("faults"))
        .alias("faults"),
    )


def _score_by_saved_models(
    routed: DataFrame, model: RegisteredModel, saved_models: Mapping[int, Model]
) -> DataFrame:
    """Return a ``_scores`` array, in record order, for each request routed to one of ``saved_models``."""
    records = model.offered.derive(explode_request_records(routed, "model_version"))
    scores = [
        saved_model.score(records.where(F.col("model_version") == version), "_score")
        for version, saved_model in saved_models.items()
    ]
    ordered_scores = F.sort_array(F.collect_list(F.struct("record_pos", "_score")))[
        "_score"
    ].alias("_scores")
    return (
        reduce(DataFrame.unionByName, scores).groupBy("request_id").agg(ordered_scores)
    )


def _publish_responses(lake: Lake, results: DataFrame, output_dir: str) -> DataFrame:
    results = write_snapshot(results, lake.path(f"{output_dir}/answers"))
    is_ok = F.col("status") == OK
    responded_at = time_literal(utc_now()).alias("timestamp")
    responses = results.where(is_ok).select(
        "request_id", "predictions", "model_name", "model_version", responded_at
    )
    rejections = results.where(~is_ok).select(
        "request_id", "received_at", "status", "faults"
    )
    run_concurrently(
        lake.spark,
        [
            lambda: write_json(responses, lake.path(f"{output_dir}/responses")),
            lambda: write_json(rejections, lake.path(f"{output_dir}/rejected")),
        ],
    )
    return results
