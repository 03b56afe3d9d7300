"""Queries for validating, flattening and serving scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.lake import Lake
from scoreloom.plans.requests import (
    serve_requests_by_stage,
    serve_requests,
    validate_and_store_requests,
)
from scoreloom.presets import CHURN_MODEL, CHURN_EXTENDED
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.common import churn_model, create_lake_with_registry
from scoreloom.sources.requests import (
    parse_requests,
    explode_request_errors,
    explode_request_records,
)
from scoreloom.sources.schemas import CUSTOMER_INPUTS
from scoreloom.sources.tables import read_deduplicated
from scoreloom.tracking.runs import get_tag
from scoreloom.tracking.tree_imports import (
    IMPORT_TAG,
    read_ensembles,
    register_ensembles,
)
from scoreloom.tracking.versions import resolve_request_versions

# CTEs that explode requests into records, extract each valid field value as a string, and list validation errors.
_VALIDATION_CTES = rf"""
requests AS (
    SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN body -> '$.customers' END AS customers
    FROM scoring_requests),
elements AS (
    SELECT request_id, received_at, unnest(range(json_array_length(customers)::BIGINT))::INT AS record_pos,
        unnest(customers -> '$[*]') AS element
    FROM requests WHERE json_type(customers) = 'ARRAY'),
found AS (
    SELECT *, coalesce(json_type(element, field), 'NULL') AS json_kind, element ->> field AS text,
        regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM elements, (VALUES {", ".join(map(str, CUSTOMER_INPUTS.items()))}) declared(field, kind)
    WHERE json_type(element) = 'OBJECT'),
fields AS (
    SELECT *, CASE
        WHEN kind = 'string' AND json_kind = 'VARCHAR' THEN text
        WHEN kind = 'double' AND is_number AND isfinite(try_cast(text AS DOUBLE)) THEN text
        WHEN kind = 'bigint' AND is_number AND try_cast(text AS DOUBLE) = try_cast(text AS BIGINT) THEN text
        WHEN kind = 'boolean' AND lower(text) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 'true'
        WHEN kind = 'boolean' AND lower(text) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'false' END AS accepted
    FROM found),
faults AS (
    SELECT request_id, -1 AS record_pos, 'customers' AS field,
        CASE json_type(customers) WHEN 'ARRAY' THEN 'empty' ELSE 'bad_body' END AS reason
    FROM requests ANTI JOIN elements USING (request_id)
    UNION ALL
    SELECT request_id, record_pos, 'customers', 'not_object' FROM elements
    WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_id, record_pos, field, CASE json_kind WHEN 'NULL' THEN 'missing' ELSE 'wrong_type' END
    FROM fields WHERE accepted IS NULL)
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected requests separately, and return all validation errors."""
    return explode_request_errors(
        validate_and_store_requests(
            Lake.scratch(spark), read_deduplicated(spark, data_dir, "scoring_requests")
        )
    )


VALIDATE_REQUESTS_SQL = f"WITH {_VALIDATION_CTES} SELECT * FROM faults"


def flatten_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into one typed row per customer record."""
    return explode_request_records(
        parse_requests(read_deduplicated(spark, data_dir, "scoring_requests")),
        "received_at",
    )


FLATTEN_REQUEST_RECORDS_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT request_id, record_pos, received_at,
    {", ".join(f"max(accepted) FILTER (field = '{name}')::{dtype} AS {name}" for name, dtype in CUSTOMER_INPUTS.items())}
FROM fields ANTI JOIN faults USING (request_id) GROUP BY request_id, record_pos, received_at
"""

# Valid request records as model input rows. They have no event timestamp, so ts is null.
REQUEST_RECORDS = (
    f"(SELECT *, NULL::TIMESTAMP AS ts FROM ({FLATTEN_REQUEST_RECORDS_SQL}))"
)


def resolve_latest_or_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its pinned model version, or to the latest registered version if unpinned."""
    requests_df = read_deduplicated(
        spark, data_dir, "scoring_requests", "pinned_version"
    )
    resolved_df = resolve_request_versions(
        requests_df, churn_model(spark, data_dir).versions
    )
    return resolved_df.select(
        "request_id", "resolved", "model_version", "run_id", "source_uri"
    )


RESOLVE_LATEST_OR_PINNED_SQL = f"""
SELECT request_id, model_version IS NOT NULL AS resolved, model_version, run_id, source_uri
FROM (SELECT DISTINCT request_id,
          coalesce(pinned_version, (SELECT max(model_version) FROM {sql.CHURN_VERSIONS})) AS wanted
      FROM scoring_requests)
LEFT JOIN {sql.CHURN_VERSIONS} ON model_version = wanted
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predictions in record order, or an error status if it cannot be scored."""
    lake = Lake.scratch(spark, registry_root=data_dir)
    return serve_requests(
        lake, read_deduplicated(spark, data_dir, "scoring_requests")
    ).drop("faults")


SCORE_REQUESTS_SQL = f"""
WITH records AS {REQUEST_RECORDS},
scores AS (
    SELECT request_id, record_pos, model_version, {sql.STORED_SCORE} AS score
    FROM records JOIN ({RESOLVE_LATEST_OR_PINNED_SQL}) USING (request_id) JOIN model_terms USING (run_id) GROUP BY ALL),
answers AS (SELECT request_id, model_version, list(score ORDER BY record_pos) AS predictions FROM scores GROUP BY ALL)
SELECT request_id, received_at,
    CASE WHEN predictions IS NOT NULL THEN 'ok'
        WHEN request_id IN (SELECT request_id FROM records) THEN 'no_model' ELSE 'invalid' END AS status,
    CASE WHEN predictions IS NOT NULL THEN 'churn_predictor' END AS model_name, model_version, predictions
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests) LEFT JOIN answers USING (request_id)
"""


def score_requests_with_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the saved tree ensembles, and score each request with its pinned version or the latest ensemble."""
    lake = create_lake_with_registry(spark, data_dir, "model_versions", "model_terms")
    register_ensembles(
        lake.registry, CHURN_MODEL, read_ensembles(spark, data_dir, CHURN_EXTENDED)
    )
    ensembles_df = lake.churn_model.versions.where(get_tag(IMPORT_TAG).isNotNull())
    responses_df = serve_requests(
        lake,
        read_deduplicated(spark, data_dir, "scoring_requests"),
        releases=ensembles_df,
    )
    return responses_df.select("request_id", "status", "model_version", "predictions")


def score_requests_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model version in Production when it arrived, falling back to Staging."""
    requests_df = read_deduplicated(spark, data_dir, "scoring_requests")
    responses_df = serve_requests_by_stage(
        Lake.scratch(spark), churn_model(spark, data_dir), requests_df
    )
    return responses_df.select(
        "request_id", "status", "model_version", "model_stage", "predictions"
    )


SCORE_REQUESTS_BY_STAGE_SQL = f"""
WITH records AS {REQUEST_RECORDS},
changes AS (SELECT * FROM stage_events WHERE model_name = 'churn_predictor'),
stages AS (
    SELECT moment, model_version, run_id, arg_max(stage, seq) AS model_stage
    FROM (SELECT DISTINCT changed_at AS moment FROM changes) JOIN changes ON changed_at <= moment
    JOIN {sql.CHURN_VERSIONS} USING (model_version) GROUP BY ALL),
choices AS (
    SELECT * FROM stages WHERE model_stage IN ('Production', 'Staging')
    QUALIFY row_number() OVER (PARTITION BY moment ORDER BY model_stage, model_version DESC) = 1),
reloads AS (SELECT * FROM choices WHERE run_id IN (SELECT run_id FROM model_terms)),
scores AS (
    SELECT request_id, record_pos, model_version, model_stage, {sql.STORED_SCORE} AS score
    FROM records ASOF JOIN reloads ON received_at >= moment JOIN model_terms USING (run_id) GROUP BY ALL),
answers AS (
    SELECT request_id, model_version, model_stage, list(score ORDER BY record_pos) AS predictions
    FROM scores GROUP BY ALL)
SELECT request_id,
    CASE WHEN predictions IS NOT NULL THEN 'ok'
        WHEN request_id IN (SELECT request_id FROM records) THEN 'no_model' ELSE 'invalid' END AS status,
    model_version, model_stage, predictions
FROM (SELECT DISTINCT request_id FROM scoring_requests) LEFT JOIN answers USING (request_id)
"""
