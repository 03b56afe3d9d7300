from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from scoreloom.errors import MissingModelError, ValidationError
from scoreloom.functions.behaviour import behaviour_columns
from scoreloom.functions.dates import calendar_columns, time_literal, utc_now
from scoreloom.functions.numeric import finite_or_zero
from scoreloom.lake import Lake
from scoreloom.models.imported import OnnxModel, import_model
from scoreloom.models.linear import LinearModel
from scoreloom.plans import intake, scoring
from scoreloom.plans.monitoring import publish_summaries
from scoreloom.plans.requests import (
    serve_requests_as_deployed,
    serve_requests,
    validate_and_store_requests,
)
from scoreloom.presets import CHURN, CHURN_MODEL
from scoreloom.queries.monitoring import approx_score_quantiles
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.files import write_bytes
from scoreloom.sources.requests import parse_requests
from scoreloom.sources.tables import read_deduplicated, read_table
from scoreloom.tracking.registry import Run
from tests import brute_force, onnx_graphs
from tests.brute_force import column, to_float_or_zero, read_rows
from tests.helpers import get_file_mtimes, read_json_lines, collect_sorted_rows
from tests.odd_tables import CUSTOMER, generate_table_rows, write_table

FIRST = date(2025, 3, 7)
SINGLE = date(2025, 3, 8)
ABSENT = date(2025, 3, 10)
LAST = date(2025, 4, 1)


@pytest.fixture
def landed(spark, tmp_path, odd_dir) -> Lake:
    lake = Lake(spark, str(tmp_path / "lake"), registry_root=odd_dir)
    lake.raw_customers.write(read_table(spark, odd_dir, "customer_days"))
    return lake


@pytest.mark.parametrize("job", [scoring.score_days, scoring.score_days_by_stage])
def test_writes_daily_summaries_and_alerts_and_rerun_overwrites_only_target_date(
    landed, job
):
    rows = job(landed, FIRST, LAST).where(F.col("prediction_date") == LAST).collect()
    scores = column(rows, "churn_probability")
    (summary,) = read_json_lines(landed.summaries.folder(LAST))
    assert (summary["prediction_date"], summary["total_customers"]) == (
        "2025-04-01",
        150,
    )
    assert summary["risk_distribution"]["High Risk"] == sum(
        (scores > 0.7) & (scores <= 1)
    )
    statistics = {
        "mean": scores.mean(),
        "std": scores.std(ddof=1),
        "min": scores.min(),
        "max": scores.max(),
    }
    assert summary["churn_stats"] == pytest.approx(
        statistics | {"high_risk_count": sum(scores > 0.7)}
    )
    assert (
        read_json_lines(landed.summaries.folder(SINGLE))[0]["churn_stats"]["std"]
        is None
    )

    alerts = landed.alerts.read([LAST]).orderBy("alert_rank").collect()
    assert (
        list(column(alerts, "churn_probability")) == sorted(scores, reverse=True)[:10]
    )
    assert set(column(alerts, "high_risk_count")) == {sum(scores > 0.7)}

    original_mtimes = get_file_mtimes(landed.root)
    job(landed, FIRST)
    changed_paths = {
        path
        for path, _ in original_mtimes.items() ^ get_file_mtimes(landed.root).items()
    }
    assert changed_paths and all(
        "month=03/day=07" in path or "=2025-03-07" in path for path in changed_paths
    )


def test_sanity_batch_without_timestamp_is_scored_as_midnight(landed):
    scoring.score_days(landed, FIRST)
    inputs = landed.sanity_inputs.read([FIRST])
    assert inputs.count() == 200 and "ts" not in inputs.columns
    midnight_df = inputs.withColumn("ts", F.col("ds").cast("timestamp_ntz"))
    columns = ["customer_id", "churn_probability"]
    expected = scoring.score_customers(midnight_df, landed.churn_model.by_tag()).select(
        *columns
    )
    assert collect_sorted_rows(
        landed.sanity_scores.read([FIRST]).select(*columns)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("fallback", "size"), [(intake.previous_day, 7), (intake.invented_customers, 100)]
)
def test_missing_partition_is_scored_from_fallback_and_flagged(landed, fallback, size):
    scores = scoring.score_days(landed, ABSENT, fallback=fallback)
    assert scores.groupBy("prediction_date", "is_fallback").count().collect() == [
        (ABSENT, True, size)
    ]


@pytest.mark.parametrize(
    ("lacking", "job", "message"),
    [
        ("model_versions", scoring.score_days, "has no version"),
        ("model_terms", scoring.score_days, "has no terms"),
        ("training_runs", scoring.score_days, "data_date"),
        ("stage_events", scoring.score_days_by_stage, "Production or Staging"),
        ("model_terms", scoring.score_days_by_stage, "has no terms"),
        (
            "model_terms",
            lambda lake: lake.churn_model.newest_with_terms(2),
            "fewer than 2",
        ),
    ],
)
def test_scoring_raises_without_usable_model_version(
    spark, tmp_path, lacking, job, message
):
    for name in {"model_versions", "model_terms", "training_runs", "stage_events"} - {
        lacking
    }:
        write_table(tmp_path / "registry", name, generate_table_rows(name))
    with pytest.raises(MissingModelError, match=message):
        job(Lake(spark, str(tmp_path)))


def test_single_record_file_score_matches_batch_score(landed, tmp_path):
    batch_row = scoring.score_days(landed, LAST).first()
    record_df = landed.raw_customers.read([LAST]).where(
        F.col("record_id") == batch_row.record_id
    )
    path = str(tmp_path / "one customer")
    write_csv(record_df.drop("ds", CHURN.label), path)
    assert (
        scoring.score_file(landed.churn_model, path, 2).first().churn_probability
        == batch_row.churn_probability
    )
    for unusable_version in (4, 9):
        with pytest.raises(MissingModelError):
            scoring.score_file(landed.churn_model, path, unusable_version)


def test_score_file_allows_reordered_and_extra_columns_but_requires_all_inputs(
    spark, landed, tmp_path
):
    def score_record(record: dict):
        path = tmp_path / f"{len(record)} columns.csv"
        path.write_text(f"{','.join(record)}\n{','.join(map(str, record.values()))}\n")
        return scoring.score_file(landed.churn_model, str(path)).first()

    expected = scoring.score_customers(
        spark.createDataFrame([CUSTOMER]), landed.churn_model.by_number()
    ).first()
    actual = score_record({"branch code": "007", **dict(reversed(CUSTOMER.items()))})
    assert (actual["branch code"], actual.churn_probability) == (
        "007",
        expected.churn_probability,
    )
    with pytest.raises(ValidationError, match="no column income"):
        score_record({"age": 35})


def test_corrupt_model_falls_back_to_previous_version(spark, lake, odd_dir):
    signature = CHURN.signature(["age"])
    runs = [Run(CHURN_MODEL, "sound"), Run(CHURN_MODEL, "damaged")]
    for run, model in zip(
        runs, [LinearModel(signature, 0.5, (0.0,)), OnnxModel(signature, b"")]
    ):
        lake.registry.log_model(run, model)
        lake.registry.register_run(CHURN_MODEL, run, {})
    # Simulate a truncated model metadata file.
    write_bytes(spark, lake.registry.artifact(runs[1].run_id, "model/model.json"), b"{")
    requests = read_deduplicated(spark, odd_dir, "scoring_requests").withColumn(
        "received_at", time_literal(utc_now())
    )
    responses = serve_requests_as_deployed(
        lake.churn_model, parse_requests(requests)
    ).select("status", "model_version")
    assert set(responses.collect()) == {("ok", 1), ("invalid", None)}


def test_every_request_is_served_or_rejected_with_reasons(spark, landed, odd_dir):
    requests = read_deduplicated(spark, odd_dir, "scoring_requests")
    serve_requests(landed, requests)
    responses, rejected = (
        read_json_lines(landed.path(f"requests/{name}"))
        for name in ("responses", "rejected")
    )
    assert sorted(row["request_id"] for row in responses + rejected) == list(
        range(requests.count())
    )
    assert set(responses[0]) == {
        "request_id",
        "predictions",
        "model_name",
        "model_version",
        "timestamp",
    }
    reasons = {row["faults"][0]["reason"] for row in rejected}
    assert reasons == {
        "bad_body",
        "empty",
        "not_object",
        "missing",
        "wrong_type",
        "no_model",
    }

    num_invalid = validate_and_store_requests(landed, requests).count()
    assert num_invalid == sum(row["status"] == "invalid" for row in rejected)
    assert (
        spark.read.parquet(landed.path("requests/screened/outcome=accepted")).count()
        == requests.count() - num_invalid
    )


def test_prediction_summary_preserves_null_statistics(spark, lake, odd_dir):
    publish_summaries(lake, read_deduplicated(spark, odd_dir, "prediction_log"))
    (report,) = read_json_lines(lake.summaries.folder(date(2025, 3, 20)))
    assert report["risk_distribution"] == {
        "Low Risk": 0,
        "Medium Risk": 0,
        "High Risk": 0,
    }
    assert report["churn_stats"] == {
        "mean": None,
        "std": None,
        "min": None,
        "max": None,
        "high_risk_count": 0,
    }


def test_approx_score_quantiles_are_within_rank_error_bounds(spark, any_dir):
    scores = {}
    for row in {
        row["prediction_id"]: row for row in read_rows(any_dir, "prediction_log")
    }.values():
        scores.setdefault((row["prediction_date"], row["model_version"]), []).append(
            row["churn_probability"]
        )
    actual = approx_score_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(scores)
    for row in actual:
        ranked = sorted(filter(brute_force.is_number, scores[row[:2]]))
        assert row.score_count == len(ranked)
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], row[3:], strict=True):
            low = math.floor((quantile - 0.005) * len(ranked))
            high = math.ceil((quantile + 0.005) * len(ranked))
            assert estimate in (ranked[max(low, 1) - 1 : high] or [None])


def test_onnx_ensemble_aligns_inputs_and_can_be_registered(
    spark, lake, odd_dir, tmp_path
):
    pytest.importorskip("onnxruntime")
    path = tmp_path / "model.onnx"
    inputs = ["retired", "region_north", "age"]
    path.write_bytes(
        onnx_graphs.stumps(
            3, [(2, 50.0, 0.125, 0.5), (1, 0.5, 0.0, 0.25), (0, 0.5, 0.0, 9.0)]
        )
    )
    records = read_table(spark, odd_dir, "customer_days")
    expected = [
        (0.5 if to_float_or_zero(row["age"]) > 50 else 0.125)
        + 0.25 * (row["region"] == "north")
        for row in read_rows(odd_dir, "customer_days")
    ]
    scored_df = scoring.score_with_imported_model(records, str(path), inputs)
    assert list(column(collect_sorted_rows(scored_df), "churn_probability")) == expected

    run = Run(CHURN_MODEL, "imported")
    lake.registry.log_model(run, import_model(spark, str(path), CHURN, inputs))
    version = lake.churn_model.by_number(
        lake.registry.register_run(CHURN_MODEL, run, {})
    )
    assert (
        list(
            column(
                collect_sorted_rows(scoring.score_customers(records, version)),
                "churn_probability",
            )
        )
        == expected
    )


def test_standalone_spark_model_receives_assembled_feature_vector(
    spark, odd_dir, tmp_path
):
    train_df = spark.createDataFrame(
        [(Vectors.dense([x]), x / 100) for x in (1.0, 2.0, 4.0)], ["features", "label"]
    )
    path = str(tmp_path / "model")
    LinearRegression().fit(train_df).save(path)
    rows = scoring.score_with_imported_model(
        read_table(spark, odd_dir, "customer_days"), path, ["age"]
    ).collect()
    np.testing.assert_allclose(
        column(rows, "churn_probability"),
        [to_float_or_zero(row.age) / 100 for row in rows],
        atol=1e-9,
    )


@pytest.mark.parametrize("kind", ["derived inputs", "text inputs", "classifier"])
def test_imported_pipeline_infers_inputs_and_matches_native_predictions(
    spark, odd_dir, tmp_path, kind
):
    records = read_table(spark, odd_dir, "customer_days")
    derived = calendar_columns("ts") | behaviour_columns()
    label = (
        (finite_or_zero(CHURN.label) > 0.5).cast("double")
        if kind == "classifier"
        else finite_or_zero(CHURN.label)
    )
    train_df = records.withColumns(
        {name: finite_or_zero(value) for name, value in derived.items()}
        | {"label": label}
    )
    stages = [VectorAssembler(inputCols=list(derived), outputCol="features")]
    if kind == "text inputs":
        indexer = StringIndexer(
            inputCols=["region", "customer_segment"],
            outputCols=["a", "b"],
            handleInvalid="keep",
        )
        stages = [
            indexer,
            VectorAssembler(inputCols=["a", "b", "hour"], outputCol="features"),
        ]
    predictor = (
        LogisticRegression(maxIter=3) if kind == "classifier" else LinearRegression()
    )
    pipeline = Pipeline(stages=[*stages, predictor]).fit(train_df)
    pipeline.save(str(tmp_path / "model"))

    native_predictions = collect_sorted_rows(pipeline.transform(train_df))
    expected = [
        row.probability[1] if kind == "classifier" else row.prediction
        for row in native_predictions
    ]
    scored_df = scoring.score_with_imported_model(records, str(tmp_path / "model"))
    assert [
        row.churn_probability for row in collect_sorted_rows(scored_df)
    ] == expected and len(set(expected)) > 50
