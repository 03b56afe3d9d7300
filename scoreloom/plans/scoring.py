"""Score customers in batches and publish the scores, summaries and alerts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import ValidationError
from scoreloom.functions.draws import DEFAULT_SEED, KeyedRandom
from scoreloom.functions.risk import risk_band
from scoreloom.lake import Lake
from scoreloom.models.base import Model
from scoreloom.models.imported import import_model
from scoreloom.operators.reports import (
    SCORE,
    summarize_batches,
    nest_summaries,
    get_top_alerts,
)
from scoreloom.operators.scaling import fill_and_standardize
from scoreloom.plans.intake import Fallback, load_run_dates
from scoreloom.presets import CHURN, CHURN_EXTENDED, NUMERIC_INPUTS
from scoreloom.session import run_concurrently
from scoreloom.sources import synthetic
from scoreloom.sources.csv_files import read_csv_by_header
from scoreloom.sources.dated import date_range
from scoreloom.sources.schemas import CUSTOMER_FILE_SCHEMA, CUSTOMER_INPUTS
from scoreloom.tracking.serving import LoadedVersion, RegisteredModel

logger = logging.getLogger(__name__)

SANITY_ROWS = 200
CHALLENGER_FRACTION = 0.1


def score_customers(customers: DataFrame, version: LoadedVersion) -> DataFrame:
    """Score customers with ``version`` and add the risk band, model version and model stage."""
    return _add_version_and_risk_band(
        score_with_model(customers, version.model), version
    )


def score_days(
    lake: Lake,
    first: date | None = None,
    last: date | None = None,
    fallback: Fallback | None = None,
) -> DataFrame:
    """Score one stored date, a date range or all dates with the version tagged for staging, and return the scores.

    Features are scaled with the model's training scaler. Each date also gets a summary, alerts and a scored sanity
    batch of synthetic customers. A rerun overwrites only the outputs for its dates. If ``fallback`` is given, dates
    with no input file are scored too.
    """
    version = lake.churn_model.by_tag()
    training_data_date = lake.churn_model.data_date(version.number)
    logger.info(
        "scoring with version %s, trained on %s", version.number, training_data_date
    )
    run_dates, customers = _load_batches(lake, first, last, fallback)
    scores = score_customers(customers, version)
    published, _ = run_concurrently(
        lake.spark,
        [
            lambda: publish_scores(lake, scores, run_dates),
            lambda: score_sanity_batch(lake, version, run_dates),
        ],
    )
    return published


def score_days_by_stage(
    lake: Lake,
    first: date | None = None,
    last: date | None = None,
    fallback: Fallback | None = None,
) -> DataFrame:
    """Like :func:`score_days`, but use :func:`score_batches_by_stage` and skip the sanity batch."""
    run_dates, customers = _load_batches(lake, first, last, fallback)
    return score_batches_by_stage(lake, customers, run_dates)


def score_batches_by_stage(
    lake: Lake, customers: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Score and publish each ``prediction_date`` batch with the Production version, falling back to Staging.

    Missing values are imputed with batch medians, and numeric features are standardized with batch statistics instead
    of the training scaler. A batch-wide shift therefore cancels out, but a record's score depends on its batch.
    """
    version = lake.churn_model.by_stage()
    numeric_cols = [*NUMERIC_INPUTS, "hour", "spend_per_transaction"]
    group_cols = ["prediction_date"]
    scaled = fill_and_standardize(
        CHURN_EXTENDED.derive(customers), numeric_cols, group_cols
    )
    scored = version.model.without_scaler().score(scaled, SCORE)
    return publish_scores(lake, _add_version_and_risk_band(scored, version), run_dates)


def publish_scores(
    lake: Lake, scores: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Write and return the scores for ``run_dates``, and publish daily summaries and top alerts from the stored rows."""
    stored_scores = lake.predictions.replace(scores, run_dates)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.summaries.write(
                nest_summaries(summarize_batches(stored_scores)), run_dates
            ),
            lambda: lake.alerts.write(
                get_top_alerts(stored_scores, "record_id"), run_dates
            ),
        ],
    )
    return stored_scores


def score_sanity_batch(
    lake: Lake, version: LoadedVersion, run_dates: Sequence[date]
) -> None:
    """Write synthetic customers and their scores for each date, as a model check independent of real input data."""
    lake.sanity_inputs.write(
        synthetic.customers(lake.spark, run_dates, SANITY_ROWS, prefix="SANITY_")
    )
    scores = score_customers(lake.sanity_inputs.read(run_dates), version)
    lake.sanity_scores.write(scores.withColumnRenamed("ds", "prediction_date"))


def score_file(
    model: RegisteredModel, path: str, version: int | None = None
) -> DataFrame:
    """Read a customer CSV file or directory and add the score and risk band from ``version`` (default: the highest).

    The twelve input columns are required, in any order. ``ts`` is optional, and any other columns are passed through.
    """
    loaded_version = model.by_number(version)
    customers = read_csv_by_header(model.registry.spark, path, CUSTOMER_FILE_SCHEMA)
    missing_cols = [name for name in CUSTOMER_INPUTS if name not in customers.columns]
    if missing_cols:
        raise ValidationError(f"{path} has no column {', '.join(missing_cols)}")
    return score_customers(customers, loaded_version).select(
        *customers.columns, "model_version", SCORE, "risk_category"
    )


def score_with_model(customers: DataFrame, model: Model) -> DataFrame:
    """Add any model's score and risk band to the original columns. The model receives all derivable features."""
    records = CHURN_EXTENDED.derive(
        customers.drop(SCORE).withColumn("_given", F.struct("*"))
    )
    return (
        model.score(records, SCORE)
        .select("_given.*", SCORE)
        .withColumn("risk_category", risk_band(SCORE))
    )


def score_with_imported_model(
    customers: DataFrame, path: str, input_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add the score and risk band from an external Spark ML or ONNX model that takes unscaled inputs.

    An input may be a stored numeric or string column, a derived feature or a one-hot indicator such as
    ``region_North``. Unknown inputs default to 0 with a warning. A pipeline declares its own inputs; for a model that
    takes a single vector, list them in ``input_cols``.
    """
    return score_with_model(
        customers,
        import_model(customers.sparkSession, path, CHURN_EXTENDED, input_cols),
    )


def score_with_both_versions(
    customers: DataFrame, champion: LoadedVersion, challenger: LoadedVersion
) -> DataFrame:
    """Add ``score_a`` from the champion and ``score_b`` from the challenger in a single pass."""
    return challenger.model.score(
        champion.model.score(CHURN_EXTENDED.derive(customers), "score_a"), "score_b"
    )


def split_traffic(
    customers: DataFrame,
    champion: LoadedVersion,
    challenger: LoadedVersion,
    fraction: float = CHALLENGER_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score ``fraction`` of the records with the challenger (arm B) and the rest with the champion (arm A)."""
    is_challenger = KeyedRandom(CHURN.key, seed).uniform("arm") < fraction
    return score_with_both_versions(customers, champion, challenger).select(
        CHURN.key,
        F.when(is_challenger, "B").otherwise("A").alias("arm"),
        F.when(is_challenger, challenger.number)
        .otherwise(champion.number)
        .cast("bigint")
        .alias("model_version"),
        F.when(is_challenger, F.col("score_b"))
        .otherwise(F.col("score_a"))
        .alias(SCORE),
    )


def _load_batches(
    lake: Lake, first: date | None, last: date | None, fallback: Fallback | None
) -> tuple[list[date], DataFrame]:
    """Return the run dates and their customer records, with the run date in ``prediction_date``."""
    run_dates = (
        date_range(first, last)
        if fallback and first
        else lake.raw_customers.run_dates(first, last)
    )
    return run_dates, load_run_dates(
        lake.raw_customers, run_dates, fallback
    ).withColumnRenamed("run_date", "prediction_date")


def _add_version_and_risk_band(scored: DataFrame, version: LoadedVersion) -> DataFrame:
    return scored.withColumns(
        {
            "model_version": F.lit(version.number).cast("bigint"),
            "model_stage": F.lit(version.stage),
            "risk_category": risk_band(SCORE),
        }
    )
