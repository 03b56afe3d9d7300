"""Prediction reports. Inputs have one row per prediction; null, NaN and infinite scores are treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.risk import BANDS, UNBANDED, is_high_risk, risk_band
from scoreloom.operators.ranking import get_top_k_per_group

SCORE = "churn_probability"
ALERT_COUNT = 10
DASHBOARD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of consecutive prediction ids per high-risk page, which also caps the number of customers on a page.
HIGH_RISK_PAGE_SIZE = 50_000

_BAND_COUNT_COLUMNS = dict(zip(BANDS, ("low_risk", "medium_risk", "high_risk")))
_BATCH_KEYS = ("prediction_date", "model_version", "model_stage")
_CALL_KEYS = ("call_id", "model_version")


def summarize_bands(predictions: DataFrame) -> DataFrame:
    """Compute the prediction count and mean score for each risk band and for unbanded rows, including empty bands."""
    band = F.col("_band")
    band_stats = [
        F.struct(
            F.lit(name).alias("risk_category"),
            F.count_if(band == name).alias("record_count"),
            F.avg(F.when(band == name, F.col(SCORE))).alias("mean_score"),
        )
        for name in (*BANDS, UNBANDED)
    ]
    banded_df = predictions.select(SCORE, risk_band(SCORE, UNBANDED).alias("_band"))
    return banded_df.agg(F.array(*band_stats).alias("_rows")).select(F.inline("_rows"))


def compute_band_distribution(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each group's three risk bands by descending count, including empty bands. Ties go to the lower band."""
    band_counts = [
        F.struct(
            F.count_if(risk_band(SCORE) == name).alias("size"),
            F.lit(-index).alias("tie"),
            F.lit(name).alias("label"),
        )
        for index, name in enumerate(BANDS)
    ]
    ranked_df = predictions.groupBy(*by).agg(
        F.sort_array(F.array(*band_counts), asc=False).alias("_bands")
    )
    return ranked_df.select(
        *by, F.posexplode("_bands").alias("_place", "_band")
    ).select(
        *by,
        F.col("_band.label").alias("risk_category"),
        F.col("_band.size").alias("prediction_count"),
        (F.col("_place") + 1).alias("band_rank"),
    )


def compute_band_transitions(
    scored_df: DataFrame, score_a: str, score_b: str
) -> DataFrame:
    """Compute record counts and score statistics for each risk band transition from ``score_a`` to ``score_b``."""
    return scored_df.groupBy(
        risk_band(score_a, UNBANDED).alias("band_a"),
        risk_band(score_b, UNBANDED).alias("band_b"),
    ).agg(
        F.count("*").alias("record_count"),
        F.avg(score_a).alias("mean_score_a"),
        F.avg(score_b).alias("mean_score_b"),
        F.avg(F.abs(F.col(score_a) - F.col(score_b))).alias("mean_abs_diff"),
    )


def summarize_batches(predictions: DataFrame) -> DataFrame:
    """Compute band counts and score statistics per prediction date, model version and stage.

    ``score_std`` is the sample standard deviation.
    """
    score = finite_or_null(SCORE)
    return predictions.groupBy(*_BATCH_KEYS).agg(
        F.count("*").alias("total_customers"),
        *[
            F.count_if(risk_band(SCORE) == band).alias(name)
            for band, name in _BAND_COUNT_COLUMNS.items()
        ],
        F.avg(score).alias("score_mean"),
        F.stddev_samp(score).alias("score_std"),
        F.min(score).alias("score_min"),
        F.max(score).alias("score_max"),
        F.count_if(is_high_risk(SCORE)).alias("high_risk_count"),
    )


def nest_summaries(summaries: DataFrame) -> DataFrame:
    """Reshape the output of :func:`summarize_batches` into the nested schema of the JSON report."""
    score_stats = [
        F.col(f"score_{name}").alias(name) for name in ("mean", "std", "min", "max")
    ]
    return summaries.select(
        *_BATCH_KEYS,
        "total_customers",
        F.map_from_arrays(
            F.lit(list(BANDS)), F.array(*_BAND_COUNT_COLUMNS.values())
        ).alias("risk_distribution"),
        F.struct(*score_stats, "high_risk_count").alias("churn_stats"),
    )


def filter_high_risk_predictions(predictions: DataFrame) -> DataFrame:
    """Return the high-risk predictions, which qualify for an alert."""
    return predictions.where(is_high_risk(SCORE))


def get_top_alerts(
    predictions: DataFrame, id_col: str, limit: int = ALERT_COUNT
) -> DataFrame:
    """Return each date's top high-risk predictions by score, with its total high-risk count. Lower ids win ties."""
    high_risk_df = filter_high_risk_predictions(predictions)
    top_alerts = get_top_k_per_group(
        high_risk_df, ["prediction_date"], [F.desc(SCORE), id_col], limit, "alert_rank"
    )
    daily_counts = high_risk_df.groupBy("prediction_date").agg(
        F.count("*").alias("high_risk_count")
    )
    return top_alerts.join(daily_counts, "prediction_date").select(
        "prediction_date", "alert_rank", id_col, "customer_id", SCORE, "high_risk_count"
    )


def build_monitoring_aggregates() -> list[Column]:
    """Build the prediction count, mean score and high-risk count aggregates for batch and streaming monitoring."""
    return [
        F.count("*").alias("prediction_count"),
        F.avg(finite_or_null(SCORE)).alias("avg_churn_score"),
        F.count_if(is_high_risk(SCORE)).alias("high_risk_count"),
    ]


def compute_call_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the timestamp and monitoring metrics of each scoring call."""
    return predictions.groupBy(*_CALL_KEYS).agg(
        F.min("scored_at").alias("scored_at"), *build_monitoring_aggregates()
    )


def paginate_high_risk_customers(
    predictions: DataFrame, page_ids: int = HIGH_RISK_PAGE_SIZE
) -> DataFrame:
    """List each call's high-risk customers in prediction id order, paginated to spread large calls across tasks."""
    is_eligible = is_high_risk(SCORE) & F.col("customer_id").isNotNull()
    customers = F.sort_array(
        F.collect_list(F.when(is_eligible, F.struct("prediction_id", "customer_id")))
    )["customer_id"]
    page = F.floor(F.col("prediction_id") / page_ids).alias("page")
    return predictions.groupBy(*_CALL_KEYS, page).agg(
        F.min("scored_at").alias("scored_at"), customers.alias("high_risk_customers")
    )


def merge_high_risk_pages(pages: DataFrame) -> DataFrame:
    """Merge each call's pages into one record. Read the pages directly if the list could be too large for one row."""
    sorted_pages = F.sort_array(
        F.collect_list(F.struct("page", "high_risk_customers"))
    )["high_risk_customers"]
    return pages.groupBy(*_CALL_KEYS).agg(
        F.min("scored_at").alias("scored_at"),
        F.flatten(sorted_pages).alias("high_risk_customers"),
    )


def compute_score_quantiles(
    predictions: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float] = DASHBOARD_QUANTILES,
) -> DataFrame:
    """Compute each group's score count and approximate quantiles, using a single mergeable sketch."""
    score = finite_or_null(SCORE)
    estimates = F.percentile_approx(score, list(quantiles.values()), QUANTILE_ACCURACY)
    return predictions.groupBy(*by).agg(
        F.count(score).alias("score_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )
