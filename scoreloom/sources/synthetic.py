"""Generate deterministic synthetic tables of any size for sanity checks and trial runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import parse_time, time_literal
from scoreloom.functions.draws import DEFAULT_SEED, KeyedRandom
from scoreloom.functions.ids import format_id
from scoreloom.functions.numeric import clip, logistic, weighted_sum
from scoreloom.operators.faults import blank_values, inflate_values
from scoreloom.presets import BASELINE_WEIGHTS, EXPECTED_RANGES

# Category proportions for synthetic customers.
REGION_PROPORTIONS = {"North": 0.25, "South": 0.25, "East": 0.25, "West": 0.25}
SEGMENT_PROPORTIONS = {"Premium": 0.2, "Standard": 0.5, "Basic": 0.3}

LABEL_NOISE = 0.1

# Ground-truth weights and noise standard deviation for synthetic regression samples.
SAMPLE_WEIGHTS = (1.5, -2.0, 0.5, 3.0, -1.0)
SAMPLE_NOISE = 0.5

_IDS_PER_DAY = 10**12
_SECONDS_PER_DAY = 86_400


def customers(
    spark: SparkSession,
    days: Sequence[date],
    rows_per_day: int,
    *,
    prefix: str = "CUST_",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customer records without timestamps or labels. Each day is independent of the other days requested."""
    day = F.get(
        F.lit(list(days)).cast("array<date>"),
        F.floor(F.col("id") / rows_per_day).cast("int"),
    )
    row_index = F.pmod("id", F.lit(rows_per_day))
    keys_df = spark.range(len(days) * rows_per_day).select(
        (F.unix_date(day) * _IDS_PER_DAY + row_index).alias("record_id"),
        day.alias("ds"),
        format_id(prefix, row_index).alias("customer_id"),
    )
    customers_df = keys_df.withColumns(
        _generate_customer_inputs(KeyedRandom("record_id", seed))
    )
    return customers_df.withColumns(
        {
            name: clip(name, *bounds).cast("bigint")
            for name, bounds in EXPECTED_RANGES.items()
        }
    )


def generate_labelled_customers(
    spark: SparkSession,
    days: Sequence[date],
    rows_per_day: int,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate daily customer records labelled by the baseline formula plus noise, then inject nulls and outliers."""
    rng = KeyedRandom("record_id", seed)
    labelled_df = customers(spark, days, rows_per_day, seed=seed).withColumns(
        {
            "ts": parse_time("ds", plus_seconds=rng.below("ts", _SECONDS_PER_DAY)),
            "churn_probability": logistic(
                weighted_sum(BASELINE_WEIGHTS) + rng.normal("noise", 0, LABEL_NOISE)
            ),
        }
    )
    with_nulls_df = blank_values(
        labelled_df, "record_id", "email_opens_last_30d", by=["ds"], seed=seed
    )
    dirty_df = inflate_values(
        with_nulls_df, "record_id", "total_spend_last_30d", by=["ds"], seed=seed
    )
    return dirty_df.select(*labelled_df.columns)


def generate_hourly_usage(
    spark: SparkSession,
    hours: int,
    start: datetime,
    *,
    slope: float = 2.5,
    categories: Sequence[str] = "ABCD",
) -> DataFrame:
    """Generate one usage record per hour, with linearly increasing values and round-robin categories."""
    return spark.range(hours).select(
        (time_literal(start) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias(
            "timestamp"
        ),
        F.col("id").alias("user_id"),
        (F.col("id") * slope).alias("value"),
        F.get(
            F.lit(list(categories)), F.pmod("id", F.lit(len(categories))).cast("int")
        ).alias("category"),
    )


def generate_regression_samples(
    spark: SparkSession,
    num_rows: int,
    weights: Sequence[float] = SAMPLE_WEIGHTS,
    *,
    noise: float = SAMPLE_NOISE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate standard normal features and a noisy linear target with known coefficients."""
    rng = KeyedRandom("sample_id", seed)
    feature_weights = {
        f"feature_{index}": weight for index, weight in enumerate(weights)
    }
    samples_df = (
        spark.range(num_rows)
        .toDF("sample_id")
        .withColumns({name: rng.normal(name) for name in feature_weights})
    )
    return samples_df.withColumn(
        "target", weighted_sum(feature_weights) + rng.normal("noise", 0, noise)
    )


def _generate_customer_inputs(rng: KeyedRandom) -> dict[str, Column]:
    """Return an expression that samples each customer input from its distribution."""
    return {
        "age": rng.normal("age", 45, 15),
        "income": F.exp(rng.normal("income", 10.5, 0.6)),
        "credit_score": rng.normal("credit", 700, 100),
        "account_length_days": F.floor(rng.exponential("account", 365)),
        "num_products": rng.poisson("products", 2),
        "total_spend_last_30d": rng.exponential("spend", 500),
        "num_transactions_last_30d": rng.poisson("transactions", 15),
        "region": rng.choice("region", REGION_PROPORTIONS),
        "customer_segment": rng.choice("segment", SEGMENT_PROPORTIONS),
        "has_mobile_app": rng.uniform("app") < 0.7,
        "email_opens_last_30d": rng.poisson("opens", 5),
        "support_tickets_last_90d": rng.poisson("tickets", 0.5),
    }
