"""Test that skew-aware operators return correct results and distribute hot keys across tasks."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom.operators import asof, joins
from scoreloom.operators.joins import lookup_join, salted_join
from scoreloom.operators.medians import exact_medians, fill_with_medians
from scoreloom.operators.running import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from scoreloom.operators.skew import (
    SAMPLES_PER_BUCKET,
    BUCKETS_PER_TASK,
    sample_for_partitioning,
)
from scoreloom.operators.user_features import rolling_features
from scoreloom.session import get_shuffle_partitions
from tests.helpers import (
    create_df,
    get_query_plan,
    collect_sorted_rows,
    create_table_df,
)

NOON = datetime(2025, 3, 8, 12)


@pytest.fixture
def fixed_shuffles(spark):
    """Use 64 shuffle partitions without AQE or auto-broadcast, so output partition sizes reflect rows per task."""
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "64",
    }
    original_settings = {key: spark.conf.get(f"spark.sql.{key}") for key in settings}
    for key, value in settings.items():
        spark.conf.set(f"spark.sql.{key}", value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(f"spark.sql.{key}", value)


def create_skewed_df(spark, hot_key, num_rows=600_000):
    """Create a DataFrame where half of the rows have the hot key and all rows have the same time."""
    key = (
        F.when(F.col("id") < num_rows / 2, F.lit(hot_key))
        .otherwise(F.col("id"))
        .cast("bigint")
    )
    return spark.range(num_rows).select("id", key.alias("key"), F.lit(5).alias("time"))


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_carry_across_all_null_buckets(spark, small_shares, keys):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["a", "a", None, "", f"k{n % 40}"]), rng.choice([None, 1, 2, 3]))
        for n in range(1500)
    ]
    rows = [(*row, rng.randrange(100) if rng.random() < 0.02 else None) for row in rows]
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("value")),
        "peak": RunningAggregate(F.max, F.col("value")),
    }
    df = create_df(spark, "id int, key string, time int, value int", rows)
    result = add_running_aggregates(df, keys, ["time", "id"], aggregates)

    values_by_key, expected = {}, {}
    for row_id, key, _, value in sorted(rows, key=lambda row: (row[2] or 0, row[0])):
        values = values_by_key.setdefault(key if keys else None, [])
        values += [] if value is None else [value]
        expected[row_id] = (sum(values), max(values)) if values else (None, None)
    assert sorted(
        (row.id, (row.total, row.peak)) for row in result.collect()
    ) == sorted(expected.items())


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), "number", ["id"]).collect() == []


def test_partitioning_sample_size_is_bounded(spark):
    target_size = SAMPLES_PER_BUCKET * BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    assert sample_for_partitioning(spark.range(1_000)) is None
    assert sample_for_partitioning(spark.range(30_000_000)).count() == pytest.approx(
        target_size, rel=0.15
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_add_row_numbers_distributes_hot_key_across_tasks(
    spark, fixed_shuffles, hot_key
):
    numbered_df = add_row_numbers(
        create_skewed_df(spark, hot_key), "number", ["time", "id"], by=["key"]
    )
    expected = F.when(F.col("key") == F.col("id"), 0).otherwise(F.col("id"))
    correct_df = numbered_df.where(F.col("number") == expected)
    assert correct_df.count() == 600_000
    assert get_max_partition_fraction(correct_df) < 0.2


def test_asof_join_distributes_events_with_same_key_and_timestamp(
    spark, fixed_shuffles
):
    history = spark.range(-1, 5_000).select(
        F.col("id").alias("key"), F.lit(5).alias("since")
    )
    joined_df = asof.asof_join(
        create_skewed_df(spark, -1),
        history,
        ["key"],
        event_id="id",
        event_time="time",
        history_time="since",
        prefer=["since"],
    ).where("since = 5")
    assert joined_df.count() == 300_000
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_distributes_hot_key_across_tasks(spark, fixed_shuffles, hot_key):
    lookup_df = spark.range(-1, 400_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined_df = salted_join(create_skewed_df(spark, hot_key), lookup_df, ["key"])
    assert tuple(joined_df.agg(F.count("*"), F.count("found")).first()) == (
        600_000,
        400_000 if hot_key else 100_000,
    )
    assert get_max_partition_fraction(joined_df) < 0.2


def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, fixed_shuffles, monkeypatch
):
    def is_broadcast(num_rows: int, text: str) -> bool:
        lookup_df = spark.range(num_rows).withColumn("text", F.lit(text))
        return "Broadcast" in get_query_plan(
            lookup_join(spark.range(100), lookup_df, ["id"])
        )

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert is_broadcast(10, "x")
    assert not is_broadcast(11, "x")
    assert not is_broadcast(10, "x" * 200)


@pytest.mark.parametrize("inline_rows", [0, 1_000])
def test_asof_join_matches_from_feature_timestamp_through_max_age(
    spark, monkeypatch, inline_rows
):
    monkeypatch.setattr(asof, "INLINE_HISTORY_ROWS", inline_rows)
    day = timedelta(days=1)
    tick = timedelta.resolution
    times = [NOON - tick, NOON, NOON + day, NOON + day + tick, None]
    events = create_df(
        spark,
        "id int, key int, at timestamp_ntz",
        [(n, 1, time) for n, time in enumerate(times)],
    )
    rows = [(1, NOON, 1, 5.0), (1, NOON, 2, None), (0, NOON - tick, 3, 9.0)]
    history = create_df(
        spark, "key int, since timestamp_ntz, revision int, value double", rows
    )
    joined_df = asof.asof_join(
        events,
        history,
        ["key"],
        event_id="id",
        event_time="at",
        history_time="since",
        prefer=["revision"],
        max_age=day,
    )
    assert [row.revision for row in collect_sorted_rows(joined_df)] == [
        None,
        2,
        2,
        None,
        None,
    ]
    assert joined_df.where("value IS NOT NULL").isEmpty()


def test_exact_medians_for_groups_much_larger_than_quantile_sketch(spark):
    rng = random.Random(2)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "odd and sorted": [float(n) for n in range(40_001)],
        "two halves": [0.0, 10.0] * 15_000,
        "mostly one value": [
            rng.choice([7.0, 7.0, rng.uniform(0, 14)]) for _ in range(30_000)
        ],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    medians = exact_medians(
        create_df(spark, "name string, value double", rows).repartition(40),
        ["value"],
        ["name"],
    )
    assert dict(medians.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_exact_medians_raises_when_quantile_bounds_exclude_median(spark, monkeypatch):
    monkeypatch.setattr("scoreloom.operators.medians._BRACKET", [0.1, 0.2])
    with pytest.raises(PySparkException, match="missed a median"):
        exact_medians(spark.range(100), ["id"]).collect()


def test_median_imputation_interpolates_between_integer_values(spark):
    df = create_df(
        spark,
        "id int, x bigint, empty double",
        [(0, 1, None), (1, 2, None), (2, None, math.nan)],
    )
    assert collect_sorted_rows(fill_with_medians(df, ["x", "empty"])) == [
        (0, 1, None),
        (1, 2, None),
        (2, 1.5, None),
    ]


@pytest.mark.parametrize("outlier", [1e14 + 0.1, 1e300])
def test_outlier_outside_window_does_not_affect_rolling_mean(spark, outlier):
    purchases = [(0, outlier), (1, outlier / 3), (3, 0.1), (8, 0.2)]
    rows = [
        dict(
            activity_id=day,
            user_id=1,
            ts=NOON + timedelta(days=day),
            activity_type="purchase",
            amount=amount,
        )
        for day, amount in purchases
    ]
    first, _, _, last = collect_sorted_rows(
        rolling_features(create_table_df(spark, "user_activity", rows))
    )
    assert first.avg_transaction_amount == outlier
    assert (last.transaction_count_7d, last.avg_transaction_amount) == (2, 0.15)
