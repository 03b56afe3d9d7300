"""User features computed from activity. Each function expects deduplicated input with one row per activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal
from scoreloom.functions.logic import all_not_null
from scoreloom.functions.numeric import pairwise_sum, finite_or_zero, finite_or_null
from scoreloom.operators.running import RunningAggregate, add_running_aggregates

PURCHASE, LOGIN = "purchase", "login"
ROLLING_WINDOW = timedelta(days=7)

# Sum amounts as decimals so that they cancel exactly when they leave the rolling window. Amounts at or above the limit
# are bucketed into magnitude bands, each summed separately with its own scale factor.
_EXACT_TYPE = "decimal(28,10)"
_EXACT_LIMIT = 2.0**50
_BAND_BITS = 25

# Timeline event types, encoded as the sign of their contribution to the rolling totals.
_ENTER, _LEAVE, _READ = 1, -1, 0


def purchases(activity: DataFrame) -> DataFrame:
    """Return the purchases with a non-null user ID and timestamp."""
    return activity.where(
        (F.col("activity_type") == PURCHASE) & all_not_null("user_id", "ts")
    )


def aggregate_purchases(activity: DataFrame) -> DataFrame:
    """Compute the purchase count, mean amount and latest purchase time per user, for batch or streaming input."""
    return (
        purchases(activity)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_purchases"),
            F.avg(finite_or_null("amount")).cast("float").alias("avg_purchase_value"),
            F.max("ts").alias("last_purchase_at"),
        )
    )


def compute_purchase_stats(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the user feature view from purchases made at or before ``as_of``."""
    as_of_ts = time_literal(as_of)
    return aggregate_purchases(activity.where(F.col("ts") <= as_of_ts)).select(
        "user_id",
        as_of_ts.alias("event_timestamp"),
        "total_purchases",
        "avg_purchase_value",
        _days_between(F.col("last_purchase_at"), as_of_ts).alias(
            "days_since_last_purchase"
        ),
    )


def compute_daily_purchase_stats(
    activity: DataFrame, end_date: date, start_date: date | None = None
) -> DataFrame:
    """Compute end-of-day user features for every ``stat_date`` from each user's first purchase through ``end_date``.

    Purchases are pre-aggregated by user and day, so each user's window partition has at most one row per day.
    """
    amount = finite_or_null("amount")
    day = F.col("ts").cast("date")
    daily_totals = (
        purchases(activity)
        .where(day <= F.lit(end_date))
        .groupBy("user_id", day.alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.sum(amount).alias("amount"),
            F.count(amount).alias("amounts"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = daily_totals.select(
        "user_id",
        "day",
        F.sum("count").over(user_window).alias("total_purchases"),
        F.try_divide(
            F.sum("amount").over(user_window), F.sum("amounts").over(user_window)
        ).alias("mean"),
        F.greatest("day", F.lit(start_date)).alias("since"),
        F.coalesce(
            F.date_sub(F.lead("day").over(user_window), 1), F.lit(end_date)
        ).alias("until"),
    )
    stat_dates = F.when(F.col("since") <= F.col("until"), F.sequence("since", "until"))
    return intervals.withColumn("stat_date", F.explode(stat_dates)).select(
        "user_id",
        F.date_add("stat_date", 1).cast("timestamp_ntz").alias("event_timestamp"),
        "total_purchases",
        F.col("mean").cast("float").alias("avg_purchase_value"),
        _days_between(F.col("day"), F.col("stat_date")).alias(
            "days_since_last_purchase"
        ),
        "stat_date",
    )


def rolling_features(
    activity: DataFrame,
    window: timedelta = ROLLING_WINDOW,
    carried: Sequence[str] = ("activity_id",),
) -> DataFrame:
    """Compute the user's purchase statistics over ``window`` and days since last login, as of each activity.

    ``carried`` lists the activity columns to pass through to the output.

    A sliding frame would rescan the window for every row. Instead, each purchase is added to running totals at its
    timestamp and subtracted when it expires. Each activity reads the totals after all updates with the same timestamp.
    """
    event_time = F.col("ts")
    activity_type = F.col("activity_type")
    amount, sign = F.col("_amount"), F.col("_sign")
    signs = F.when(activity_type == PURCHASE, F.lit([_ENTER, _LEAVE, _READ])).when(
        activity_type == LOGIN, F.lit([_ENTER, _READ])
    )
    is_purchase_update = (activity_type == PURCHASE) & (sign != _READ)
    timeline = (
        activity.where(all_not_null("user_id", "ts"))
        .withColumn("_sign", F.explode(signs.otherwise(F.lit([_READ]))))
        .withColumns(
            {
                "_time": F.when(sign == _LEAVE, event_time + F.lit(window)).otherwise(
                    event_time
                ),
                "_is_read": sign == _READ,
                "_amount": F.when(is_purchase_update, finite_or_null("amount")),
            }
        )
    )
    scales = {
        band: 2.0 ** (_BAND_BITS * band) for band in _find_magnitude_bands(activity)
    }
    scaled_amounts = {
        band: F.when(_band(amount) == band, sign * amount / scale)
        for band, scale in scales.items()
    }
    aggregates = {
        "_purchases": RunningAggregate(F.sum, F.when(is_purchase_update, sign)),
        "_amounts": RunningAggregate(F.sum, F.when(amount.isNotNull(), sign)),
        **{
            f"_sum_{band}": RunningAggregate(F.sum, value.cast(_EXACT_TYPE))
            for band, value in scaled_amounts.items()
        },
        "_last_login": RunningAggregate(
            F.max, F.when((activity_type == LOGIN) & (sign == _ENTER), event_time)
        ),
    }
    order_by = ["_time", "_is_read", "activity_id"]
    totals = add_running_aggregates(
        timeline, ["user_id"], order_by, aggregates, sample_by=["activity_id"]
    ).where("_is_read")

    mean = pairwise_sum(
        F.try_divide(finite_or_zero(f"_sum_{band}"), "_amounts") * scale
        for band, scale in scales.items()
    )
    return totals.select(
        *carried,
        F.coalesce("_purchases", F.lit(0)).alias(f"transaction_count_{window.days}d"),
        mean.alias("avg_transaction_amount"),
        F.extract(F.lit("DAY"), F.col("_time") - F.col("_last_login"))
        .cast("bigint")
        .alias("last_login_days_ago"),
    )


def _band(amount: Column) -> Column:
    return F.when(
        F.abs(amount) >= _EXACT_LIMIT, F.floor(F.log2(F.abs(amount)) / _BAND_BITS) - 1
    ).otherwise(0)


def _find_magnitude_bands(activity: DataFrame) -> list[int]:
    """Return band 0 and any other magnitude bands in the data: at most 40, and nearly always just band 0."""
    amount = F.col("amount")
    large_amounts = activity.where((amount >= _EXACT_LIMIT) | (amount <= -_EXACT_LIMIT))
    return sorted(
        {0, *large_amounts.agg(F.collect_set(_band(finite_or_null(amount)))).first()[0]}
    )


def _days_between(start: Column, end: Column) -> Column:
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
