"""Streaming queries that update feature tables. They keep late data and restart without losing or duplicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.dates import date_partition_columns
from scoreloom.lake import Lake
from scoreloom.operators.feature_view import FeatureView
from scoreloom.operators.usage import category_features
from scoreloom.operators.user_features import aggregate_purchases, purchases
from scoreloom.presets import CHURN
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.usage_lines import parse_lines
from scoreloom.streaming.copies import deduplicate_stream
from scoreloom.streaming.feed import Feed

_PROCESSED_PATH = "live/processed_data"


def start_customer_stream(lake: Lake, feed: Feed) -> StreamingQuery:
    """Append incoming customer records, with their derived features, to a date-partitioned table."""
    partition_columns = date_partition_columns("ds")
    processed_df = CHURN.derive(
        feed.read(lake.spark, TABLE_SCHEMAS["customer_days"])
    ).withColumns(partition_columns)
    writer = (
        processed_df.writeStream.format("parquet")
        .partitionBy(*partition_columns)
        .option("path", lake.path(_PROCESSED_PATH))
    )
    return feed.start(lake, "customers", writer)


def read_streamed_customers(lake: Lake) -> DataFrame:
    """Read the output of :func:`start_customer_stream`. Reading from the table root returns only committed batches."""
    schema = lake.processed_customers.schema
    return (
        lake.spark.read.schema(schema)
        .parquet(lake.path(_PROCESSED_PATH))
        .drop(*date_partition_columns("ds"))
    )


def start_feature_view_stream(
    lake: Lake, feed: Feed, view: FeatureView
) -> StreamingQuery:
    """Upsert incoming rows of a feature view into its online table. The table's merge keeps the latest row per key."""
    online_table = lake.online_table(view)
    stream = feed.read(lake.spark, view.schema)
    return feed.for_each_batch(
        lake,
        f"online_{view.name}",
        stream,
        lambda batch_df, _: online_table.upsert(view.newest(batch_df)),
    )


def start_purchase_stream(lake: Lake, feed: Feed) -> StreamingQuery:
    """Update per-user purchase features, deduplicating purchases before aggregating them."""
    deduplicated_df = deduplicate_stream(
        purchases(feed.read(lake.spark, TABLE_SCHEMAS["user_activity"])), "activity_id"
    )
    return feed.for_each_batch(
        lake,
        "purchases",
        aggregate_purchases(deduplicated_df),
        lake.live_purchases.upsert,
    )


def follow_usage(lake: Lake, feed: Feed) -> list[StreamingQuery]:
    """Start one query that updates category features over all usage lines and one that quarantines malformed lines."""
    usage = parse_lines(feed.read(lake.spark, TABLE_SCHEMAS["usage_csv_lines"]))
    features = category_features(
        usage, extra=[F.max("file_date").alias("last_file_date")]
    )
    return [
        feed.for_each_batch(lake, "categories", features, lake.live_categories.upsert),
        feed.for_each_batch(
            lake,
            "malformed_usage",
            usage.where(~F.col("is_valid")),
            lake.live_malformed_usage.put,
        ),
    ]
