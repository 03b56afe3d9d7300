"""Queries for ingesting, reading and validating raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.lake import Lake
from scoreloom.operators.encoding import find_unseen_levels
from scoreloom.operators.faults import blank_values, inflate_values
from scoreloom.operators.ranking import get_top_k_per_group
from scoreloom.operators.validation import quality_gate
from scoreloom.plans.intake import (
    load_run_dates,
    previous_day,
    validate_and_store_customers,
)
from scoreloom.presets import ALLOWED_RANGES, NON_TEXT_INPUTS, TEXT_INPUTS
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.common import (
    customers,
    filter_first_day,
    create_lake_with_customers,
)
from scoreloom.session import new_scratch_path
from scoreloom.sources.csv_files import read_csv, write_csv
from scoreloom.sources.dated import DatePartitionedTable, date_range
from scoreloom.sources.files import build_folder_inventory
from scoreloom.sources.schemas import CUSTOMER_INPUTS, TABLE_SCHEMAS
from scoreloom.sources.tables import read_table

PREVIEW_ROWS = 5


def land_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers by date, overwrite the latest partition, and read all rows back with their partition paths."""
    raw_table = create_lake_with_customers(spark, data_dir).raw_customers
    df = customers(spark, data_dir)
    rerun_dates = raw_table.stored_days()[-1:]
    raw_table.write(df.where(F.col("ds").isin(rerun_dates)), rerun_dates)
    return raw_table.read(folder_column="partition_path").select(
        "record_id", "partition_path", *df.columns[1:]
    )


LAND_DAILY_PARTITIONS_SQL = """
SELECT record_id, strftime(ds, 'year=%Y/month=%m/day=%d') AS partition_path, * EXCLUDE (record_id) FROM customer_days
"""


def scan_days_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each date in the table's date range, falling back to the previous day when a partition is missing."""
    raw_table = create_lake_with_customers(spark, data_dir).raw_customers
    dates = raw_table.stored_days()
    df = load_run_dates(
        raw_table,
        date_range(dates[0], dates[-1]) if dates else [],
        fallback=previous_day,
    )
    return df.select(
        "run_date",
        "record_id",
        F.col("ds").alias("source_ds"),
        "customer_id",
        "is_fallback",
    )


SCAN_DAYS_WITH_FALLBACK_SQL = """
WITH run_dates AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS run_date FROM customer_days),
sources AS (SELECT run_date, (SELECT max(ds) FROM customer_days WHERE ds <= run_date) AS ds FROM run_dates)
SELECT run_date, record_id, ds AS source_ds, customer_id, ds <> run_date AS is_fallback
FROM sources JOIN customer_days USING (ds)
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as CSV and read the export back."""
    path = new_scratch_path(spark, "events")
    write_csv(read_table(spark, data_dir, "events"), path)
    return read_csv(spark, path, TABLE_SCHEMAS["events"])


CSV_ROUND_TRIP_SQL = """
SELECT event_id, ts, user_id, nullif(event_type, '') AS event_type, value, nullif(props, '') AS props FROM events
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers and prediction log partitioned by date, and report file count and size per directory."""
    lake = create_lake_with_customers(spark, data_dir)
    predictions_df = read_table(spark, data_dir, "prediction_log")
    schema = predictions_df.drop("prediction_date").schema.toDDL()
    DatePartitionedTable(
        spark, lake.path("predictions"), "prediction_date", schema, flat=True
    ).write(predictions_df)
    return build_folder_inventory(spark, lake.root)


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail a range check, and count the violations per day and rule."""
    return validate_and_store_customers(Lake.scratch(spark), customers(spark, data_dir))


VALIDATE_RANGES_SQL = """
WITH checks AS (
    SELECT ds, unnest(['age', 'credit_score', 'num_products']) AS column_name,
        unnest([age, credit_score, num_products]) AS value, unnest([18, 300, 1]) AS low, unnest([100, 850, 10]) AS high
    FROM customer_days)
SELECT ds, column_name, count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value < low) AS below_count,
    count(*) FILTER (value > high) AS above_count, count(*) FILTER (value BETWEEN low AND high) AS ok_count
FROM checks GROUP BY ALL
"""


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions and segments in later records that were not seen on the training date."""
    customers_df = customers(spark, data_dir)
    return find_unseen_levels(
        customers_df, filter_first_day(customers_df), TEXT_INPUTS, "ds"
    )


UNKNOWN_CATEGORIES_SQL = """
SELECT column_name, level, count(*) AS record_count, min(ds) AS first_ds, max(ds) AS last_ds
FROM (UNPIVOT customer_days ON region, customer_segment INTO NAME column_name VALUE level)
GROUP BY column_name, level HAVING min(ds) > (SELECT min(ds) FROM customer_days)
"""


def daily_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's fraction of complete records with a valid age against the quality threshold."""
    return quality_gate(
        customers(spark, data_dir),
        list(CUSTOMER_INPUTS),
        {"age": ALLOWED_RANGES["age"]},
        ["ds"],
    )


DAILY_QUALITY_GATE_SQL = f"""
WITH checked AS (
    SELECT ds, age, region IS NOT NULL AND customer_segment IS NOT NULL
        AND {sql.format_each("isfinite({0}::DOUBLE)", NON_TEXT_INPUTS, " AND ")} AS complete
    FROM customer_days)
SELECT ds, count(*) AS record_count, count(*) FILTER (complete) AS complete_count,
    count(*) FILTER (complete AND age BETWEEN 18 AND 100) AS valid_count,
    valid_count / record_count AS quality_score, 10 * valid_count > 9 * record_count AS passed
FROM checked GROUP BY ds
"""


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records of each day."""
    return get_top_k_per_group(
        customers(spark, data_dir), ["ds"], ["record_id"], PREVIEW_ROWS, "row_no"
    )


SAMPLE_HEAD_SQL = """
SELECT *, row_number() OVER (PARTITION BY ds ORDER BY record_id)::INT AS row_no FROM customer_days QUALIFY row_no <= 5
"""


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set email opens to null in exactly 5% of each day's records to test missing-value handling."""
    customers_df = customers(spark, data_dir).select(
        "record_id", "ds", "email_opens_last_30d"
    )
    return blank_values(customers_df, "record_id", "email_opens_last_30d", by=["ds"])


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply spend by ten in exactly 2% of each day's records to test outlier handling."""
    customers_df = customers(spark, data_dir).select(
        "record_id", "ds", "total_spend_last_30d"
    )
    return inflate_values(customers_df, "record_id", "total_spend_last_30d", by=["ds"])
