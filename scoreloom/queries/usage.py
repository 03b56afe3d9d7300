"""Queries that parse and aggregate usage CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.lake import Lake
from scoreloom.plans.usage import publish_category_features, store_parsed_lines
from scoreloom.queries import shared_sql as sql
from scoreloom.sources.tables import read_table


def parse_usage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed row, flagging and quarantining malformed lines."""
    return store_parsed_lines(
        Lake.scratch(spark), read_table(spark, data_dir, "usage_csv_lines")
    ).drop("line_text")


_PARSED_COLUMNS = ("ts", "user_id", "value", "category", "value_squared", "hour")
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

PARSE_USAGE_CSV_SQL = rf"""
WITH split AS (
    SELECT line_id, file_date, regexp_full_match(line_text, '{",".join([_FIELD_PATTERN] * 4)}') AS has_four,
        regexp_extract(line_text, '^{",".join([_FIELD_PATTERN] * 4)}$', ['a', 'b', 'c', 'd']) AS raw,
        [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN [raw['a'], raw['b'], raw['c'], raw['d']]] AS f
    FROM usage_csv_lines WHERE line_text NOT IN ('', 'timestamp,user_id,value,category')),
typed AS (
    SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, try_cast(f[2] AS BIGINT) AS user_id,
        {sql.finite("try_cast(f[3] AS DOUBLE)")} AS value, f[4] AS category
    FROM split),
checked AS (
    SELECT *, value * value AS value_squared, hour(ts)::INT AS hour, coalesce(has_four
        AND (f[1] IS NULL OR strftime(ts, '%Y-%m-%d %H:%M:%S') = f[1])
        AND (f[2] IS NULL OR (user_id IS NOT NULL AND regexp_full_match(f[2], '[+-]?\d+')))
        AND (f[3] IS NULL OR (value IS NOT NULL AND regexp_full_match(f[3], '[-+.\deE]+'))), false) AS is_valid
    FROM typed)
SELECT line_id, file_date, is_valid,
    {sql.format_each("CASE WHEN is_valid THEN {0} END AS {0}", _PARSED_COLUMNS)}
FROM checked
"""

CATEGORY_AGGREGATES = """avg(value) AS avg_value, coalesce(sum(value), 0) AS total_value, count(value) AS value_count,
    avg(value_squared) AS avg_value_squared"""


def category_feature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to daily CSV files and publish each day's category features."""
    lake = Lake.scratch(spark)
    lake.usage_files.write(read_table(spark, data_dir, "usage_csv_lines"))
    return publish_category_features(lake)


# Covers every output column except the run timestamp.
DAILY_CATEGORY_TOTALS_SQL = f"""
SELECT file_date, category, {CATEGORY_AGGREGATES} FROM ({PARSE_USAGE_CSV_SQL}) WHERE category IS NOT NULL GROUP BY ALL
"""
