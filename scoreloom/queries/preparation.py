"""Queries for encoding, imputation, scaling and train/test splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.lake import Lake
from scoreloom.operators.cleaning import count_missing
from scoreloom.operators.encoding import fit_levels, indicator_name, one_hot, vocabulary
from scoreloom.operators.medians import fill_with_medians
from scoreloom.operators.sampling import stable_split
from scoreloom.operators.scaling import compute_feature_drift, fit_scalers, standardize
from scoreloom.plans.preparation import (
    prepare_days,
    split_then_scale,
    validate_days,
    write_split,
    write_training_sets,
)
from scoreloom.presets import (
    CHURN,
    LAB_FEATURE_COLUMNS,
    LAB_NUMERIC,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
)
from scoreloom.queries import shared_sql as sql
from scoreloom.queries.common import (
    churn_model,
    customers,
    filter_first_day,
    create_lake_with_customers,
)
from scoreloom.session import new_scratch_path
from scoreloom.sources.tables import read_table, write_snapshot

_IMPUTED_COLUMNS = (*NUMERIC_INPUTS, "spend_per_transaction")


def daily_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and preprocess each day's records, and return the stored train and test sets."""
    lake = create_lake_with_customers(spark, data_dir)
    return lake.training_sets.read(prepare_days(lake)).select(
        "record_id", "ds", "split", "features", CHURN.label
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's region and segment levels with their one-hot feature names."""
    return vocabulary(customers(spark, data_dir), TEXT_INPUTS, ["ds"])


CATEGORY_VOCABULARY_SQL = """
SELECT ds, column_name, level,
    (row_number() OVER (PARTITION BY ds, column_name ORDER BY level) - 1)::INT AS level_index,
    CASE WHEN level_index > 0 THEN column_name || '_' || level END AS feature_name, count(*) AS record_count
FROM (UNPIVOT customer_days ON region, customer_segment INTO NAME column_name VALUE level)
GROUP BY ds, column_name, level
"""


def one_hot_frozen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode region and segment for all records using the levels saved from the training date."""
    customers_df = customers(spark, data_dir)
    levels_df = fit_levels(filter_first_day(customers_df), TEXT_INPUTS, drop_first=True)
    output_cols = {"region": "region_flags", "customer_segment": "segment_flags"}
    encoded_df = one_hot(
        customers_df,
        write_snapshot(levels_df, new_scratch_path(spark, "levels")),
        output_cols,
    )
    return encoded_df.select("record_id", *output_cols.values())


ONE_HOT_FROZEN_LEVELS_SQL = """
WITH levels AS (
    SELECT coalesce(list_sort(list_distinct(list(region)))[2:], []) AS regions,
        coalesce(list_sort(list_distinct(list(customer_segment)))[2:], []) AS segments
    FROM customer_days WHERE ds = (SELECT min(ds) FROM customer_days))
SELECT record_id, [coalesce(level = region, false)::INT FOR level IN regions] AS region_flags,
    [coalesce(level = customer_segment, false)::INT FOR level IN segments] AS segment_flags
FROM customer_days, levels
"""


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sample's category without dropping the first level."""
    df = read_table(spark, data_dir, "lab_samples")
    encoded_df = one_hot(
        df,
        fit_levels(df, ["category"], drop_first=False),
        {"category": "category_flags"},
    )
    feature_name = indicator_name(F.lit("category"), F.col("category")).alias(
        "feature_name"
    )
    return encoded_df.select("sample_id", "category_flags", feature_name)


ONE_HOT_FULL_SQL = """
SELECT sample_id, [coalesce(level = category, false)::INT FOR level IN levels] AS category_flags,
    'category_' || category AS feature_name
FROM lab_samples, (SELECT list_sort(list_distinct(list(category))) AS levels FROM lab_samples)
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values, including the derived spend per transaction, with exact daily medians."""
    imputed_df = fill_with_medians(
        CHURN.derive(customers(spark, data_dir)), _IMPUTED_COLUMNS, ["ds"]
    )
    return imputed_df.select("record_id", *_IMPUTED_COLUMNS)


IMPUTE_MEDIAN_SQL = f"""
SELECT record_id, {sql.format_each("coalesce({0}, median({0}) OVER (PARTITION BY ds)) AS {0}", _IMPUTED_COLUMNS)}
FROM (SELECT record_id, ds, {sql.SPEND_PER_TRANSACTION} AS spend_per_transaction,
          {sql.format_each(sql.finite("{0}") + " AS {0}", NUMERIC_INPUTS)}
      FROM customer_days)
"""


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with approximate medians computed over the whole table."""
    customers_df = count_missing(
        customers(spark, data_dir).select("record_id", *NUMERIC_INPUTS), NUMERIC_INPUTS
    )
    return fill_with_medians(customers_df, NUMERIC_INPUTS, exact=False)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler for each day and write it to that date's partition."""
    scalers = Lake.scratch(spark).scalers
    scalers.write(
        fit_scalers(
            CHURN.derive(customers(spark, data_dir)), CHURN, ["ds"]
        ).repartition("ds")
    )
    return scalers.read().select("ds", "feature", "feature_no", "mean", "scale")


SCALER_FIT_SQL = f"""
WITH indicators AS (
    SELECT ds, column_name, level, feature_name AS feature,
        11 + row_number() OVER (PARTITION BY ds ORDER BY column_name DESC, level) AS feature_no
    FROM ({CATEGORY_VOCABULARY_SQL}) WHERE level_index > 0),
inputs AS (
    SELECT ds, feature_no, feature, coalesce(value, 0) AS value FROM ({sql.unpivot_numeric_inputs("customer_days", "ds")})
    UNION ALL
    SELECT ds, feature_no, feature,
        coalesce(level = CASE column_name WHEN 'region' THEN region ELSE customer_segment END, false)::DOUBLE
    FROM customer_days JOIN indicators USING (ds))
SELECT ds, feature, feature_no::INT AS feature_no, avg(value) AS mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM inputs GROUP BY ds, feature, feature_no
"""


def validate_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's train and test sets, then validate them and report their shapes."""
    lake = Lake.scratch(spark)
    write_training_sets(lake, CHURN.derive(customers(spark, data_dir)))
    return validate_days(lake).drop("failed_checks")


VALIDATE_TRAINING_SETS_SQL = f"""
SELECT ds, n - (n + 4) // 5 AS n_train, (n + 4) // 5 AS n_test, len(feature_list)::INT AS n_features, feature_list,
    missing_labels, n > 1 AS passed
FROM (SELECT ds, count(*) AS n, n - count({sql.finite("churn_probability")}) AS missing_labels
      FROM customer_days GROUP BY ds)
JOIN (SELECT ds, list(feature ORDER BY feature_no) AS feature_list FROM ({SCALER_FIT_SQL}) GROUP BY ds) USING (ds)
"""


def prepare_like_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's feature vector using the staging model's signature and scaler."""
    version = churn_model(spark, data_dir).by_tag()
    prepared_df = version.model.signature.prepare(
        CHURN.derive(customers(spark, data_dir))
    )
    return prepared_df.select(
        "record_id",
        F.lit(version.number).cast("bigint").alias("model_version"),
        "features",
    )


PREPARE_LIKE_TRAINING_SQL = f"""
SELECT record_id, model_version, list({sql.SCALED_INPUT} ORDER BY term_no, feature) AS features
FROM customer_days, {sql.STAGING_TERMS} WHERE feature <> 'intercept' GROUP BY record_id, model_version
"""


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feature drift relative to the data used to fit the staging model's scaler."""
    signature = churn_model(spark, data_dir).by_tag().model.signature
    return compute_feature_drift(
        CHURN.derive(customers(spark, data_dir)), signature, ["ds"]
    )


FEATURE_SHIFT_REPORT_SQL = f"""
SELECT ds, feature, count(*) AS record_count, avg(scaled) AS scaled_mean, stddev_pop(scaled) AS scaled_std
FROM (SELECT ds, feature, {sql.SCALED_INPUT} AS scaled FROM customer_days, {sql.STAGING_TERMS})
WHERE feature <> 'intercept' GROUP BY ALL
"""


def standardize_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric columns using each day's own mean and standard deviation."""
    return standardize(customers(spark, data_dir), NUMERIC_INPUTS, ["ds"]).select(
        "record_id", *NUMERIC_INPUTS
    )


_STANDARDIZE_TEMPLATE = """CASE WHEN min({0}) OVER day = max({0}) OVER day THEN {0} * 0
    ELSE ({0} - avg({0}) OVER day) / stddev_pop({0}) OVER day END AS {0}"""

STANDARDIZE_BATCH_SQL = f"""
SELECT record_id, {sql.format_each(_STANDARDIZE_TEMPLATE, NUMERIC_INPUTS)}
FROM (SELECT record_id, ds, {sql.format_each(sql.finite("{0}") + " AS {0}", NUMERIC_INPUTS)} FROM customer_days)
WINDOW day AS (PARTITION BY ds)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 80/20 train/test split and return each record's assignment."""
    split_df = write_split(
        customers(spark, data_dir), CHURN.key, new_scratch_path(spark, "split")
    )
    return split_df.select("record_id", "split")


def stable_fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of records to the test set, keeping assignments stable as new records arrive."""
    return stable_split(customers(spark, data_dir), CHURN.key).select(
        "record_id", "split"
    )


def scale_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples and scale both sets with a scaler fitted on the training set to avoid data leakage."""
    samples_df = read_table(spark, data_dir, "lab_samples")
    prepared_df = split_then_scale(
        samples_df, LAB_NUMERIC, new_scratch_path(spark, "scaler")
    )
    feature_cols = [
        F.get("features", index).alias(name)
        for index, name in enumerate(LAB_FEATURE_COLUMNS)
    ]
    return prepared_df.select("sample_id", "split", *feature_cols)
