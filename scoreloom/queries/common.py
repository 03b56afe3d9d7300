"""Shared inputs and setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.lake import Lake
from scoreloom.presets import CHURN, CHURN_MODEL, CHURN_EXTENDED
from scoreloom.sources.tables import read_table
from scoreloom.tracking.registry import Registry
from scoreloom.tracking.serving import RegisteredModel


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily customer records."""
    return read_table(spark, data_dir, "customer_days")


def churn_model(spark: SparkSession, data_dir: str) -> RegisteredModel:
    """Return the registered churn model backed by the registry tables in ``data_dir``."""
    return RegisteredModel(
        Registry(spark, data_dir), CHURN_MODEL, CHURN, CHURN_EXTENDED
    )


def create_lake_with_customers(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with all customer records partitioned by date, using the registry in ``data_dir``."""
    lake = Lake.scratch(spark, registry_root=data_dir)
    lake.raw_customers.land(customers(spark, data_dir))
    return lake


def create_lake_with_registry(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Create a scratch lake seeded with copies of the given registry tables, for queries that append to them."""
    lake = Lake.scratch(spark)
    lake.registry.import_tables(Registry(spark, data_dir), *table_names)
    return lake


def filter_first_day(customers_df: DataFrame) -> DataFrame:
    """Filter customer records to the earliest date, which is used as the training date."""
    return customers_df.where(F.col("ds") == customers_df.agg(F.min("ds")).first()[0])
