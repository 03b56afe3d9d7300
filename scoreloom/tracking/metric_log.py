"""Idempotent ingestion of metric entries with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import time_literal
from scoreloom.session import checkpoint
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.upsert import BatchLog, UpsertTable
from scoreloom.tracking.runs import get_latest_metric_entry

_METRIC_KEY_COLUMNS = ("run_id", "metric_key")


class MetricLog:
    """An append-only log of deduplicated ``entries``, plus the ``current`` value and entry count per run and metric."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = TABLE_SCHEMAS["run_metrics"]
        self.entries = BatchLog(spark, f"{root}/entries", schema)
        self.current = UpsertTable(
            spark,
            f"{root}/current",
            f"{schema}, entry_count bigint",
            _METRIC_KEY_COLUMNS,
            _merge,
        )

    def load(self, batch_df: DataFrame) -> None:
        """Append entries that aren't already in the log. Reloading a batch is idempotent, even after a partial load."""
        # Duplicates have the same timestamp, so only the batch's time range needs to be scanned in the log.
        time_range = batch_df.agg(F.min("logged_at"), F.max("logged_at")).first()
        existing_df = self.entries.read().where(
            F.col("logged_at").between(*map(time_literal, time_range))
        )
        new_df = checkpoint(
            batch_df.distinct().join(existing_df, existing_df.columns, "left_anti")
        )
        if not new_df.isEmpty():
            self.entries.put(new_df)
        self._catch_up()

    def _catch_up(self) -> None:
        """Upsert pending log batches into ``current``, reusing their batch IDs to avoid double counting."""
        last_merged_id = max(self.current.changes.numbers(), default=-1)
        for batch_id in self.entries.numbers():
            if batch_id > last_merged_id:
                self.current.upsert(
                    _merge(
                        self.entries.read([batch_id]).withColumn(
                            "entry_count", F.lit(1)
                        )
                    ),
                    batch_id,
                )


def _merge(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy(*_METRIC_KEY_COLUMNS).agg(
        get_latest_metric_entry().alias("_latest"),
        F.sum("entry_count").alias("entry_count"),
    )
    return merged_df.select(*_METRIC_KEY_COLUMNS, "_latest.*", "entry_count")
