"""Ingest daily customer files, with record validation and fallbacks for missing date partitions."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.lake import Lake
from scoreloom.local import local_frame
from scoreloom.operators.cleaning import Bounds
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.validation import broken_rules, range_violations
from scoreloom.presets import ALLOWED_RANGES
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sources import synthetic
from scoreloom.sources.dated import DatePartitionedTable, collect_distinct_dates

# A fallback takes a table and its missing dates, and returns substitute rows with a ``run_date`` column.
Fallback = Callable[[DatePartitionedTable, Sequence[date]], DataFrame]

SYNTHETIC_FALLBACK_ROWS = 100


def validate_and_store_customers(
    lake: Lake, customers: DataFrame, ranges: Bounds = ALLOWED_RANGES
) -> DataFrame:
    """Write valid records and quarantine the rest with ``broken_rules``. Return violation counts per day and rule."""
    violations = checkpoint(range_violations(customers, ranges, ["ds"]))
    dates = collect_distinct_dates(violations, "ds")
    validated = customers.withColumn("broken_rules", broken_rules(ranges))
    is_valid = F.size("broken_rules") == 0
    run_concurrently(
        lake.spark,
        [
            lambda: lake.accepted_customers.write(validated.where(is_valid), dates),
            lambda: lake.quarantine.write(validated.where(~is_valid), dates),
        ],
    )
    return violations


def load_run_dates(
    table: DatePartitionedTable,
    run_dates: Sequence[date],
    fallback: Fallback | None = None,
) -> DataFrame:
    """Read the rows for each ``run_date``, filling missing partitions with fallback rows flagged ``is_fallback``.

    The fallback applies only when a partition directory is missing. An unreadable partition raises an error, as does
    a missing partition when no fallback is given.
    """
    stored_dates = set(table.stored_days())
    missing = [day for day in run_dates if day not in stored_dates] if fallback else []
    df = table.read(sorted(set(run_dates) - set(missing)))
    stored_rows = df.withColumns(
        {"run_date": F.col(table.date_column), "is_fallback": F.lit(False)}
    )
    if not missing:
        return stored_rows
    return stored_rows.unionByName(
        fallback(table, missing).withColumn("is_fallback", F.lit(True)),
        allowMissingColumns=True,
    )


def previous_day(table: DatePartitionedTable, missing: Sequence[date]) -> DataFrame:
    """Forward-fill each missing date from the most recent earlier partition."""
    stored_dates = table.stored_days()
    run_dates_by_source: dict[date, list[date]] = {}
    for day in missing:
        index = bisect_left(stored_dates, day)
        if not index:
            raise MissingDataError(f"{table.root} has no data on or before {day}")
        run_dates_by_source.setdefault(stored_dates[index - 1], []).append(day)
    join_key = table.date_column
    rows = [
        {join_key: source_date, "run_date": run_dates}
        for source_date, run_dates in run_dates_by_source.items()
    ]
    date_lookup = local_frame(
        table.spark, rows, f"{join_key} date, run_date array<date>"
    )
    return lookup_join(
        table.read(list(run_dates_by_source)), date_lookup, [join_key]
    ).withColumn("run_date", F.explode("run_date"))


def invented_customers(
    table: DatePartitionedTable, missing: Sequence[date]
) -> DataFrame:
    """Generate a small synthetic batch for each missing date so that a trial run can continue."""
    batch = synthetic.customers(
        table.spark, missing, SYNTHETIC_FALLBACK_ROWS, prefix="SANITY_"
    )
    return batch.withColumn("run_date", F.col("ds"))
