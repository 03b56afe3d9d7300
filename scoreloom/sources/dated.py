"""Date-partitioned tables, where a write overwrites only the affected daily partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.errors import MissingDataError
from scoreloom.functions.dates import date_partition_columns
from scoreloom.local import local_frame
from scoreloom.sources import csv_files, files

_DATE_PARTITION_COLUMNS = ("year", "month", "day")

_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false"},
    "csv": csv_files.WRITE_OPTIONS,
    "text": {"lineSep": "\n"},
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": csv_files.READ_OPTIONS,
    "text": {"lineSep": "\n"},
}


def date_range(start: date, end: date | None = None) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [
        start + timedelta(days=offset)
        for offset in range(((end or start) - start).days + 1)
    ]


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. Dates have low cardinality, so this is safe on large DataFrames."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table under ``root``, partitioned by ``date_column``.

    Partition paths are ``year=2025/month=03/day=07``, or ``<date_column>=2025-03-07`` if ``flat``. ``schema`` declares
    the columns in the data files. If it omits the date, as it must when ``flat``, the date is derived from the path.
    """

    spark: SparkSession
    root: str
    date_column: str
    schema: str
    format: str = "parquet"
    flat: bool = False

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.root}/{day.strftime(self._folder_format)}"

    def stored_days(
        self, start: date | None = None, end: date | None = None
    ) -> list[date]:
        """Return the sorted partition dates within the inclusive bounds, without listing any data files."""
        pattern = "/".join(f"{name}=[0-9]*" for name in self._folder_columns)
        partition_paths = files.glob_paths(self.spark, self.root, pattern)
        days = [
            datetime.strptime(path, self._folder_format).date()
            for path in partition_paths
        ]
        return [day for day in days if (start or date.min) <= day <= (end or date.max)]

    def run_dates(
        self, start: date | None = None, end: date | None = None
    ) -> list[date]:
        """Return the partition dates to process: a single date, a range, or all dates by default.

        Raises ``MissingDataError`` if the requested date or range has no partitions.
        """
        days = self.stored_days(start, end or start)
        if not days and (start or end):
            raise MissingDataError(
                f"{self.root} has no data from {start} to {end or start}"
            )
        return days

    def read(
        self, days: Sequence[date] | None = None, *, folder_column: str | None = None
    ) -> DataFrame:
        """Read only the partitions for ``days``, or all by default. Raises ``MissingDataError`` if any is missing."""
        existing_days = self.stored_days()
        missing_days = sorted(set(days or ()) - set(existing_days))
        if missing_days:
            raise MissingDataError(
                f"{self.root} has no data for {', '.join(map(str, missing_days))}"
            )
        df = self._scan(existing_days if days is None else days)
        columns = [F.col(name) for name in self._file_columns]
        if self.date_column not in self._file_columns:
            day = (
                F.col(self.date_column)
                if self.flat
                else F.concat_ws("-", *_DATE_PARTITION_COLUMNS)
            )
            columns.insert(0, day.cast("date").alias(self.date_column))
        if folder_column:
            path_segments = [
                F.concat(F.lit(f"{name}="), name) for name in self._folder_columns
            ]
            columns.append(F.concat_ws("/", *path_segments).alias(folder_column))
        return df.select(*columns)

    def write(self, df: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the partitions that ``df`` has rows for, and truncate any other existing partition in ``days``.

        Rows are written without a shuffle, because repartitioning by date would send a large day to a single task.
        """
        rerun_days = set(days).intersection(self.stored_days()) if days else ()
        old_file_by_day = {
            day: files.find_any_data_file(self.spark, self.folder(day))
            for day in rerun_days
        }
        self._save(df)
        for day, old_file in old_file_by_day.items():
            if old_file and files.exists(self.spark, old_file):
                self._writer(local_frame(self.spark, [], self.schema)).save(
                    self.folder(day)
                )

    def land(self, df: DataFrame) -> None:
        """Rebalance by date before :meth:`write`, so that unclustered input doesn't produce a file per task per day.

        Adaptive query execution coalesces small partitions and splits skewed ones.
        """
        self.write(df.hint("rebalance", self.date_column))

    def replace(self, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``days`` with ``df`` and read them back. Some days may have no rows."""
        self.write(df, days)
        return self.read(sorted(set(days).intersection(self.stored_days())))

    def _save(self, df: DataFrame) -> None:
        day = F.coalesce(
            self.date_column,
            F.raise_error(F.lit(f"a row without {self.date_column} has no folder")),
        )
        partition_cols = (
            {self.date_column: day} if self.flat else date_partition_columns(day)
        )
        output_df = df.select(
            *self._file_columns,
            *[expr.alias(name) for name, expr in partition_cols.items()],
        )
        self._writer(output_df).option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_cols
        ).save(self.root)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.format)
            .options(**_WRITE_OPTIONS[self.format])
            .mode("overwrite")
        )

    def _scan(self, days: Sequence[date]) -> DataFrame:
        schema = ", ".join(
            [self.schema, *[f"{name} string" for name in self._folder_columns]]
        )
        if not days:
            return local_frame(self.spark, [], schema)
        reader = (
            self.spark.read.format(self.format)
            .options(**_READ_OPTIONS[self.format])
            .schema(schema)
        )
        return reader.option("basePath", self.root).load(
            [self.folder(day) for day in sorted(set(days))]
        )

    @property
    def _file_columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _folder_columns(self) -> Sequence[str]:
        return (self.date_column,) if self.flat else _DATE_PARTITION_COLUMNS

    @property
    def _folder_format(self) -> str:
        return (
            f"{self.date_column}=%Y-%m-%d" if self.flat else "year=%Y/month=%m/day=%d"
        )
