"""Read and write plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.session import new_scratch_path
from scoreloom.sources.schemas import DEDUPLICATION_KEYS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read and deduplicate an at-least-once table, selecting its key and ``columns`` (all columns by default).

    Duplicates match on every column, so ``distinct`` is enough: a hash aggregate that drops them before the shuffle.
    """
    df = read_table(spark, data_dir, name)
    return (df.select(DEDUPLICATION_KEYS[name], *columns) if columns else df).distinct()


def write_snapshot(frame: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous snapshot, and read it back.

    The output is partitioned by ``partition_columns``.
    """
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_columns), compression="snappy")
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*map(_quote_identifier, frame.columns))
    )


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` as a new table in the shared scratch directory.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives Catalyst accurate size statistics.
    """
    return write_snapshot(frame, new_scratch_path(frame.sparkSession, name))


def write_json(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as JSON Lines, overwriting any previous export and keeping null fields."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
