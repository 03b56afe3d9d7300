"""Row ranking, top-k selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.ids import format_id
from scoreloom.operators.running import add_row_numbers


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*")


def get_top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows per task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).where(F.col(rank_col) <= k)


def get_first_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest keys as a deterministic preview of a table."""
    return df.orderBy(key).limit(limit)


def fill_missing_ids(
    df: DataFrame, id_col: str, prefix: str, *, time: str, key: str
) -> DataFrame:
    """Add a ``row_id`` ordered by ``time``, nulls last, and use it to generate missing ``id_col`` values."""
    numbered_df = add_row_numbers(
        df.withColumn("_untimed", F.col(time).isNull()),
        "row_id",
        ["_untimed", time, key],
    )
    existing_cols = [id_col] if id_col in df.columns else []
    return numbered_df.withColumn(
        id_col, F.coalesce(*existing_cols, format_id(prefix, "row_id"))
    ).drop("_untimed")
