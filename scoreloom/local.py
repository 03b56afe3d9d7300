"""Helpers for moving small results between Spark and the driver. Each has a stated size bound."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The first pass collects a row only if its size is at most this multiple of the average per-row byte budget.
_PROBE_FACTOR = 4
_ELEMENT_BYTES = 8


def local_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame | None:
    """Collect ``df`` into a local relation, or return None if it exceeds either limit.

    The first pass fetches only the size of wide rows, which are recomputed if the full result fits. Rejecting an
    oversized DataFrame therefore fetches at most a few times ``max_bytes`` of strings and collections, however large
    the values are.
    """
    # Arrow rejects a null struct whose fields are non-nullable.
    schema = df.schema.toNullable()
    struct_df = df.select(F.struct("*").cast(schema).alias("row"))
    row = F.col("row")
    row_bytes = sum(_variable_length_sizes(row, schema), F.lit(0))
    narrow_row = F.when(row_bytes <= _PROBE_FACTOR * max_bytes // (max_rows + 1), row)
    table = (
        struct_df.select(narrow_row.alias("row"), row_bytes.alias("size"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if table.num_rows > max_rows or table["size"].to_numpy().sum() > max_bytes:
        return None
    if table["row"].null_count:
        table = struct_df.toArrow()
    table = pa.table(table["row"].flatten(), names=schema.names)
    return (
        None
        if table.nbytes > max_bytes
        else df.sparkSession.createDataFrame(table, schema)
    )


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. The scan stops once the limit is exceeded."""
    return len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows


@dataclass(frozen=True)
class SortedRows:
    """The rows of a size-bounded DataFrame in Spark's sort order, for use as a literal in other query plans.

    Rows are stored as JSON so they reach the JVM as one string in a single call, which Catalyst then constant-folds.
    """

    texts: list[str]
    schema: StructType

    @classmethod
    def fetch(cls, df: DataFrame, every: int = 1) -> SortedRows:
        """Sort ``df`` and collect every n-th row, where n is ``every``. The default collects all rows."""
        sorted_rows = F.sort_array(F.collect_list(F.struct(*df.columns)))
        sampled_rows = F.filter(
            sorted_rows, lambda _, index: F.pmod(index + 1, every) == 0
        )
        return cls(
            df.agg(
                F.transform(
                    sampled_rows, lambda row: F.to_json(row, _LOSSLESS_JSON_OPTIONS)
                )
            ).first()[0],
            df.schema,
        )

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, part: slice) -> SortedRows:
        return SortedRows(self.texts[part], self.schema)

    def literal(self) -> Column:
        """Return the rows as a literal array of structs."""
        return F.from_json(
            F.lit(f"[{','.join(self.texts)}]"),
            ArrayType(self.schema),
            _LOSSLESS_JSON_OPTIONS,
        )


def _variable_length_sizes(value: Column, data_type: DataType) -> list[Column]:
    """Return the size in bytes of each variable-length component of ``value``, counting nulls as 0."""
    if isinstance(data_type, StructType):
        return [
            size
            for field in data_type
            for size in _variable_length_sizes(value[field.name], field.dataType)
        ]
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _variable_length_sizes(
            F.map_keys(value), keys_type
        ) + _variable_length_sizes(F.map_values(value), values_type)
    if isinstance(data_type, ArrayType):
        slot_bytes = F.size(value).cast("bigint") * _ELEMENT_BYTES
        size = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: sum(_variable_length_sizes(x, data_type.elementType), acc),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value).cast("bigint")
    else:
        return []
    return [F.coalesce(size, F.lit(0))]
