"""Parse the lines of usage CSV files into typed rows.

Spark's CSV reader pads short lines and accepts numbers such as ``NaN`` or ``5d``, so each line is validated against a
regex before it is split and cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import parse_time
from scoreloom.functions.logic import all_of
from scoreloom.functions.numeric import finite_or_null
from scoreloom.sources.csv_files import WRITE_OPTIONS

HEADER = "timestamp,user_id,value,category"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = (
    r"\A"
    + "".join(
        f'(?:"(?:{field})?"|(?:{field})?),'
        for field in (_TIMESTAMP_PATTERN, _INTEGER_PATTERN, _DECIMAL_PATTERN)
    )
    + _TEXT_PATTERN
    + r"\z"
)

# The parser for each field of a line. A parser returns null if the string isn't valid for the field's type.
_FIELD_PARSERS = {
    "ts": parse_time,
    "user_id": lambda text: text.try_cast("bigint"),
    "value": lambda text: finite_or_null(text.try_cast("double")),
    "category": lambda text: text,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines, then add ``is_valid``, the four parsed fields, ``value_squared`` and ``hour``.

    A line is valid if it has exactly four fields, each empty or of the expected type. All parsed fields are null
    for a malformed line.
    """
    line = F.col("line_text")
    # In a line that matches the pattern, only the last field can contain a comma.
    split_df = lines.where(~line.isin("", HEADER)).withColumn(
        "_parts", F.when(line.rlike(_LINE_PATTERN), F.split(line, ",", 4))
    )
    unquoted_df = split_df.withColumns(
        {
            f"_{name}": _unquote(F.get("_parts", index))
            for index, name in enumerate(_FIELD_PARSERS)
        }
    )
    typed_df = unquoted_df.withColumns(
        {name: parser(F.col(f"_{name}")) for name, parser in _FIELD_PARSERS.items()}
    )

    all_fields_parsed = all_of(
        F.col(f"_{name}").isNull() | F.col(name).isNotNull() for name in _FIELD_PARSERS
    )
    fields = F.struct(
        "is_valid",
        *[
            F.when(F.col("is_valid"), F.col(name)).alias(name)
            for name in _FIELD_PARSERS
        ],
    )
    # The generator blocks predicate pushdown. A filter pushed through a projection would repeat the whole parse.
    validated_df = typed_df.withColumn(
        "is_valid", F.col("_parts").isNotNull() & all_fields_parsed
    ).select(*lines.columns, F.inline(F.array(fields)))
    return validated_df.withColumns(
        {"value_squared": F.col("value") * F.col("value"), "hour": F.hour("ts")}
    )


def format_lines(usage: DataFrame) -> DataFrame:
    """Serialize usage records to CSV lines with their ``file_date``. Input column names must match the header."""
    line = F.to_csv(
        F.struct(*HEADER.split(",")),
        {**WRITE_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    return usage.select(
        F.col("timestamp").cast("date").alias("file_date"), line.alias("line_text")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
