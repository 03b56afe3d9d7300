"""Read and write CSV files. Round trips are lossless, except that empty strings are read back as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scoreloom.functions.logic import all_of
from scoreloom.operators.running import RunningAggregate, add_running_aggregates
from scoreloom.sources.tables import stored

# Files up to SMALL_FILE_BYTES may always be read by a single task; files above LARGE_FILE_BYTES are always split.
SMALL_FILE_BYTES = 16 << 20
LARGE_FILE_BYTES = 512 << 20

_QUOTED_VALUE_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'

# Quotes are doubled as in RFC 4180. Spark's own defaults would escape with backslashes and trim spaces.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Cap the file size, because multiline CSV files are not splittable on read.
    "maxRecordsPerFile": "2000000",
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Spark always accepts "Infinity"; these add the spelling that most other tools write.
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def write_csv(df: DataFrame, path: str, *, replace: bool = True) -> None:
    """Write ``df`` as CSV files with a header. If ``path`` exists, overwrite it when ``replace`` is set, else fail."""
    df.write.mode("overwrite" if replace else "errorifexists").options(
        **WRITE_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose header matches ``schema``, failing on values of the wrong type.

    Spark cannot split files in multiline mode. If a file is too large for a single task, the input is read line by
    line instead and any multiline records are reassembled.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    max_bytes, total_bytes = (
        spark.read.format("binaryFile")
        .load(path)
        .agg(F.max("length"), F.sum("length"))
        .first()
    )
    bytes_per_task = (total_bytes or 0) / spark.sparkContext.defaultParallelism
    if (max_bytes or 0) <= min(max(bytes_per_task, SMALL_FILE_BYTES), LARGE_FILE_BYTES):
        return reader.csv(path)
    lines = spark.read.text(path, lineSep="\n")
    if lines.where(
        _toggles_quoting(F.col("value")) | F.rtrim("value", F.lit("\r")).contains("\r")
    ).isEmpty():
        return reader.option("multiLine", False).csv(path)
    return _parse_records(_assemble_multiline_records(lines), schema)


def read_csv_by_header(spark: SparkSession, path: str, declared: str) -> DataFrame:
    """Read CSV files with any subset of the ``declared`` columns, in any order. Undeclared columns are strings."""
    types = {field.name: field.dataType for field in StructType.fromDDL(declared)}
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    return read_csv(
        spark,
        path,
        StructType(
            [StructField(name, types.get(name, StringType())) for name in header]
        ),
    )


def _toggles_quoting(line: Column) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit('"')))) % 2 == 1


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into ``record`` and ``is_header`` rows. A record ends when the file's running quote count is even."""
    indexed_df = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    is_toggle = _toggles_quoting(F.col("value"))
    aggs = {
        "line_no": RunningAggregate(F.sum, F.lit(1)),
        "toggles": RunningAggregate(F.sum, is_toggle.cast("int")),
    }
    numbered_df = add_running_aggregates(
        stored(indexed_df, "csv-lines"), ["file"], ["block", "place"], aggs
    )
    is_multiline = is_toggle | (F.col("toggles") % 2 == 1)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    by_record = numbered_df.where(is_multiline).groupBy(
        "file", F.ceil(F.col("toggles") / 2)
    )
    merged_df = by_record.agg(
        record_text.alias("value"), F.min("line_no").alias("line_no")
    ).select("value", "line_no")
    records = (
        numbered_df.where(~is_multiline).select("value", "line_no").union(merged_df)
    )
    return records.select(
        F.rtrim("value", F.lit("\r")).alias("record"),
        (F.col("line_no") == 1).alias("is_header"),
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    record = F.col("record")
    options = READ_OPTIONS | {"header": "false"}
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    header = F.from_csv(record, string_schema.toDDL(), options)
    header_matches = all_of(
        F.lower(header[name]).eqNullSafe(name.lower()) for name in schema.names
    )
    # A quote inside an unquoted value would merge adjacent records, and all but the first would be lost.
    is_single_record = ~record.contains("\n") | ~F.regexp_replace(
        record, _QUOTED_VALUE_PATTERN, ""
    ).contains("\n")
    is_data_row = (
        F.when(
            F.col("is_header"),
            F.assert_true(
                header_matches, "a CSV header doesn't match the columns"
            ).isNotNull(),
        )
        .when(is_single_record, record != "")
        .otherwise(F.raise_error("a CSV value holds a quote but isn't quoted"))
    )
    return records.where(is_data_row).select(
        F.inline(F.array(F.from_csv(record, schema.toDDL(), options)))
    )
