"""Parse and validate the JSON bodies of scoring requests into typed records.

A valid body is an object whose ``customers`` is a non-empty array of records, each with all declared fields. Bodies are
parsed as variants, because ``from_json`` would coerce the number 4 to the string "4" and reject "35" as an integer.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.logic import all_of
from scoreloom.functions.numeric import finite_or_null
from scoreloom.sources.schemas import CUSTOMER_INPUTS

RECORDS_KEY = "customers"
VALIDATION_ERRORS_TYPE = "array<struct<record_pos: int, field: string, reason: string>>"

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# Random, so a client can't inject the sentinel to fake the end of a body.
_END_SENTINEL = secrets.token_hex(12)

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d{1,4})?\z"


def parse_requests(
    requests: DataFrame, fields: Mapping[str, str] = CUSTOMER_INPUTS
) -> DataFrame:
    """Replace ``body`` with the arrays ``records`` and ``faults`` (validation errors).

    ``records`` is null for an invalid request. Each request stays a single row, so no shuffle is needed.
    """
    passthrough_columns = [name for name in requests.columns if name != "body"]
    raw, typed = F.col("_raw"), F.col("_typed")

    def cast_record(record: Column) -> Column:
        return F.struct(
            *[
                _CONVERTERS[dtype](record[name]).alias(name)
                for name, dtype in fields.items()
            ]
        )

    def is_complete(record: Column) -> Column:
        return all_of(record[name].isNotNull() for name in fields)

    def build_record_errors(record: Column, position: Column) -> Column:
        field_errors = [
            F.when(
                _is_absent(record[name], dtype),
                _build_error_struct(position, name, "missing"),
            ).when(
                F.get(typed, position)[name].isNull(),
                _build_error_struct(position, name, "wrong_type"),
            )
            for name, dtype in fields.items()
        ]
        not_object_error = F.array(
            _build_error_struct(position, RECORDS_KEY, "not_object")
        )
        return F.when(record.isNull(), not_object_error).otherwise(
            F.array_compact(F.array(*field_errors))
        )

    errors = (
        F.when(F.col("_accepted"), F.array().cast(VALIDATION_ERRORS_TYPE))
        .when(raw.isNull(), build_request_error(RECORDS_KEY, "bad_body"))
        .when(F.size(raw) == 0, build_request_error(RECORDS_KEY, "empty"))
        .otherwise(F.flatten(F.transform(raw, build_record_errors)))
    )
    return (
        _with_raw_records(requests, fields)
        .withColumn("_typed", F.transform(raw, cast_record))
        .withColumn("_accepted", (F.size(raw) > 0) & F.forall(typed, is_complete))
        .select(
            *passthrough_columns,
            F.when(F.col("_accepted"), typed).alias("records"),
            errors.alias("faults"),
        )
    )


def explode_request_records(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Explode accepted requests into one row per record, with its zero-based position and the given request columns."""
    records_df = parsed_df.select("request_id", *columns, _posexplode_outer("records"))
    return records_df.where(F.col("pos").isNotNull()).select(
        "request_id", F.col("pos").alias("record_pos"), *columns, "entry.*"
    )


def explode_request_errors(parsed_df: DataFrame) -> DataFrame:
    """Explode rejected requests into one row per validation error."""
    return (
        parsed_df.select("request_id", _posexplode_outer("faults"))
        .where("pos IS NOT NULL")
        .select("request_id", "entry.*")
    )


def build_request_error(field: str, reason: str) -> Column:
    """Build the ``faults`` array for a request-level error that isn't tied to a specific record."""
    return F.array(_build_error_struct(F.lit(-1), field, reason))


def _posexplode_outer(array_column: str) -> Column:
    # Catalyst infers a filter from an inner explode, and pushing it down would parse every body several times.
    return F.posexplode_outer(array_column).alias("pos", "entry")


def _with_raw_records(requests: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``_raw``, the array of unvalidated records, or null if the body has none. Non-object elements become null."""
    # Duplicate keys are valid JSON. The last value is used.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The JSON parser stops after the first value. Wrapping the body in an array with a sentinel exposes trailing text.
    documents = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',{{"end": "{_END_SENTINEL}"}}]'))
    )
    record_schema = ", ".join(
        f"{name}: {'variant' if dtype == 'string' else 'string'}"
        for name, dtype in fields.items()
    )
    document_structs = F.try_variant_get(
        documents,
        "$",
        f"array<struct<{RECORDS_KEY}: array<struct<{record_schema}>>, end: string>>",
    )
    is_single_document = (F.size("_documents") == 2) & (
        F.get("_documents", 1)["end"] == _END_SENTINEL
    )
    records = F.when(is_single_document, F.get("_documents", 0)[RECORDS_KEY])
    return requests.withColumn("_documents", document_structs).withColumn(
        "_raw", records
    )


def _build_error_struct(position: Column, field: str, reason: str) -> Column:
    return F.struct(
        position.alias("record_pos"),
        F.lit(field).alias("field"),
        F.lit(reason).alias("reason"),
    )


def _is_absent(value: Column, dtype: str) -> Column:
    return (
        value.isNull() | F.is_variant_null(value)
        if dtype == "string"
        else value.isNull()
    )


def _to_double(text: Column) -> Column:
    return F.when(
        text.rlike(_JSON_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def _to_bigint(text: Column) -> Column:
    # A number is an integer if its exponent shifts the decimal point past its last non-zero digit.
    # Check this on the string, because a cast could round the fraction away.
    integer_part, fraction_part, exponent = (
        F.regexp_extract(text, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction_part), F.lit("0")))
    is_integer = (num_digits == 0) | (
        num_digits
        <= F.length(integer_part) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    )
    direct_cast = text.try_cast("bigint")
    decimal_cast = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(direct_cast.cast("string") == text, direct_cast).when(
        text.rlike(_JSON_NUMBER_PATTERN) & is_integer, decimal_cast
    )


def _to_boolean(text: Column) -> Column:
    is_true, is_false = (
        text.rlike(rf"(?i)\A(?:{'|'.join(literals)})\z")
        for literals in (TRUE_STRINGS, FALSE_STRINGS)
    )
    return F.when(is_true, True).when(is_false, False)


def _to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


_CONVERTERS = {
    "double": _to_double,
    "bigint": _to_bigint,
    "boolean": _to_boolean,
    "string": _to_string,
}
