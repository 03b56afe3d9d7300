"""Formatted identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.numeric import as_column

ID_DIGITS = 6


def format_id(prefix: str, number: Column | str) -> Column:
    """Concatenate the prefix and the number, zero-padded to six digits. Longer numbers are not truncated."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix),
        F.lpad(digits, F.greatest(F.length(digits), F.lit(ID_DIGITS)), "0"),
    )
