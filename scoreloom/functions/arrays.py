"""Array expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array literal of any length. It is sent to the JVM as JSON in one call and constant-folded by Catalyst."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def count_less_or_equal(
    sorted_values: Column, max_length: int, value: Column
) -> Column:
    """Count the elements <= ``value`` by binary search in a sorted array of up to ``max_length`` elements."""
    strides = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_values, offset + stride - 1) <= target, offset + stride
            ).otherwise(offset)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return F.get(F.transform(F.array(value), binary_search), 0)


def one_hot_slices(
    off_values: Column, on_values: Column, position: Column
) -> list[Column]:
    """Return three slices that concatenate to ``off_values`` with the element at ``position`` from ``on_values``.

    ``position`` is 1-based; 0 leaves all elements unchanged.
    """
    start = F.greatest(position, F.lit(1))
    on_length = F.least(position, F.lit(1))
    return [
        F.slice(off_values, 1, start - 1),
        F.slice(on_values, start, on_length),
        F.slice(off_values, position + 1, F.size(off_values)),
    ]


def array_position_or_zero(values: Column, value: Column) -> Column:
    """Return the 1-based position of ``value`` in an array, or 0 if it is null or not found."""
    return F.coalesce(F.array_position(values, value).cast("int"), F.lit(0))
