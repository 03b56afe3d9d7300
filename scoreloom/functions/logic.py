"""Boolean predicates over a variable number of columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true if all the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in names)
