"""Test how much data is collected to the driver when checking whether a DataFrame is small."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scoreloom.local import collect_if_small
from scoreloom.operators import joins
from tests.helpers import create_df

MAX_ROWS, MAX_BYTES = 1000, 100_000
WIDE_VALUES = [
    "repeat('x', 50000 + id)",
    "cast(repeat('x', 50000 + id) AS binary)",
    "sequence(id, 10000)",
    "named_struct('inner.name', array(NULL, array(repeat('x', 50000 + id))))",
    "map('key', repeat('x', 50000 + id))",
]


@pytest.fixture
def fetched(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each `toArrow()` result during a test."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


@pytest.mark.parametrize("value", WIDE_VALUES)
def test_wide_rows_over_byte_limit_are_not_collected(spark, fetched, value):
    assert (
        collect_if_small(
            spark.range(200).selectExpr("id", f"{value} AS value"), MAX_ROWS, MAX_BYTES
        )
        is None
    )
    assert 0 < sum(fetched) < MAX_BYTES


@pytest.mark.parametrize(("letters", "fetches"), [(3, 1), (50_000, 2)])
def test_dataframe_within_limits_is_fully_collected(spark, fetched, letters, fetches):
    schema = "day date, ts timestamp_ntz, `a.b` string, tags map<string, string>, pair struct<levels: array<string>>"
    rows = [
        (
            date(2025, 3, 9),
            datetime(2025, 3, 9, 2, 30),
            "x" * letters,
            {"k": None},
            (["é", None],),
        ),
        (None,) * 5,
    ]
    df = create_df(spark, schema, rows)
    local_df = collect_if_small(df, MAX_ROWS, MAX_BYTES)
    assert (local_df.schema, local_df.collect(), len(fetched)) == (
        df.schema,
        df.collect(),
        fetches,
    )


def test_row_limit_is_exact(spark):
    empty, at_limit, over_limit = (
        collect_if_small(spark.range(n), MAX_ROWS, MAX_BYTES)
        for n in (0, MAX_ROWS, MAX_ROWS + 1)
    )
    assert (empty.count(), at_limit.count(), over_limit) == (0, MAX_ROWS, None)


def test_lookup_with_large_strings_is_joined_without_collecting_to_driver(
    spark, fetched
):
    lookup_df = spark.range(40).select(
        "id", F.repeat(F.lit("x"), (F.col("id") + (1 << 20)).cast("int")).alias("text")
    )
    joined_df = joins.lookup_join(spark.range(50), lookup_df, ["id"])
    assert joined_df.agg(F.count("*"), F.sum(F.length("text"))).first() == (
        50,
        (40 << 20) + sum(range(40)),
    )
    assert sum(fetched) < MAX_BYTES
