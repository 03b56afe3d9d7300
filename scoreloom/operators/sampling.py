"""Deterministic sampling: train/test splits, cross-validation folds and exact-size samples.

Assignments depend only on the seed and the rows' unique keys, so they are reproducible across file layouts and
task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.draws import DEFAULT_SEED, KeyedRandom
from scoreloom.operators.joins import lookup_join

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2

# The k-th smallest of n uniform draws lies within _CUTOFF_MARGIN / sqrt(n) of k/n. By the Dvoretzky-Kiefer-Wolfowitz
# inequality, the probability of exceeding this margin is below 1e-21.
_CUTOFF_MARGIN = 5


def mark_exact_sample(
    df: DataFrame,
    key: str,
    fraction: float,
    output_col: str,
    *,
    by: Sequence[str] = (),
    among: Column | None = None,
    ceiling: bool = False,
    seed: int = DEFAULT_SEED,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``output_col`` flagging exactly ``fraction`` of each group, rounded down (or up if ``ceiling``).

    The rows with the smallest random draws are sampled. Only draws near the expected cutoff are sorted, about
    ``10 * sqrt(n)`` for a group of n rows; ``df`` itself is never shuffled. The ``by`` columns must not contain nulls.
    If ``among`` is given, rows that fail that predicate are excluded and get a null flag. To save a pass, supply
    each group's ``record_count`` of eligible rows in ``sizes``.
    """
    among = F.lit(True) if among is None else among
    eligible_df = df.where(among).select(*by, key)
    draw = KeyedRandom(key, seed).uniform(output_col)
    sort_key = F.struct(draw.alias("_cut_draw"), F.col(key).alias("_cut_key"))
    sample_size = (F.ceil if ceiling else F.floor)(
        F.col("record_count") * F.lit(Decimal(str(fraction)))
    ).cast("bigint")
    sizes = (
        eligible_df.groupBy(*by).agg(F.count("*").alias("record_count"))
        if sizes is None
        else sizes
    )
    sizes = sizes.select(
        *by, F.col("record_count").alias("_rows"), sample_size.alias("_wanted")
    )

    expected_cutoff = F.try_divide("_wanted", "_rows")
    margin = F.try_divide(F.lit(_CUTOFF_MARGIN), F.sqrt("_rows"))
    # Draws outside the margin are aggregated into two count rows per group: one below it and one above.
    is_near = F.abs(draw - expected_cutoff) <= margin
    is_above = draw - expected_cutoff > margin
    candidates = (
        lookup_join(eligible_df, sizes, by)
        .groupBy(
            *by, is_above.alias("_above"), F.when(is_near, sort_key).alias("_ticket")
        )
        .agg(F.count("*").alias("_count"), F.max("_wanted").alias("_wanted"))
    )
    rank = F.sum("_count").over(
        Window.partitionBy(*by, "_wanted").orderBy("_above", "_ticket")
    )
    cutoff_rows = candidates.withColumn("_rank", rank).where(
        "_rank >= _wanted AND _rank - _count < _wanted"
    )
    duplicate_key_error = F.raise_error(
        F.lit(f"an exact sample needs unique values of {key}")
    )
    cutoff = F.when(
        F.expr("_rank = _wanted AND _ticket IS NOT NULL"), F.col("_ticket")
    ).otherwise(duplicate_key_error)
    cutoffs = cutoff_rows.select(*by, cutoff.alias("_cutoff")).select(*by, "_cutoff.*")

    is_sampled = F.when(among, sort_key <= F.struct("_cut_draw", "_cut_key"))
    return lookup_join(df, cutoffs, by).select(
        *df.columns, is_sampled.alias(output_col)
    )


def exact_split(
    df: DataFrame,
    key: str,
    *,
    by: Sequence[str] = (),
    among: Column | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``ceil(test_fraction * n)`` of each group's n rows, else 'train'."""
    flagged_df = mark_exact_sample(
        df,
        key,
        test_fraction,
        "split",
        by=by,
        among=among,
        ceiling=True,
        seed=seed,
        sizes=sizes,
    )
    return flagged_df.withColumn("split", _split_label(F.col("split")))


def stable_split(
    df: DataFrame,
    key: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column by hashing each key. The test fraction is approximate, but a row's split never changes."""
    return df.withColumn(
        "split", _split_label(KeyedRandom(key, seed).uniform("split") < test_fraction)
    )


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column that assigns rows to folds of roughly equal size."""
    return df.withColumn("fold", KeyedRandom(key, seed).below("fold", num_folds))


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).when(~is_test, TRAIN)
