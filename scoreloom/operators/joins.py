"""Skew-resistant many-to-one joins between fact and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.local import collect_if_small, local_frame
from scoreloom.operators.skew import SAMPLES_PER_BUCKET, sample_for_partitioning

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20

JoinType = Literal["inner", "left"]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join a fact table to a lookup table that is usually small, such as daily statistics.

    The lookup's size is checked first. Within the broadcast limits it is broadcast to avoid shuffling the facts;
    otherwise the join is salted. With no join keys, the lookup must have at most one row, which is added as literals.
    """
    if not keys:
        values = lookup_df.first() or [None] * len(lookup_df.columns)
        return fact_df.withColumns(
            {
                field.name: F.lit(value).cast(field.dataType)
                for field, value in zip(lookup_df.schema, values)
            }
        )
    local_df = collect_if_small(lookup_df, BROADCAST_ROWS, BROADCAST_BYTES)
    if local_df is None:
        return salted_join(fact_df, lookup_df, keys, how)
    return fact_df.join(F.broadcast(local_df), list(keys), how)


def materialize_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table for reuse if it is within the broadcast limits; otherwise return it unchanged."""
    local_df = collect_if_small(lookup_df, BROADCAST_ROWS, BROADCAST_BYTES)
    return lookup_df if local_df is None else local_df


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Run a shuffle join that salts skewed keys across tasks and replicates their lookup rows for each salt.

    Adaptive query execution can't split a skewed join whose input is aggregated on the join key, as most lookups are.
    """
    hashable_cols = [name for name, dtype in fact_df.dtypes if "map<" not in dtype]
    skewed_keys = _find_skewed_keys(fact_df.select(*hashable_cols), keys)
    if skewed_keys is None:
        return fact_df.join(lookup_df, list(keys), how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(skewed_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        ).drop("_key_hash")

    salt_count = F.coalesce("_ways", F.lit(1))
    salted_df = (
        add_salt_count(fact_df)
        .withColumn("_salt", F.pmod(F.xxhash64(*hashable_cols), salt_count))
        .drop("_ways")
    )
    replicated_df = (
        add_salt_count(lookup_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("_ways")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each key that fills two or more buckets, or None if there are no such keys.

    The result is safe to collect because there are fewer skewed keys than buckets.
    """
    sample_df = sample_for_partitioning(fact_df)
    if sample_df is None:
        return None
    salt_count = F.floor(F.count("*") / SAMPLES_PER_BUCKET).alias("_ways")
    salt_counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
        salt_count
    )
    skewed_keys = [
        row.asDict() for row in salt_counts_df.where(F.col("_ways") > 1).collect()
    ]
    return (
        local_frame(fact_df.sparkSession, skewed_keys, "_key_hash bigint, _ways bigint")
        if skewed_keys
        else None
    )
