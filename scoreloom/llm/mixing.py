"""Mix sources to target weights using whole documents, treating each source's word budget as a subset-sum problem.

Each source's target is split into full passes and a remainder. The remainder is fitted on the source's histogram of
exact document lengths, which has at most sqrt(2 * words) + 1 rows regardless of the document count. Most of it is
allocated proportionally, and the rest by a bounded knapsack, which usually hits the budget exactly. For each length,
the documents with the lowest seeded hashes then get one extra copy. No task has to hold an entire source.

Null texts have zero words, long texts are never truncated, and zero-word documents appear only in full passes.
A null source is treated like any other. Every input row is a separate document, even if its id is null or duplicated.
Empty input produces empty output. The result is deterministic given the rows and the seed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.text import word_count
from scoreloom.operators.joins import lookup_join, salted_join
from scoreloom.operators.running import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

# Number of words in each remainder reserved for the knapsack solver.
KNAPSACK_WORDS = 1 << 15

# Maximum size of the cutoff table to broadcast (about two million rows).
BROADCAST_CUT_BYTES = 128 << 20

_CUT_BYTES = 56
_LENGTH_GROUP_KEYS = ["source_key", "size"]


@dataclass(frozen=True)
class Mixture:
    """A data mixture specification for rows with ``doc_id``, ``source`` and ``text``.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence cycled over the sources
    in code point order, nulls last. A total of ``budget`` times the corpus word count is allocated by weight. Each
    source is capped at ``max_passes`` times its own word count, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_passes)
        ):
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative or infinite"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``size`` in words, ``source_size``, ``target`` and sampled words (``taken``).

        ``copies`` is the number of times the document is sampled. Each source deviates from its target by at most half
        the length of its longest document.
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._copies(documents).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, repeating each row with all its columns as many times as the plan specifies.

        The plan reduces to one hash cutoff per source and length. If the cutoffs are small enough to broadcast, rows
        are sampled map-side and no text is shuffled. When a cutoff splits rows with identical id, source and text, one
        representative row supplies the extra copies.
        """
        plan_df = self._copies(documents)
        has_extra_copy = F.col("copies") > F.col("passes")
        sample_hash = F.col("draw")
        cutoff_aggs = F.max(F.when(has_extra_copy, sample_hash)).alias(
            "last_in"
        ), F.min(F.when(~has_extra_copy, sample_hash)).alias("first_out")
        cutoffs_df = stored(
            plan_df.groupBy(*_LENGTH_GROUP_KEYS, "passes").agg(*cutoff_aggs), "cut-offs"
        )
        joined_df = _join_cutoffs(
            documents.select(F.struct("*").alias("document"), *self._ticket()),
            cutoffs_df,
        )
        copies = F.col("passes").cast("int") + F.coalesce(
            sample_hash < F.col("first_out"), F.lit(True)
        ).cast("int")
        mixed_df = joined_df.select(
            "document", F.explode(F.array_repeat(F.lit(0), copies))
        ).select("document")

        is_tied = F.col("last_in") == F.col("first_out")
        join_keys = [*_LENGTH_GROUP_KEYS, "draw"]
        tied_keys_df = cutoffs_df.where(is_tied).select(
            *_LENGTH_GROUP_KEYS, F.col("last_in").alias("draw")
        )
        if not tied_keys_df.isEmpty():
            extra_copies_df = lookup_join(
                plan_df.where(has_extra_copy).select(*join_keys),
                tied_keys_df,
                join_keys,
                "inner",
            )
            tied_docs_df = (
                joined_df.where(is_tied & (sample_hash == F.col("last_in")))
                .select("document", *join_keys)
                .dropDuplicates(join_keys)
            )
            mixed_df = mixed_df.union(
                salted_join(extra_copies_df, tied_docs_df, join_keys, "inner").select(
                    "document"
                )
            )
        return mixed_df.select("document.*")

    def _copies(self, documents: DataFrame) -> DataFrame:
        ship_library(documents.sparkSession)
        row_id = F.monotonically_increasing_id().alias("row")
        projected_df = documents.select(
            "doc_id", F.col("source").cast("string"), *self._ticket(), row_id
        )
        sizes_df = stored(projected_df, "document-sizes")
        histogram_df = sizes_df.groupBy(*_LENGTH_GROUP_KEYS).agg(
            F.count("*").alias("documents")
        )
        targets_df = self._targets(
            sizes_df.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        quotas_df = self._quotas(
            lookup_join(histogram_df, targets_df, ["source_key"], "inner")
        )
        ranked_df = add_row_numbers(
            sizes_df, "place", order=["draw", "row"], by=_LENGTH_GROUP_KEYS
        )
        copies = F.col("passes") + (F.col("place") < F.col("quota")).cast("bigint")
        return lookup_join(
            ranked_df, quotas_df, _LENGTH_GROUP_KEYS, "inner"
        ).withColumn("copies", copies)

    def _ticket(self) -> list[Column]:
        """Return the columns that determine a row's copy count: ``source_key``, ``size`` and the seeded hash ``draw``."""
        return [
            # A non-null join key that preserves source order, with nulls last.
            F.coalesce(
                F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
            ).alias("source_key"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(
                F.lit(self.seed), "doc_id", "source", F.col("source").isNull(), "text"
            ).alias("draw"),
        ]

    def _weighted(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_cases = [
                F.when(F.col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            ]
            return sources_df.withColumn(
                "weight", F.coalesce(*weight_cases, F.lit(0.0))
            )
        weight_array = F.lit([float(value) for value in self.weights])
        weight_index = (F.col("turn") % len(self.weights)).cast("int")
        return add_row_numbers(sources_df, "turn", order=["source_key"]).withColumn(
            "weight", F.get(weight_array, weight_index)
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Compute word targets by water-filling: each source gets its weight times a common level, up to its cap.

        Sources reach their caps in order of words per unit weight. Assuming that any prefix of them is capped gives a
        lower bound on the level. The bound is exact for the correct prefix, so the level is the maximum over prefixes.
        """
        weight = F.col("weight")
        cap = (F.col("source_size") * self.max_passes).cast("double")
        sources_df = stored(self._weighted(sources_df), "sources")
        active_df = sources_df.where(weight > 0).withColumn("depth", cap / weight)
        total_words, total_weight = sources_df.agg(
            F.sum("source_size"), F.sum(weight)
        ).first()
        running_totals = {
            "given": RunningAggregate(F.sum, cap),
            "used": RunningAggregate(F.sum, weight),
        }
        remaining_words = self.budget * (total_words or 0) - (F.col("given") - cap)
        remaining_weight = F.greatest(
            F.lit(total_weight) - (F.col("used") - weight), weight
        )
        cumulative_df = add_running_aggregates(
            active_df, [], ["depth", "source_key"], running_totals
        )
        (level,) = cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()
        return sources_df.select(
            "source_key",
            "source_size",
            F.least(cap, weight * (level or 0.0)).alias("target"),
        )

    def _quotas(self, histogram_df: DataFrame) -> DataFrame:
        """Compute the full ``passes`` and the ``quota`` of documents that get an extra copy, per source and length."""
        seed = self.seed

        def fit_source(histogram: pa.Table) -> pa.Table:
            histogram = histogram.sort_by([("size", "descending")])
            source = histogram.slice(0, 1).to_pylist()[0]
            passes, remainder = divmod(source["target"], source["source_size"] or 1)
            rng = np.random.default_rng(
                zlib.crc32(f"{seed}:{source['source_key']}".encode())
            )
            quota = fit_budget(
                histogram["size"].to_numpy(),
                histogram["documents"].to_numpy(),
                remainder,
                rng,
            )
            return histogram.append_column(
                "passes", [np.full(len(quota), int(passes))]
            ).append_column("quota", [quota])

        schema = (
            f"{histogram_df.schema.toNullable().toDDL()}, passes bigint, quota bigint"
        )
        return stored(
            histogram_df.groupBy("source_key").applyInArrow(fit_source, schema),
            "length-quotas",
        )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select so that their total word count is close to ``budget``.

    ``sizes`` holds the lengths in descending order, and ``counts`` the number of documents available at each length.
    """
    counts = np.where(sizes > 0, counts, 0)
    allocated = _allocate_proportionally(
        sizes, counts, int(budget) - KNAPSACK_WORDS, rng
    )
    return allocated + _solve_knapsack(
        sizes, counts - allocated, budget - int(allocated @ sizes), rng
    )


def _join_cutoffs(rows: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    (estimated_bytes,) = cutoffs_df.agg(
        F.sum(F.octet_length("source_key") + _CUT_BYTES)
    ).first()
    if (estimated_bytes or 0) > BROADCAST_CUT_BYTES:
        return salted_join(rows, cutoffs_df, _LENGTH_GROUP_KEYS)
    return rows.join(F.broadcast(cutoffs_df), _LENGTH_GROUP_KEYS, "left")


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of documents at each length, within ``budget``, carrying rounding error forward."""
    selected = np.zeros_like(counts)
    if budget <= 0:
        return selected
    fraction = budget / int(counts @ sizes)
    carry = 0.0
    for index in np.flatnonzero(counts):
        size = int(sizes[index])
        count = int(counts[index])
        carry += fraction * size * count
        selected[index] = num_docs = max(
            0, min(math.floor(carry / size + rng.random()), count, budget // size)
        )
        carry = carry - num_docs * size
        budget = budget - num_docs * size
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack for the selection whose sum is closest to ``budget``, preferring the smaller on ties.

    Binary splitting groups each length's documents into items of 1, 2, 4, ..., so any count is a subset of the items.
    """
    max_sum = math.ceil(2 * budget)
    target_sum = math.ceil(budget - 0.5)
    items = []
    for index in np.flatnonzero(counts):
        remaining = min(int(counts[index]), max_sum // int(sizes[index]))
        num_docs = 1
        while remaining > 0:
            items.append((index, min(num_docs, remaining)))
            remaining = remaining - num_docs
            num_docs = 2 * num_docs

    reachable = np.zeros(max_sum + 1, bool)
    last_item = np.zeros(max_sum + 1, np.int32)
    reachable[0] = True
    for item_index in rng.permutation(len(items)):
        if reachable[target_sum]:
            break
        index, num_docs = items[item_index]
        item_words = num_docs * sizes[index]
        new_sums = item_words + np.flatnonzero(
            reachable[: max_sum + 1 - item_words] & ~reachable[item_words:]
        )
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        index, num_docs = items[last_item[total]]
        selected[index] += num_docs
        total -= num_docs * sizes[index]
    return selected
