"""Deterministic pseudo-random numbers derived from a row's key.

Unlike Spark's ``rand``, which depends on partitioning and row order, these are stable across retries and file layouts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.arrays import count_less_or_equal

DEFAULT_SEED = 42


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Generate random columns by hashing ``key``. Samples drawn with different names are independent."""

    key: Column | str
    seed: int = DEFAULT_SEED

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        key_hash = F.xxhash64(F.lit(f"{self.seed}:{name}"), self.key)
        return (F.shiftrightunsigned(key_hash, 12) + 0.5) / float(1 << 52)

    def below(self, name: str, bound: int) -> Column:
        """Sample an integer uniformly from 0 to ``bound - 1``."""
        return F.floor(self.uniform(name) * bound).cast("int")

    def normal(self, name: str, mean: float = 0.0, stddev: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name}:radius")))
        return mean + stddev * radius * F.cos(math.tau * self.uniform(f"{name}:angle"))

    def exponential(self, name: str, mean: float) -> Column:
        """Sample from an exponential distribution."""
        return -mean * F.log(self.uniform(name))

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution. Intended for small means."""
        counts = range(math.ceil(mean + 10 * math.sqrt(mean) + 10))
        probabilities = [
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in counts
        ]
        return self._index(name, probabilities).cast("bigint")

    def choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a category from a mapping of categories to probabilities."""
        return F.get(
            F.lit(list(probabilities)), self._index(name, list(probabilities.values()))
        )

    def _index(self, name: str, probabilities: Sequence[float]) -> Column:
        cdf = list(accumulate(probabilities[:-1]))
        return count_less_or_equal(F.lit(cdf), len(cdf), self.uniform(name))
