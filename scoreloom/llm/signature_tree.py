"""A signature tree with dual-tree traversal for similarity self-joins over a bounded number of token sets.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes. This gives an upper
bound on the overlap between sets under any two nodes, so node pairs that can't meet the Jaccard threshold are pruned
along with their descendants.

See Mamoulis, Cheung and Lian, "Similarity search in sets and categorical data using the signature tree", 2003.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
MAX_BITS = 1 << 16

# Maximum bitmap words and node pairs per traversal step. Small batches let early matches prune later pairs.
_WORDS_PER_STEP = 1 << 17
_PAIRS_PER_STEP = 512


class Level(NamedTuple):
    """The nodes at one tree level. ``slack`` is the maximum number of bit collisions within any set under a node."""

    bits: np.ndarray
    slack: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        """Build the parent level."""
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return Level(
            *[
                _reduce_children(reducer, values)
                for reducer, values in zip(reducers, self)
            ]
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each node pair, return an upper bound on the overlap between sets from the two subtrees."""
        overlap = np.bitwise_count(self.bits[left] & self.bits[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.slack[left], self.slack[right])
        return np.minimum(overlap, np.minimum(self.largest[left], self.largest[right]))


class SignatureTree:
    """An index over the sets ``tokens[offsets[i]:offsets[i + 1]]``, which must be non-empty and deduplicated.

    Only tokens that occur in at least two sets are assigned a bit. With at most ``max_bits`` such tokens, each has a
    unique bit and the leaf-level bound is exact. Otherwise bits collide, and leaf pairs are verified against the
    original sets.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
        max_bits: int = MAX_BITS,
    ) -> None:
        self._tokens = tokens
        self._bounds = offsets
        self._threshold = threshold
        sizes = np.diff(offsets)
        _, token_indices, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = token_counts > 1
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared[token_indices]]
        shared_token_ids = (np.cumsum(is_shared) - 1)[
            token_indices[is_shared[token_indices]]
        ]
        self._exact = is_shared.sum() <= max_bits

        word, bit = np.divmod(shared_token_ids % max_bits, 64)
        bits = np.zeros((len(sizes), word.max(initial=0) + 1), np.uint64)
        np.bitwise_or.at(
            bits.reshape(-1),
            set_indices * bits.shape[1] + word,
            np.uint64(1) << bit.astype(np.uint64),
        )
        slack = np.bincount(set_indices, minlength=len(sizes)) - np.bitwise_count(
            bits
        ).sum(axis=1, dtype=np.int64)

        # Similar sets tend to have the same minimum shared token, so sorting by it keeps the node bitmaps sparse.
        min_token = np.full(len(sizes), len(token_counts))
        np.minimum.at(min_token, set_indices, shared_token_ids)
        self._set_at = np.lexsort((sizes, min_token))
        self.levels = [
            Level(*[values[self._set_at] for values in (bits, slack, sizes, sizes)])
        ]
        while len(self.levels[-1].bits) > 1:
            self.levels.append(self.levels[-1].parents())
        self.pairs_compared = 0

    def links(self) -> np.ndarray:
        """Return a (left index, right index, overlap) row for each pair of sets that meets the threshold."""
        edges = [
            np.stack((self._set_at[a], self._set_at[b], count), axis=1)
            for a, b, count in self._traverse(None)
        ]
        return np.concatenate([np.empty((0, 3), np.int64), *edges])

    def groups(self) -> np.ndarray:
        """Return the representative of each set's connected component. Already connected node pairs are skipped."""
        components = _UnionFind(len(self._set_at))
        for left, right, _ in self._traverse(components):
            components.join(left, right)
        representatives = np.empty_like(self._set_at)
        representatives[self._set_at] = self._set_at[components.leader]
        return representatives

    def _traverse(
        self, components: _UnionFind | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse node pairs depth first in bounded batches, starting from (root, root)."""
        batch_size = min(
            max(_WORDS_PER_STEP // self.levels[0].bits.shape[1], 1), _PAIRS_PER_STEP
        )
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if components:
                is_disconnected = components.apart(height, left, right)
                left, right = left[is_disconnected], right[is_disconnected]
            self.pairs_compared += len(left)
            left, right, overlap = self._reaching(
                height, left, right, self.levels[height].most_overlap(left, right)
            )
            if height:
                left, right = self._children(height, left, right)
                batches = [
                    slice(start, start + batch_size)
                    for start in range(0, len(left), batch_size)
                ]
                stack += [(height - 1, left[batch], right[batch]) for batch in batches]
            elif len(left) and len(self.levels) > 1:
                yield self._reaching(
                    0,
                    left,
                    right,
                    overlap if self._exact else self._overlap(left, right),
                )

    def _reaching(
        self, height: int, left: np.ndarray, right: np.ndarray, overlap: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep pairs whose Jaccard upper bound, given ``overlap`` and their minimum set sizes, meets the threshold."""
        min_sizes = self.levels[height].smallest
        union_size = (
            np.maximum(min_sizes[left], overlap)
            + np.maximum(min_sizes[right], overlap)
            - overlap
        )
        meets_threshold = (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return left[meets_threshold], right[meets_threshold], overlap[meets_threshold]

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_slots, right_slots = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
        left = (FAN_OUT * left[:, None] + left_slots).ravel()
        right = (FAN_OUT * right[:, None] + right_slots).ravel()
        is_valid = (left < right if height == 1 else left <= right) & (
            right < len(self.levels[height - 1].bits)
        )
        return left[is_valid], right[is_valid]

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = np.split(self._tokens, self._bounds[1:-1])
        pairs = zip(self._set_at[left], self._set_at[right])
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pairs
            ]
        )


class _UnionFind:
    """Union-find over the leaves that also tracks which subtrees belong to a single component."""

    def __init__(self, n_leaves: int) -> None:
        self._summarize(np.arange(n_leaves))

    def apart(self, height: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the node pairs whose leaves span more than one component."""
        min_root, max_root = self._ranges[height]
        return np.minimum(min_root[left], min_root[right]) < np.maximum(
            max_root[left], max_root[right]
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of leaves."""
        parent = self.leader
        while (parent[left] != parent[right]).any():
            roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        self._summarize(parent)

    def _summarize(self, roots: np.ndarray) -> None:
        self.leader = min_root = max_root = roots
        self._ranges = [(min_root, max_root)]
        while len(min_root) > 1:
            min_root = _reduce_children(np.minimum, min_root)
            max_root = _reduce_children(np.maximum, max_root)
            self._ranges.append((min_root, max_root))


def _reduce_children(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, len(values), FAN_OUT))
