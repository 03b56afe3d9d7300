"""Walking a bounded part of a node table for many rows at once, inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# So many pairs of a row and a tree walk together, and so many steps pass before those that have stopped are set aside.
_PAIRS_PER_BATCH = 1 << 15
_STEPS_PER_PASS = 4


class TreeArrays:
    """Rows of a node table as arrays. A node that can't be left to one side is its own child on that side.

    Each tree starts at its lowest node number, so the part below any node is a tree too.
    """

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.node_no = nodes["node_no"].to_numpy()
        self.values = nodes["node_value"].to_numpy()
        self.tree_no, self._roots = np.unique(
            nodes["tree_no"].to_numpy(), return_index=True
        )
        self._inputs = nodes["input_no"].fill_null(0).to_numpy().astype(np.int32)
        self._thresholds = nodes["threshold"].fill_null(0).to_numpy()

        can_leave = nodes["input_no"].is_valid().to_numpy()
        self._children = np.arange(nodes.num_rows, dtype=np.int32).repeat(2)
        self._depth = 0
        for first, end in pairwise([*self._roots, nodes.num_rows]):
            numbers = self.node_no[first:end]
            self._depth = max(
                self._depth,
                int(numbers[-1]).bit_length() - int(numbers[0]).bit_length(),
            )
            parents = first + numbers.searchsorted(numbers >> 1)
            attached = np.flatnonzero(
                (self.node_no[parents] == numbers >> 1) & can_leave[parents]
            )
            self._children[2 * parents[attached] + (numbers[attached] & 1)] = (
                first + attached
            )

        self._tests_text = None
        if (
            "levels" in nodes.column_names
            and nodes["levels"].null_count < nodes.num_rows
        ):
            levels = nodes["levels"].combine_chunks()
            self._tests_text = levels.is_valid().to_numpy(zero_copy_only=False)
            self._levels = levels.flatten().drop_null().unique()
            codes = self._codes(levels.flatten())
            self._goes_left = np.sort(
                self._level_key(pc.list_parent_indices(levels).to_numpy(), codes)[
                    codes >= 0
                ]
            )

    def inputs(
        self, features: pa.ListArray, texts: pa.ListArray, text_places: list[int]
    ) -> np.ndarray:
        """A matrix of the rows' inputs, with 0 for a non-finite number and a code in the place of each text."""
        return self.with_texts(
            np.nan_to_num(lists_to_matrix(features), posinf=0.0, neginf=0.0),
            texts,
            text_places,
        )

    def with_texts(
        self, matrix: np.ndarray, texts: pa.ListArray | None, text_places: list[int]
    ) -> np.ndarray:
        """A matrix of inputs after writing these trees' code for each text into it."""
        if self._tests_text is not None and text_places:
            matrix[:, text_places] = self._codes(texts.flatten()).reshape(
                len(matrix), len(text_places)
            )
        return matrix

    def stops(self, inputs: np.ndarray) -> np.ndarray:
        """For each row and tree, the place in these arrays of the node where the row stops."""
        flat, (count, width), trees = inputs.ravel(), inputs.shape, len(self._roots)
        stops = self._roots.astype(np.int32).repeat(count)
        starts = np.tile(np.arange(count) * width, trees)
        for first in range(0, len(stops), _PAIRS_PER_BATCH):
            pairs = np.arange(first, min(first + _PAIRS_PER_BATCH, len(stops)))
            nodes, rows = stops[pairs], starts[pairs]
            for level in range(1, self._depth + 1):
                before = nodes
                nodes = self._step(nodes.astype(np.intp), flat, rows)
                if (
                    level % _STEPS_PER_PASS == 0
                    and level + _STEPS_PER_PASS <= self._depth
                ):
                    stops[pairs] = nodes
                    moving = np.flatnonzero(nodes != before)
                    pairs = pairs[moving]
                    nodes = nodes[moving]
                    rows = rows[moving]
                    if not len(pairs):
                        break
            stops[pairs] = nodes
        return stops.reshape(trees, count).T

    def _step(
        self, nodes: np.ndarray, flat: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        values = flat.take(rows + self._inputs.take(nodes))
        right = values > self._thresholds.take(nodes)
        if self._tests_text is not None:
            by_text = np.flatnonzero(self._tests_text.take(nodes))
            keys = self._level_key(nodes[by_text], values[by_text].astype(np.int64))
            right[by_text] = self._goes_left.searchsorted(
                keys
            ) == self._goes_left.searchsorted(keys, side="right")
        return self._children.take(2 * nodes + right)

    def _codes(self, texts: pa.Array) -> np.ndarray:
        return pc.index_in(texts, value_set=self._levels).fill_null(-1).to_numpy()

    def _level_key(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return nodes * (len(self._levels) + 1) + codes


@dataclass(frozen=True)
class InputBinner:
    """A short form of inputs that no split can tell from them: the place of the next of an input's ``thresholds``.

    Each input's thresholds are sorted, and the last is at least any finite number. Without any, inputs stay whole.
    """

    thresholds: tuple[np.ndarray, ...] = ()

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """The codes of a matrix of finite inputs, with a row per input."""
        if not self.thresholds:
            return inputs.T.copy()
        kind = np.min_scalar_type(max(map(len, self.thresholds)))
        return np.array(
            [
                own.searchsorted(values)
                for own, values in zip(self.thresholds, inputs.T)
            ],
            kind,
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """A matrix of inputs that go the same way as the encoded ones."""
        return np.stack(
            [own.take(places) for own, places in zip(self.thresholds, codes)] or codes,
            axis=1,
        )


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each of some whole numbers, with the places where it stands."""
    if len(keys):
        # Numpy sorts narrow integers in linear time.
        order = (
            (keys - keys.min())
            .astype(np.min_scalar_type(np.ptp(keys)))
            .argsort(kind="stable")
        )
        for own in np.split(order, np.flatnonzero(np.diff(keys.take(order))) + 1):
            yield keys[own[0]], own


def lists_to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
