"""Tree ensembles of any size, stored as a node table and scored directly from it.

Node 1 is a tree's root, and the children of node n are 2n and 2n + 1. A row goes left if its feature value is at most
the node's ``threshold`` or, for a text feature, is in its ``levels``. Traversal ends at a node that has no ``input_no``
or lacks the selected child, and that node's value is the tree's prediction.

A table with at most ``MAX_BROADCAST_NODES`` nodes is broadcast, and scoring is a projection. For larger tables, only
the top levels are broadcast and rows are shuffled to the branches (subtrees) below, so neither the driver nor a task
holds the whole ensemble. Rows are shuffled as serialized payloads of binned features, one per row block and branch.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import MissingModelError
from scoreloom.functions.numeric import clip, logistic
from scoreloom.models.base import Dataset, Model
from scoreloom.models.tree_walk import (
    InputBinner,
    TreeArrays,
    lists_to_matrix,
    matrix_to_lists,
    group_indices,
)
from scoreloom.operators.feature_set import Signature
from scoreloom.operators.joins import lookup_join
from scoreloom.session import get_shuffle_partitions
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, input_no bigint, threshold double, levels array<string>, node_value double, "
    "gain double"
)

MAX_BROADCAST_NODES = 2_000_000

# Targets for the average number of nodes per branch, and for the number of rows one task scores per branch.
BRANCH_NODES = 1 << 16
BRANCH_ROWS = 1 << 18

# Limit on both the number of feature values and the number of (row, tree) pairs in a row block.
BLOCK_VALUES = 1 << 22

# Features are shuffled as bin indices if the model has at most this many distinct thresholds.
MAX_ENCODED_THRESHOLDS = 1 << 16

_DEPTH_EXPR = "length(bin(node_no)) - 1"
_BRANCH_KEYS = ["tree_no", "branch"]


@dataclass(frozen=True)
class TreeModel(Model):
    """Predicts ``base_score`` plus ``tree_weight`` times the sum of its trees, with an optional logistic transform.

    A node's ``input_no`` is a feature index in the signature. ``limits`` only prevents rounding errors from pushing
    predictions outside the label range.
    """

    flavor: ClassVar[str] = "trees"
    nodes: DataFrame
    base_score: float
    tree_weight: float
    logistic: bool = False
    limits: tuple[float, float] | None = None

    def predict(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        (broadcast_trees, cut_depth), text_indices = (
            self._top,
            self.signature.text_places,
        )

        @F.arrow_udf("double")
        def sum_tree_values(features: pa.Array, texts: pa.Array) -> pa.Array:
            trees = broadcast_trees.value
            return pa.array(
                sum(
                    trees.values[
                        trees.stops(trees.inputs(features, texts, text_indices)).T
                    ]
                )
            )

        if cut_depth is None:
            totals_df = prepared_df.withColumn(
                "_total", sum_tree_values("features", self.signature.texts(prepared_df))
            )
        else:
            totals_df = self._by_branches(
                prepared_df, "_total", "double", lambda values: pa.array(sum(values))
            )
        return totals_df.withColumn(output_col, self._score(F.col("_total"))).drop(
            "_total"
        )

    def staged_rmse(self, dataset: Dataset) -> list[float]:
        """Compute the RMSE after each successive tree, in a single pass over the data."""

        @F.arrow_udf("array<double>")
        def cumsum(values: pa.Array) -> pa.Array:
            return matrix_to_lists(lists_to_matrix(values).cumsum(axis=1))

        totals_df = self._with_tree_values(dataset.rows).select(
            "actual", F.posexplode_outer(cumsum("_values"))
        )
        error = F.col("actual") - self._score(F.col("col"))
        return [
            rmse
            for _, rmse in sorted(
                totals_df.groupBy("pos").agg(F.sqrt(F.avg(error * error))).collect()
            )
        ]

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain (variance reduction)."""
        gains = dict(
            self.nodes.where(F.col("gain") > 0)
            .groupBy("input_no")
            .agg(F.sum("gain"))
            .collect()
        )
        total_gain = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total_gain
            for index, name in enumerate(self.signature.names)
        }

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
        settings = {
            name: getattr(self, name)
            for name in ("base_score", "tree_weight", "logistic", "limits")
        }
        return {"settings": settings, "nodes": sum(self._nodes_by_depth.values())}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        signature: Signature,
        details: dict[str, Any],
    ) -> TreeModel:
        model = cls(
            signature,
            spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes"),
            **details["settings"],
        )
        if sum(model._nodes_by_depth.values()) != details["nodes"]:
            raise MissingModelError(f"the model in {folder} has lost some of its nodes")
        return model

    @cached_property
    def _nodes_by_depth(self) -> dict[int, int]:
        return dict(sorted(self.nodes.groupBy(F.expr(_DEPTH_EXPR)).count().collect()))

    @cached_property
    def _top(self) -> tuple[Broadcast, int | None]:
        """The broadcast top levels of the trees and their cutoff depth, which is None if the table fits the limit."""
        spark = self.nodes.sparkSession
        nodes_below = sum(self._nodes_by_depth.values())
        ship_library(spark)
        cut_depth, nodes_above = None, 0
        if nodes_below > MAX_BROADCAST_NODES:
            for depth, count in self._nodes_by_depth.items():
                if cut_depth is not None and nodes_above + count > MAX_BROADCAST_NODES:
                    break
                cut_depth = depth
                nodes_above = nodes_above + count
                nodes_below = nodes_below - count
                if nodes_below <= count * BRANCH_NODES:
                    break
        top_nodes_df = (
            self.nodes
            if cut_depth is None
            else self.nodes.where(F.expr(_DEPTH_EXPR) <= cut_depth)
        )
        return (
            spark.sparkContext.broadcast(
                TreeArrays(top_nodes_df.drop("gain").toArrow())
            ),
            cut_depth,
        )

    @cached_property
    def _input_codes(self) -> InputBinner:
        splits_df = (
            self.nodes.where(F.col("input_no").isNotNull())
            .select("input_no", "threshold")
            .fillna(0.0)
        )
        distinct_splits = (
            splits_df.distinct().limit(MAX_ENCODED_THRESHOLDS + 1).toArrow()
        )
        if distinct_splits.num_rows > MAX_ENCODED_THRESHOLDS:
            return InputBinner()
        split_features, thresholds = (
            column.to_numpy() for column in distinct_splits.columns
        )
        feature_indices = range(len(self.signature.features))
        upper_bound = [np.finfo(np.float64).max]
        return InputBinner(
            tuple(
                np.union1d(thresholds[split_features == i], upper_bound)
                for i in feature_indices
            )
        )

    def _score(self, total: Column) -> Column:
        score = self.base_score + self.tree_weight * total
        score = clip(score, *self.limits) if self.limits else score
        return logistic(score) if self.logistic else score

    def _with_tree_values(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``_values``, an array of per-tree predictions in tree order."""
        (broadcast_trees, cut_depth), text_indices = (
            self._top,
            self.signature.text_places,
        )

        @F.arrow_udf("array<double>")
        def predict_per_tree(features: pa.Array, texts: pa.Array) -> pa.Array:
            trees = broadcast_trees.value
            return matrix_to_lists(
                trees.values[trees.stops(trees.inputs(features, texts, text_indices))]
            )

        if cut_depth is None:
            return prepared_df.withColumn(
                "_values",
                predict_per_tree("features", self.signature.texts(prepared_df)),
            )
        return self._by_branches(
            prepared_df,
            "_values",
            "array<double>",
            lambda values: matrix_to_lists(values.T),
        )

    def _by_branches(
        self,
        prepared_df: DataFrame,
        output_col: str,
        output_type: str,
        combine: Callable[[np.ndarray], pa.Array],
    ) -> DataFrame:
        """Add ``output_col`` by applying ``combine`` to each block's prediction matrix (one row per tree, in order)."""
        tree_ids = self._top[0].value.tree_no
        block_size = max(
            min(
                BLOCK_VALUES // max(len(tree_ids), len(self.signature.features)),
                BRANCH_ROWS,
            ),
            1,
        )

        def combine_block(scores: pa.Table) -> pa.Table:
            values = np.zeros((len(tree_ids), block_size))
            present = np.zeros(block_size, bool)
            for i, (offsets, leaf_values) in zip(
                tree_ids.searchsorted(scores["tree_no"].to_numpy()),
                _deserialize_payloads(scores),
            ):
                values[i, offsets], present[offsets] = leaf_values, True
            row_ids = scores["block"][0].as_py() * block_size + np.flatnonzero(present)
            return pa.table({"_row": row_ids, output_col: combine(values[:, present])})

        indexed_df = stored(
            prepared_df.withColumn("_row", F.monotonically_increasing_id()),
            "rows-to-score",
        )
        inputs_df = indexed_df.select(
            "_row", "features", self.signature.texts(prepared_df).alias("texts")
        )
        scores_df = self._walk_branches(*self._visits(inputs_df, block_size))
        outputs_df = scores_df.groupBy("block").applyInArrow(
            combine_block, f"_row bigint, {output_col} {output_type}"
        )
        return indexed_df.join(outputs_df, "_row").drop("_row")

    def _visits(self, df: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
        """Return the row payloads routed to each branch, and each branch's number of salt buckets (``ways``)."""
        broadcast_trees = self._top[0]
        binner = self._input_codes
        text_indices = self.signature.text_places

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = broadcast_trees.value
            counts = np.zeros(len(trees.node_no), np.int64)
            tree_ids = np.zeros_like(counts)
            for batch in batches:
                leaf_indices = trees.stops(
                    trees.inputs(batch["features"], batch["texts"], text_indices)
                ).T
                counts += np.bincount(leaf_indices.ravel(), minlength=len(counts))
                tree_ids[leaf_indices] = trees.tree_no[:, None]
            seen = counts > 0
            yield pa.record_batch(
                {
                    "tree_no": tree_ids[seen],
                    "branch": trees.node_no[seen],
                    "rows": counts[seen],
                }
            )

        def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = broadcast_trees.value
            for block, block_table in _iter_row_blocks(batches, block_size):
                row_ids, features, texts = (
                    column.combine_chunks() for column in block_table.columns
                )
                offsets = (row_ids.to_numpy() % block_size).astype(
                    np.min_scalar_type(block_size)
                )
                inputs = trees.inputs(features, texts, text_indices)
                bins = binner.encode(inputs)
                for tree_id, leaf_indices in zip(trees.tree_no, trees.stops(inputs).T):
                    roots, groups = zip(*group_indices(leaf_indices))
                    payloads = [
                        (
                            offsets[idx],
                            bins.take(idx, 1),
                            texts.take(idx) if text_indices else None,
                        )
                        for idx in groups
                    ]
                    keys = {
                        "tree_no": [tree_id] * len(roots),
                        "branch": trees.node_no.take(roots),
                    }
                    yield pa.record_batch(
                        keys
                        | {
                            "block": [block] * len(roots),
                            "parcel": _serialize_payloads(payloads),
                        }
                    )

        by_branch = df.mapInArrow(
            count_rows, "tree_no bigint, branch bigint, rows bigint"
        ).groupBy(*_BRANCH_KEYS)
        fanout_df = stored(
            by_branch.agg(F.ceil(F.sum("rows") / BRANCH_ROWS).alias("ways")),
            "branch-demand",
        )
        return (
            df.mapInArrow(
                pack_rows, "tree_no bigint, branch bigint, block bigint, parcel binary"
            ),
            fanout_df,
        )

    def _walk_branches(self, payloads_df: DataFrame, fanout_df: DataFrame) -> DataFrame:
        """Cogroup rows with their branches and score them. Hot branches are salted and replicated to handle skew."""
        cut_depth = self._top[1]
        binner = self._input_codes
        text_indices = self.signature.text_places

        def score_branch(payloads: pa.Table, nodes: pa.Table) -> pa.Table:
            scores = []
            if payloads.num_rows:
                subtree, (offsets, bins, texts) = TreeArrays(nodes), zip(
                    *_deserialize_payloads(payloads)
                )
                texts = pa.concat_arrays(texts) if text_indices else None
                inputs = subtree.with_texts(
                    binner.decode(np.concatenate(bins, axis=1)), texts, text_indices
                )
                values = subtree.values[subtree.stops(inputs)[:, 0]]
                scores = list(
                    zip(offsets, np.split(values, np.cumsum(list(map(len, offsets)))))
                )
            return payloads.select(["block", "tree_no"]).append_column(
                "parcel", _serialize_payloads(scores)
            )

        salted = lookup_join(payloads_df, fanout_df, _BRANCH_KEYS).withColumn(
            "way", F.pmod(F.xxhash64("block"), F.col("ways"))
        )
        branch_root = F.expr(
            f"shiftright(node_no, greatest({_DEPTH_EXPR} - {cut_depth}, 0))"
        )
        branches_df = self.nodes.drop("gain").withColumn("branch", branch_root)
        salt = F.explode(F.sequence(F.lit(0), F.col("ways") - 1))
        replicas = lookup_join(
            branches_df, fanout_df, _BRANCH_KEYS, "inner"
        ).withColumn("way", salt)
        # Payloads are small but expensive to score, so AQE must not coalesce these partitions.
        keys = [*_BRANCH_KEYS, "way"]
        partitions = get_shuffle_partitions(self.nodes.sparkSession)
        salted, replicas = (
            df.drop("ways").repartition(partitions, *keys).groupBy(*keys)
            for df in (salted, replicas)
        )
        return salted.cogroup(replicas).applyInArrow(
            score_branch, "block bigint, tree_no bigint, parcel binary"
        )


def _iter_row_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group consecutive rows by block, yielding each block number with its rows."""
    chunks = (
        (block, batch.take(idx))
        for batch in batches
        for block, idx in group_indices(batch["_row"].to_numpy() // block_size)
    )
    for block, group in groupby(chunks, itemgetter(0)):
        yield block, pa.Table.from_batches([chunk for _, chunk in group])


def _serialize_payloads(payloads: list[tuple]) -> pa.Array:
    return pa.array(list(map(pickle.dumps, payloads)), pa.binary())


def _deserialize_payloads(payloads: pa.Table) -> Iterator[tuple]:
    return (pickle.loads(payload.as_buffer()) for payload in payloads["parcel"])
