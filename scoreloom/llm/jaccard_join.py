"""An exact Jaccard similarity self-join on word shingles, using a forest of signature trees.

A single tree over the whole corpus would prune nothing, since the OR of many bitmaps has every bit set. Spark therefore
runs a blocking step first, which assigns sets to trees without generating any pairs:

1. Deduplication: documents with identical shingle sets are collapsed into one set.
2. Pruning: a set is dropped if too many of its shingles occur in no other set for it to reach the threshold.
3. Prefix filtering: shingles are ordered by ascending frequency. Two matching sets must share a prefix shingle, so each
   set is assigned to the tree of each of its prefix shingles, keyed by the smallest node containing that shingle.
   Boilerplate sorts last and produces no tree.

Dual-tree traversal then finds all matching pairs. Large trees are split into tiles, and a task sees at most two tiles.

Shingles are compared by 64-bit hash. Text is ASCII-lowercased and never truncated. A text shorter than one shingle uses
its whole word sequence as its only shingle; a null text, or one without words, has no shingles and matches nothing.
Every input row gets a result. Repeated rows are treated like any other duplicates, and null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scoreloom.llm.components import connected_components, replace_with_roots
from scoreloom.llm.signature_tree import SignatureTree
from scoreloom.llm.text import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    split_batches_by_bytes,
    split_words,
)
from scoreloom.operators.joins import lookup_join, salted_join
from scoreloom.session import run_concurrently
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

# Broadcast up to this many 8-byte row keys to avoid shuffling the document text.
MAX_BROADCAST_KEYS = 2_000_000

_BATCH_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_PAIR_KEYS = ("tree", "first_tile", "second_tile")

# If a set has a match, the fraction of its shingles that are unshared is at most 1 - threshold. Sampling this multiple
# of that fraction of the hash range is enough to prune most sets.
_PROBE_MARGIN = 1.6

# The minimum weight of a set in a tile, so that tile size bounds the number of sets as well as shingles.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Match (``doc_id``, ``text``) rows whose ``words``-word shingle sets are at least ``percent`` percent similar.

    ``tile_shingles`` controls the amount of work per task and does not affect the results.
    """

    words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and the threshold lies above 0 and up to 100 percent"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        ``set_id`` is the smallest id with an identical shingle set, and ``is_first`` marks the component's canonical
        row. Sets already known to be connected are not compared, so a cluster of near-duplicates takes linear time.
        """
        return self._components(documents).drop("row_key")

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest ``doc_id`` in each component."""
        rows = self._components(documents).where(F.col("n_shingles") > 0)
        key_stats = rows.groupBy("row_key").agg(
            F.bool_or("is_first").alias("stays"), F.count("*").alias("repeats")
        )
        duplicate_keys = stored(
            key_stats.where(~F.col("stays") | (F.col("repeats") > 1)), "copies"
        )
        keyed = documents.select(F.struct("*").alias("document"), _row_key())
        deduped = _join_on_row_key(keyed, duplicate_keys, "anti")
        repeated_keys = duplicate_keys.where("stays")
        if not repeated_keys.isEmpty():
            deduped = deduped.unionByName(
                _join_on_row_key(keyed, repeated_keys, "semi").dropDuplicates(
                    ["row_key"]
                )
            )
        return deduped.select("document.*")

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return matching pairs of distinct sets: ``left_id``, ``right_id`` (each a ``set_id``) and ``similarity``."""
        _, sets = self._sets(documents)
        members = self._members(sets).withColumn("settled", F.lit(False))
        edges = self._all_links(_pair_all_tiles(self._tiled(members)), sets)
        for side in ("low", "high"):
            edges = edges.join(
                sets.select(
                    F.col("node").alias(side), F.col("first.doc_id").alias(f"{side}_id")
                ),
                side,
            )
        id_cols = ("low_id", "high_id")
        ordered = edges.select(
            F.least(*id_cols).alias("left_id"),
            F.greatest(*id_cols).alias("right_id"),
            "similarity",
        )
        return ordered.where(F.col("similarity") < 1).distinct()

    def _components(self, documents: DataFrame) -> DataFrame:
        rows, sets = self._sets(documents)
        nodes = replace_with_roots(
            sets.select("node", "digest", "first"), "node", self._roots(sets)
        )
        canonical_rows = nodes.groupBy("node").agg(F.min("first").alias("leader"))
        component_labels = lookup_join(nodes, canonical_rows, ["node"]).select(
            "digest", "leader"
        )
        self_labels = rows.where(F.col("size") > 0).select(
            "digest", _rank().alias("first"), _rank().alias("leader")
        )
        digest_labels = (
            self_labels.unionByName(component_labels, allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                F.min("first").alias("first"),
                F.min("leader").alias("leader"),
                F.count("*").alias("mentions"),
            )
        )
        canonical = F.coalesce("leader", _rank())
        return lookup_join(
            rows, digest_labels.where(F.col("mentions") > 1), ["digest"]
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            canonical["doc_id"].alias("component_id"),
            F.coalesce("first", _rank())["doc_id"].alias("set_id"),
            (canonical["row_key"] == F.col("row_key")).alias("is_first"),
            "row_key",
        )

    def _sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's set digest and size, and the distinct candidate sets with their shingles."""
        spark = documents.sparkSession
        ship_library(spark)
        texts = documents.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), _row_key()
        )
        rows, unshared_counts = run_concurrently(
            spark,
            [
                lambda: stored(
                    self._shingled(texts, share=0).drop("shingles"), "set-digests"
                ),
                lambda: stored(self._unshared_counts(texts), "unshared-shingles"),
            ],
        )
        distinct_sets = (
            rows.where(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min(_rank()).alias("first"))
        )
        set_stats = distinct_sets.withColumn("owner", F.xxhash64("digest")).join(
            unshared_counts, "owner", "left"
        )
        candidates = set_stats.where(
            self._enough(F.col("size") - F.coalesce("unshared", F.lit(0)))
        )
        candidate_texts = _join_on_row_key(
            texts, stored(candidates.select("first.row_key"), "hopeful-sets"), "semi"
        )
        sets = self._shingled(candidate_texts, share=1).select(
            F.monotonically_increasing_id().alias("node"),
            _rank().alias("first"),
            "digest",
            "size",
            "shingles",
        )
        return rows, stored(sets, "shingle-sets")

    def _unshared_counts(self, texts: DataFrame) -> DataFrame:
        """Return a lower bound on the number of shingles unique to each set, by sampling part of the hash range."""
        sampled = self._shingled(
            texts, share=_PROBE_MARGIN * (100 - self.percent) / 100
        )
        set_shingles = sampled.select(F.xxhash64("digest").alias("owner"), "shingles")
        by_shingle = set_shingles.select(
            "owner", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        owner_bounds = by_shingle.agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        )
        return (
            owner_bounds.where(F.col("owner") == F.col("last"))
            .groupBy("owner")
            .agg(F.count("*").alias("unshared"))
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        """Assign sets to trees by prefix shingle: one that, with all more frequent ones, meets the minimum overlap."""
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("tree")
        )
        shared = salted_join(
            postings, shingle_stats.where(F.col("holders") > 1), ["shingle"], "inner"
        )
        counts = shared.groupBy("node", "size", "holders", "tree").count()
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("tree")
        )
        prefixes = counts.withColumn(
            "reach", F.sum("count").over(frequency_window)
        ).where(self._enough(F.col("reach")))
        weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
        return stored(
            prefixes.select("node", "tree", weight).distinct(), "tree-members"
        )

    def _roots(self, sets: DataFrame) -> DataFrame:
        """Find roots by comparing adjacent tiles, then sets outside a tree's largest component with the whole tree."""
        members = self._tiled(self._members(sets).withColumn("settled", F.lit(False)))
        roots = connected_components(
            self._spanning_links(_pair_adjacent_tiles(members), sets)
        )
        large_trees = members.where(F.col("tiles") > 2).select(
            "node", "tree", "weight", F.col("node").alias("root")
        )
        if large_trees.isEmpty():
            return roots
        large_trees = stored(
            replace_with_roots(large_trees, "root", roots), "large-trees"
        )
        component_weights = large_trees.groupBy("tree", "root").agg(
            F.sum("weight").alias("weight")
        )
        largest = component_weights.groupBy("tree").agg(
            F.max(F.struct("weight", "root"))["root"].alias("main")
        )
        large_trees = lookup_join(large_trees, largest, ["tree"]).withColumn(
            "settled", F.col("root") == F.col("main")
        )
        extra_edges = self._spanning_links(
            _pair_all_tiles(self._tiled(large_trees)), sets
        )
        return connected_components(extra_edges.union(roots.select("root", "node")))

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Hash-partition each tree's members into ``tiles``. The first ``open_tiles`` hold those not ``settled``."""

        def count_tiles(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("weight")).otherwise(0))
                / self.tile_shingles
            )

        settled = F.col("settled")
        open_tiles = F.col("open_tiles")
        node_hash = F.xxhash64("node")
        tree_stats = members.groupBy("tree").agg(
            count_tiles(~settled).alias("open_tiles"),
            (count_tiles(~settled) + count_tiles(settled)).alias("tiles"),
            F.count("*").alias("members"),
        )
        settled_tile = open_tiles + F.pmod(node_hash, F.col("tiles") - open_tiles)
        tile = F.when(settled, settled_tile).otherwise(F.pmod(node_hash, open_tiles))
        active_trees = tree_stats.where((F.col("members") > 1) & (open_tiles > 0))
        return lookup_join(members, active_trees, ["tree"], "inner").withColumn(
            "tile", tile
        )

    def _spanning_links(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        def find_spanning_edges(tile_pair: pa.Table) -> pa.Table:
            nodes = tile_pair["node"].to_numpy()
            groups = self._tree(tile_pair).groups()
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, groups, nodes)
            is_non_root = min_nodes[groups] < nodes
            return pa.table(
                {"low": min_nodes[groups][is_non_root], "high": nodes[is_non_root]}
            )

        return _group_by_tile_pair(assignments, sets).applyInArrow(
            find_spanning_edges, "low bigint, high bigint"
        )

    def _all_links(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        def find_edges(tile_pair: pa.Table) -> pa.Table:
            nodes = tile_pair["node"].to_numpy()
            sizes = pc.list_value_length(tile_pair["shingles"]).to_numpy()
            left, right, overlap = self._tree(tile_pair).links().T
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table(
                {"low": nodes[left], "high": nodes[right], "similarity": similarity}
            )

        return _group_by_tile_pair(assignments, sets).applyInArrow(
            find_edges, "low bigint, high bigint, similarity double"
        )

    def _tree(self, tile_pair: pa.Table) -> SignatureTree:
        shingles = tile_pair["shingles"].combine_chunks()
        return SignatureTree(
            shingles.flatten().to_numpy(),
            list_offsets(shingles),
            Fraction(self.percent, 100),
        )

    def _enough(self, overlap: Column) -> Column:
        return 100 * overlap >= self.percent * F.col("size")

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        """Compute each row's set ``size``, ``digest`` and ``shingles`` in the lowest ``share`` of the hash range."""
        max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
                sets = shingle_sets(batch["text"], self.words)
                samples = [
                    hashes[: hashes.searchsorted(max_hash, side="right")]
                    for hashes in sets
                ]
                columns = {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "size": [len(hashes) for hashes in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
                    ],
                    "shingles": to_list_array(
                        np.concatenate(samples),
                        lengths_to_offsets([len(s) for s in samples]),
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id bigint, row_key bigint, size bigint, digest binary, shingles array<bigint>"
        return texts.mapInArrow(shingle_batches, schema)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = [hashes]
    for shift in range(1, width):
        ngram_hashes.append(ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + hashes[shift:])
    sets = []
    for start, end in pairwise(offsets.tolist()):
        shift = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[shift][start : end - shift].view(np.int64))
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return sets


def _group_by_tile_pair(df: DataFrame, sets: DataFrame) -> GroupedData:
    return (
        df.select("node", *_TILE_PAIR_KEYS)
        .join(sets.select("node", "shingles"), "node")
        .groupBy(*_TILE_PAIR_KEYS)
    )


def _pair_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to the pairs its tile forms with the previous and next tiles."""
    tile = F.col("tile")
    max_first_tile = F.greatest(F.col("tiles") - 2, F.lit(0))
    first_tile = F.explode(
        F.sequence(F.greatest(tile - 1, F.lit(0)), F.least(tile, max_first_tile))
    )
    return members.withColumn("first_tile", first_tile).withColumn(
        "second_tile", F.col("first_tile") + 1
    )


def _pair_all_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to the pairs its tile forms with every other tile, unless both tiles are ``settled``."""
    tile, other = F.col("tile"), F.col("other")
    n_tiles = F.when(F.col("settled"), F.col("open_tiles")).otherwise(
        F.greatest("tiles", F.lit(2))
    )
    assignments = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).where(tile != other)
    return assignments.withColumns(
        {"first_tile": F.least(tile, other), "second_tile": F.greatest(tile, other)}
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _rank() -> Column:
    """Return a sort key that orders rows by ``doc_id``, nulls last, breaking ties by ``row_key``."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")


def _join_on_row_key(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = keys_df.select("row_key")
    return df.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        "row_key",
        how,
    )
