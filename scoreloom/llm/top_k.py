"""Exact top-k search by integer inner product, using MaxScore.

Each dimension is treated as a term, with a shard's values in that dimension as its postings. A term's contribution to a
score is bounded by the maximum product of the query weight and a posting. Terms whose combined upper bounds fall below
the current k-th best score are non-essential. Only essential postings are scanned in full, and non-essential terms are
evaluated only for rows that can still enter the top k. Shards and query blocks are both bounded in size, so nothing is
broadcast. Each (query block, shard) pair emits up to k rows per query for Spark to merge.

A vector is excluded if it is null, has a null id or a null or non-finite component, or has a norm large enough for a
score to overflow 64 bits. Shorter vectors are zero-padded. Ties are broken by ascending id. Results are deduplicated by
id, keeping the highest score, and rows with the same id never match each other. Empty input produces empty output.

See Turtle and Flood, "Query evaluation: strategies and optimizations", 1995.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.text import list_offsets
from scoreloom.session import run_concurrently
from scoreloom.shipping import ship_library

_INITIAL_WINDOW = 512
_WINDOW_GROWTH = 16


def quantize_embeddings(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for each valid ``embedding``, quantizing component x to floor(scale * x)."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # A null component makes the sum null, and Spark orders NaN above every number, so this check rejects both.
    has_valid_norm = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    )
    vector = F.transform(scaled, lambda value: F.floor(value)).alias("vector")
    return embeddings.where(F.col("vec_id").isNotNull() & has_valid_norm).select(
        F.col("vec_id").cast("bigint"), vector
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded. Both inputs must be in the format returned by ``quantize_embeddings``. Corpus rows are
    replicated per query block and queries per shard, so set ``shard_rows`` and ``block_queries`` as high as task memory
    allows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    ship_library(corpus.sparkSession)

    def search_shard(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        dim = max(
            np.diff(list_offsets(table["vector"])).max(initial=0)
            for table in (query_table, shard_table)
        )
        shard = Shard(
            shard_table["vec_id"].to_numpy(), _to_matrix(shard_table["vector"], dim)
        )
        query_ids = query_table["query_id"].to_numpy()
        results = [
            shard.search(query, k, qid)
            for qid, query in zip(query_ids, _to_matrix(query_table["vector"], dim))
        ]
        ids, scores = np.concatenate([np.empty((2, 0), np.int64), *results], axis=1)
        hit_query_ids = query_ids.repeat([hits.shape[1] for hits in results])
        return pa.table({"query_id": hit_query_ids, "vec_id": ids, "score": scores})

    n_queries, n_rows = run_concurrently(
        corpus.sparkSession, [queries.count, corpus.count]
    )
    n_blocks = math.ceil(n_queries / block_queries) or 1
    n_shards = math.ceil(n_rows / shard_rows) or 1
    query_df = queries.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("vector"),
        _explode_buckets(n_shards),
    )
    query_df = query_df.withColumn(
        "meeting", _hash_bucket(n_blocks, "query_id") * n_shards + F.col("other")
    )
    shard_df = corpus.select("vec_id", "vector", _explode_buckets(n_blocks))
    shard_df = shard_df.withColumn(
        "meeting", F.col("other") * n_shards + _hash_bucket(n_shards, "vec_id")
    )
    cogrouped = query_df.groupBy("meeting").cogroup(shard_df.groupBy("meeting"))

    hits_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    deduped_df = hits_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Shard:
    """Posting lists for one corpus shard. Embeddings have few zeros, so postings are stored densely, one per row."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._postings = np.ascontiguousarray(vectors.T)
        self._least = vectors.min(axis=0, initial=0)
        self._most = vectors.max(axis=0, initial=0)
        self.postings_read = 0

    def search(self, query: np.ndarray, k: int, exclude_id: int) -> np.ndarray:
        """Return the top ``k`` hits other than ``exclude_id`` as a two-row array of ids and scores."""
        upper_bounds = np.maximum(query * self._least, query * self._most)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = list(accumulate(upper_bounds[terms].tolist()))

        top_hits = np.empty((2, 0), np.int64)
        start, window_size = 0, _INITIAL_WINDOW
        while start < len(self._ids):
            window = slice(start, start + window_size)
            threshold = int(top_hits[1, -1]) if top_hits.shape[1] == k else -math.inf
            rows, scores = self._competitive(
                window, query, terms, cumulative_bounds, threshold
            )
            hits = np.stack((self._ids[window][rows], scores))
            top_hits = _best(
                np.concatenate((top_hits, hits[:, hits[0] != exclude_id]), axis=1), k
            )
            start = start + window_size
            window_size = window_size * _WINDOW_GROWTH
        return top_hits

    def _competitive(
        self,
        window: slice,
        query: np.ndarray,
        terms: np.ndarray,
        cumulative_bounds: list[int],
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices within ``window`` and the scores of rows that score at least ``threshold``.

        ``terms`` is sorted by ascending upper bound, and ``cumulative_bounds`` holds the prefix sums of those bounds.
        """
        postings = self._postings[:, window]
        n_nonessential = bisect_left(cumulative_bounds, threshold)
        scores = np.zeros(postings.shape[1], np.int64)
        for term in terms[n_nonessential:]:
            scores += query[term] * postings[term]
        self.postings_read += len(scores) * (len(terms) - n_nonessential)

        rows = np.arange(len(scores))
        for idx in reversed(range(n_nonessential)):
            candidates = (scores >= threshold - cumulative_bounds[idx]).nonzero()[0]
            rows = rows[candidates]
            scores = scores[candidates] + query[terms[idx]] * postings[terms[idx]].take(
                rows
            )
            self.postings_read += len(rows)
        return rows[scores >= threshold], scores[scores >= threshold]


def _best(hits: np.ndarray, k: int) -> np.ndarray:
    ranked = hits[:, np.lexsort((hits[0], -hits[1]))]
    _, first_indices = np.unique(ranked[0], return_index=True)
    return ranked[:, np.sort(first_indices)[:k]]


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.combine_chunks().flatten().to_numpy()
    )
    return matrix


def _hash_bucket(n_buckets: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), n_buckets)


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1).cast("bigint"))).alias(
        "other"
    )
