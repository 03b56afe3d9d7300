from __future__ import annotations

import math

import numpy as np
import pytest

from scoreloom.llm.top_k import Shard, quantize_embeddings, top_k
from tests.helpers import create_df, get_query_plan
from tests.llm.corpus import with_conflicting_columns


def best(
    rows: list[tuple[int, list[int]]], query_id: int, query: list[int], k: int
) -> list[tuple[int, int]]:
    scores = sorted(
        (sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    )
    return sorted(
        {vec_id: score for score, vec_id in scores}.items(),
        key=lambda hit: (-hit[1], hit[0]),
    )[:k]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", rows),
        "vector",
        "score",
        "meeting",
    )


@pytest.mark.parametrize("spread", [1, 100])
@pytest.mark.parametrize("k", [1, 5, 3000])
def test_shard_search_matches_brute_force(spread, k):
    rng = np.random.default_rng(spread)
    ids = rng.integers(0, 2500, 2000)
    vectors = rng.integers(-spread, spread + 1, (2000, 6))
    shard = Shard(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for query_id, query in [*rows[:8], (-1, [0] * 6)]:
        assert list(zip(*shard.search(np.array(query), k, query_id).tolist())) == best(
            rows, query_id, query, k
        )


def test_search_avoids_full_postings_scan_for_low_weight_terms():
    vectors = np.random.default_rng(0).integers(-100, 100, (8000, 32))
    shard = Shard(np.arange(8000), vectors)
    shard.search(np.array([100, -90, 80, *[1] * 29]), 5, -1)
    assert shard.postings_read < vectors.size / 5


def test_top_k_is_exact_across_shards_and_blocks_for_edge_case_vectors(spark):
    valid_rows = list(
        enumerate((np.random.default_rng(1).integers(-9, 9, (60, 4)) / 1024).tolist())
    )
    valid_rows += [(vec_id, [0.5, -0.25, 0.0, 0.125]) for vec_id in range(100, 130)]
    valid_rows += [
        (200, []),
        (201, [-1.0]),
        (202, [0.25] * 3000),
        (203, [2.0**22, 2.0**21]),
        valid_rows[0],
    ]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (304, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantize_embeddings(
        create_embeddings_df(spark, valid_rows + invalid_rows)
    )
    neighbors_df = top_k(vectors_df, vectors_df, 5, shard_rows=20, block_queries=40)

    rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    expected = {
        (query_id, rank, *hit)
        for query_id, query in rows
        for rank, hit in enumerate(best(rows, query_id, query, 5), 1)
    }
    assert sorted(neighbors_df.collect()) == sorted(expected)
    assert not any(
        node in get_query_plan(neighbors_df) for node in ("Broadcast", "Cartesian")
    )


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    two_row_df, empty_df = (
        quantize_embeddings(create_embeddings_df(spark, rows))
        for rows in ([(1, [1.0]), (2, [-1.0])], [])
    )
    assert sorted(top_k(two_row_df, two_row_df, 5).collect()) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert all(
        top_k(*inputs, 5).isEmpty()
        for inputs in [
            (two_row_df, empty_df),
            (empty_df, two_row_df),
            (empty_df, empty_df),
        ]
    )
