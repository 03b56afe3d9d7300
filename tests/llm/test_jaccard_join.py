from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.components import connected_components
from scoreloom.llm.jaccard_join import JaccardJoin
from scoreloom.llm.signature_tree import SignatureTree
from scoreloom.llm.text import lengths_to_offsets
from scoreloom.session import run_concurrently
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_from_texts,
    replace_random_words,
    lower,
    generate_text,
    create_documents_from_rows,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(sets: list, threshold: Fraction) -> dict[tuple[int, int], int]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return {
        (a, b): overlap
        for a, b, overlap in pairs
        if overlap and overlap >= threshold * len(sets[a] | sets[b])
    }


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def build_signature_tree(sets: list, threshold: Fraction, **options) -> SignatureTree:
    tokens = np.array([token for token_set in sets for token in token_set])
    return SignatureTree(
        tokens,
        lengths_to_offsets([len(token_set) for token_set in sets]),
        threshold,
        **options,
    )


def generate_near_duplicate_texts() -> list[str | None]:
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    unique_words = [f"w{index}" for index in range(103)]
    edit_chain = [generate_text(3, 150)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE TWO",
        *edit_chain,
        *[base_text] * 20,
        base_text.upper().replace(" ", "\n "),
        *[replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(60)],
        *[f"{boilerplate} {generate_text(100 + seed, seed)}" for seed in range(30)],
        # Sets of 100, 85 and 72 shingles: one pair exactly at the threshold and one just below it.
        *[" ".join(unique_words[:count]) for count in (103, 88, 75)],
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 0, 300),
    ]
    random.Random(5).shuffle(texts)
    return texts


TEXTS = generate_near_duplicate_texts()
SHINGLE_SETS = [shingles(text, 4) for text in TEXTS]
SMALL_TILE_JOIN = JaccardJoin(4, 85, tile_shingles=2_000)
BASE_TEXT = generate_text(6, 100)
DUPLICATE_ROWS = [
    (5, BASE_TEXT),
    (5, BASE_TEXT),
    (None, BASE_TEXT),
    (7, replace_random_words(BASE_TEXT, 1, 1)),
]
DUPLICATE_ROWS += [(5, "other"), (None, "alone"), (8, ""), (9, None)]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    """Run the joins concurrently, since they spend most of their time waiting on small Spark jobs."""
    duplicates_df = with_conflicting_columns(
        create_documents_from_rows(spark, DUPLICATE_ROWS),
        "row_key",
        "size",
        "document",
        "component_id",
    )
    jobs = {
        "components": lambda: by_id(
            SMALL_TILE_JOIN.components(create_documents_from_texts(spark, TEXTS))
        ),
        "pairs": lambda: SMALL_TILE_JOIN.pairs(
            create_documents_from_texts(spark, TEXTS)
        ).collect(),
        "repeats": lambda: JaccardJoin().components(duplicates_df).collect(),
        "kept": lambda: JaccardJoin().keep_first(duplicates_df).collect(),
        "nothing": lambda: JaccardJoin()
        .keep_first(create_documents_from_rows(spark, []))
        .collect(),
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values())))


def test_components_match_brute_force(results):
    expected = label_connected_components(
        len(SHINGLE_SETS), find_similar_pairs(SHINGLE_SETS, Fraction(85, 100))
    )
    actual = [results["components"][doc_id] for doc_id in range(len(SHINGLE_SETS))]
    assert [(row.n_shingles, row.component_id) for row in actual] == list(
        zip(map(len, SHINGLE_SETS), expected)
    )
    assert [row.set_id for row in actual] == [
        SHINGLE_SETS.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(SHINGLE_SETS)
    ]


def test_pairs_match_brute_force_over_distinct_sets(results):
    similar_pairs = find_similar_pairs(SHINGLE_SETS, Fraction(85, 100))
    expected = {
        (a, b, overlap / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]))
        for (a, b), overlap in similar_pairs.items()
        if SHINGLE_SETS.index(SHINGLE_SETS[a]) == a
        and SHINGLE_SETS.index(SHINGLE_SETS[b]) == b
    }
    assert sorted(results["pairs"]) == sorted(expected) and any(
        pair[2] == 0.85 for pair in expected
    )


def test_components_preserve_rows_with_duplicate_and_null_ids(results):
    actual = Counter((row.doc_id, row.component_id) for row in results["repeats"])
    assert actual == {
        (5, 5): 3,
        (None, 5): 1,
        (7, 5): 1,
        (None, None): 1,
        (8, 8): 1,
        (9, 9): 1,
    }


def test_keeps_one_row_per_component_and_preserves_columns(results):
    assert Counter(row[:2] for row in results["kept"]) == Counter(
        [DUPLICATE_ROWS[0], *DUPLICATE_ROWS[4:]]
    )
    assert (
        all(row.row_key == {"extra": 1} for row in results["kept"])
        and results["nothing"] == []
    )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
    st.sampled_from([1, 5, 64]),
)
def test_signature_tree_matches_brute_force_despite_bit_collisions(
    sets, percent, max_bits
):
    tree = build_signature_tree(sets, Fraction(percent, 100), max_bits=max_bits)
    expected = find_similar_pairs(sets, Fraction(percent, 100))
    assert sorted((*sorted((a, b)), overlap) for a, b, overlap in tree.links()) == [
        (*k, v) for k, v in expected.items()
    ]
    groups = tree.groups().tolist()
    assert [groups.index(group) for group in groups] == label_connected_components(
        len(sets), expected
    )


@pytest.mark.parametrize("family_size", [2, 1000])
def test_signature_tree_prunes_most_comparisons(family_size):
    starts = [index // family_size * 30 for index in range(1000)]
    sets = [
        {-1 - index, *range(start, start + 30)} for index, start in enumerate(starts)
    ]
    tree = build_signature_tree(sets, Fraction(4, 5))
    assert len(set(tree.groups())) == 1000 // family_size
    assert tree.pairs_compared < 1000 * 999 / 2 / 10


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 150)],
        (300, 300),
    ]
    roots = dict(
        connected_components(
            create_df(spark, "low bigint, high bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(percent=0)
