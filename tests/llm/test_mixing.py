from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import mixing
from scoreloom.llm.mixing import Mixture, fit_budget
from scoreloom.llm.queries import TRAINING_MIXTURE
from scoreloom.llm.text import word_count
from scoreloom.operators import joins
from scoreloom.session import run_concurrently
from scoreloom.shipping import ship_library
from tests.helpers import create_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_from_texts,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, source string, text string"


def generate_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [("hot", "w " * 7)] * 300 + [("wordless", None), ("single", "w " * 20_000)]
    rows += [
        (rng.choice(["", "B", "a", "Ａ", "😀", None]), "w " * rng.randrange(300))
        for _ in range(400)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return [*rows_with_ids, *[rows_with_ids[400]] * 3, (None, "a", "no id")]


ROWS = generate_rows()


def redistribute_budget(
    sizes: dict, weights: dict, budget: Fraction, max_passes: int
) -> dict:
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - max_passes * sum(
            sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_passes * sizes[s]
                if s in capped
                else remaining * weights[s] / (uncapped_weight or 1)
            )
            for s in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > max_passes * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def sum_by_source(rows, value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def documents(spark):
    return with_conflicting_columns(
        create_df(spark, SCHEMA, ROWS), "size", "copies", "draw", "target", "col"
    )


@pytest.fixture(scope="module")
def results(spark, documents) -> dict:
    """Run the Spark jobs concurrently, since they mostly wait on small stages."""
    duplicates_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [(1, "a", "one two")] * 10), "first_out", "passes"
    )
    unique_df = create_df(spark, SCHEMA, ROWS[:400])
    jobs = {
        "repeats": lambda: TRAINING_MIXTURE.apply(duplicates_df).collect(),
        "steps": lambda: get_query_plan(TRAINING_MIXTURE.apply(unique_df)),
        "plan": lambda: TRAINING_MIXTURE.plan(documents).collect(),
        "mix": lambda: TRAINING_MIXTURE.apply(documents).collect(),
        "reseeded": lambda: replace(TRAINING_MIXTURE, seed=1).plan(documents).collect(),
        "named": lambda: Mixture(
            {"hot": 1, None: 0.5, "absent": 9}, budget=5, max_passes=3
        )
        .plan(documents)
        .collect(),
        "nothing": lambda: TRAINING_MIXTURE.apply(
            create_df(spark, SCHEMA, [])
        ).collect(),
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values())))


def test_targets_are_redistributed_and_met_with_whole_documents(results):
    plan = results["plan"]
    assert Counter(row[:2] for row in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, _, text in ROWS
    )
    sizes = sum_by_source(plan, lambda row: row.size)
    sampled_words = sum_by_source(plan, lambda row: row.taken)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = redistribute_budget(sizes, weights, Fraction(3, 2), 2)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
    tolerances = {"single": 10_000, "hot": 3.5}
    assert all(
        abs(sampled_words[source] - target) <= tolerances.get(source, 0.5)
        for source, target in targets.items()
    )
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )


def test_mix_contains_planned_copies_of_each_row(results, documents):
    planned = Counter(row.doc_id for row in results["plan"] for _ in range(row.copies))
    assert Counter(row.doc_id for row in results["mix"]) == planned
    assert (
        list(results["mix"][0].asDict()) == documents.columns
        and results["nothing"] == []
    )


def test_word_count_matches_regex_tokenization(spark):
    ship_library(spark)
    short_texts = [
        "".join(chars) for chars in product(["", *"a \x08\t\r\x0e\x85"], repeat=3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000,
        None,
        *short_texts,
        "end",
        "start",
        "",
    ]
    documents = create_documents_from_texts(spark, texts)
    counts = dict(documents.select("doc_id", word_count(documents.text)).collect())
    assert counts == {doc_id: len(words(text)) for doc_id, text in enumerate(texts)}


def test_mix_does_not_shuffle_text(results):
    assert (
        "BroadcastHashJoin" in results["steps"]
        and "hashpartitioning" not in results["steps"]
    )


def test_cutoff_can_split_duplicate_rows(results):
    assert Counter(row[:3] for row in results["repeats"]) == {(1, "a", "one two"): 15}


def test_mix_is_unchanged_when_cutoffs_exceed_broadcast_threshold(
    results, documents, small_shares, monkeypatch
):
    monkeypatch.setattr(mixing, "BROADCAST_CUT_BYTES", 0)
    mix = TRAINING_MIXTURE.apply(documents).collect()
    assert Counter(row[:3] for row in mix) == Counter(row[:3] for row in results["mix"])


def test_named_sources_reach_max_passes_and_others_are_excluded(results):
    assert all(
        row.taken == 3 * row.size * (row.source in ("hot", None))
        for row in results["named"]
    )


def test_sampling_depends_on_seed_not_partitioning_or_join_strategy(
    results, documents, small_shares, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert Counter(
        TRAINING_MIXTURE.plan(documents.repartition(3)).collect()
    ) == Counter(results["plan"])
    assert Counter(results["reseeded"]) != Counter(results["plan"])


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(histogram, share):
    sizes, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = share * int(sizes @ counts)
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*[range(count + 1) for count in counts])
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        selected @ sizes - budget
    ) == min_error


@pytest.mark.parametrize("share", [0.001, 0.37, 0.9999])
def test_large_budget_is_met_exactly_without_length_bias(share):
    sizes = np.arange(20_000, 0, -1)
    counts = 10**9 // sizes**2 + 1
    budget = round(share * int(sizes @ counts))
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert selected @ sizes == budget and ((0 <= selected) & (selected <= counts)).all()
    for bucket in (slice(0, 10_000), slice(19_000, None)):
        assert selected[bucket] @ sizes[bucket] == pytest.approx(
            share * (counts[bucket] @ sizes[bucket]), rel=0.05
        )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture([1, -1])
