from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoreloom.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    CURRENT_POLICY,
    POLICIES,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    filter_by_policy,
)
from scoreloom.sources.tables import stored
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_from_texts,
    generate_text,
    create_documents_from_rows,
    with_conflicting_columns,
    words,
)

CLEAN_TEXT = generate_text(1, 120)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(2, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "repeated_lines": CLEAN_TEXT + "\nsee more" * 4,
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "?!?!?!?!?! "),
    "odd_word_length": " ".join(word * 5 for word in words(CLEAN_TEXT)),
    "poor_vocabulary": " ".join(
        random.Random(3).choices(words(generate_text(3, 12)), k=100)
    ),
    "broken_encoding": CLEAN_TEXT.replace("a", "�"),
    "many_digits": CLEAN_TEXT.replace(" ", "1234 "),
    "mostly_bullets": "\n".join(f"- {generate_text(seed, 10)}" for seed in range(12)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 10)}..." for seed in range(12)),
    "short_lines": "\n".join(dict.fromkeys(words(CLEAN_TEXT))),
}


def measured(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(policy, failed: set[str]) -> bool:
    return (
        not failed & set(policy.hard)
        and len(failed & set(policy.soft)) <= policy.tolerance
    )


@pytest.fixture(scope="module")
def ledger(spark):
    two_soft_failures = LOW_QUALITY_TEXTS["mostly_bullets"].replace("\n", "...\n")
    return stored(
        compute_quality_metrics(
            create_documents_from_texts(
                spark,
                [*LOW_QUALITY_TEXTS.values(), two_soft_failures, CLEAN_TEXT, None],
            )
        ),
        "ledger",
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b", "ab", " ", " ", "\n", "\r", "<", "𝒳"], k=size))
        for size in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *LOW_QUALITY_TEXTS.values(),
        "x\n \n \nx\r\nx\n",
        generate_text(4, 200_000),
        "spam " * 100_000,
    ]
    rows = by_id(compute_quality_metrics(create_documents_from_texts(spark, texts)))
    assert [tuple(rows[doc_id][1:6]) for doc_id in range(len(texts))] == list(
        map(measured, texts)
    )


def test_each_rule_flags_its_violation_and_policies_apply_tolerance(ledger):
    for policy in POLICIES:
        rows = by_id(apply_policy(ledger, policy))
        for doc_id, rule in enumerate(LOW_QUALITY_TEXTS):
            assert rows[doc_id].failure_bits & RULE_BITS[rule] and rule in rows[
                doc_id
            ].failed_rules.split(",")
        assert all(
            row.kept == keeps(policy, set(row.failed_rules.split(",")))
            for row in rows.values()
        )
    assert list(LOW_QUALITY_TEXTS) == list(RULE_BITS)
    assert [
        (rows[doc_id].kept, rows[doc_id].failure_bits.bit_count())
        for doc_id in (13, 14)
    ] == [(False, 2), (True, 0)]


def test_ablations_match_reapplying_policy_without_the_rule(ledger):
    rows = [
        (set(row.failed_rules.split(",")) - {""}, row.n_words)
        for row in apply_policy(ledger).collect()
    ]
    ablations = {
        (row.policy_version, row.rule): row
        for row in compute_rule_ablations(ledger).collect()
    }
    for policy in POLICIES:
        for rule in RULE_BITS:
            regained = [
                n_words
                for failed, n_words in rows
                if keeps(policy, failed - {rule}) and not keeps(policy, failed)
            ]
            other_failures = [failed - {rule} for failed, _ in rows if rule in failed]
            row = ablations[policy.version, rule]
            assert (row.n_failed, row.n_regained, row.regained_words) == (
                len(other_failures),
                len(regained),
                sum(regained),
            )
            assert set(row.implies.split(",")) - {""} == set.intersection(
                *other_failures
            )
    transitions = Counter(
        (keeps(BASE_POLICY, failed), keeps(CURRENT_POLICY, failed))
        for failed, _ in rows
    )
    assert {
        row[:2]: row[2]
        for row in compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).collect()
    } == transitions


def test_policy_matches_labels_for_documents_meeting_min_length(spark, data_dir):
    documents, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_df = apply_policy(
        compute_quality_metrics(documents.join(labels, "doc_id", "semi"))
    ).join(labels, "doc_id")
    outcomes_df = (
        evaluated_df.where("n_words >= 50").select("quality", "kept").distinct()
    )
    assert sorted(outcomes_df.collect()) == [(0, False), (1, True)]


def test_filter_preserves_duplicates_and_columns_and_tokenizes_once_in_jvm(
    spark, tmp_path
):
    input_df = with_conflicting_columns(
        create_documents_from_rows(
            spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None)]
        ),
        "n_words",
        "document",
    )
    input_df.write.parquet(str(tmp_path / "rows"))
    filtered_df = filter_by_policy(spark.read.parquet(str(tmp_path / "rows")))
    assert filtered_df.columns == input_df.columns and Counter(
        row.doc_id for row in filtered_df.collect()
    ) == {1: 2, None: 1}
    assert get_query_plan(filtered_df).count("regexp_extract_all") == 1
    assert not any(
        node in get_query_plan(filtered_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_from_texts(spark, [CLEAN_TEXT]).where(F.lit(False))
    assert (
        filter_by_policy(empty_df).isEmpty()
        and compute_rule_ablations(compute_quality_metrics(empty_df)).isEmpty()
    )
