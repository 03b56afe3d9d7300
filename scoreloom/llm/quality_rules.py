"""Rule-based document quality filtering using failure bitmasks.

The corpus is scanned once to build a much smaller metrics table, holding each document's metrics and one failure bit
per rule. Policy evaluation, policy comparison and ablations are bitwise operations on that table, so trying a new
policy never rescans the text. Only built-in Spark expressions are used, and computing metrics requires no shuffle.

Null text is treated as an empty string and fails the minimum word count. Text is never truncated. Each input row
produces one metrics row, even if its id is null or duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.text import WORD_PATTERN, extract_words

# Failure predicates over the metric columns. Order determines bit positions in stored tables, so only append new rules.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * n_capitals > 4 * n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "broken_encoding": "100 * n_broken > word_chars",
    "many_digits": "4 * n_digits > word_chars",
    "mostly_bullets": "10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "short_lines": "n_words < 3 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

_POSITION_BITS = 31


def rule_mask(rules: Iterable[str]) -> int:
    """Return the combined bitmask for the named rules."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Policy that rejects documents failing any ``hard`` rule or more than ``tolerance`` of the ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        passes_hard_rules = failure_bits.bitwiseAND(rule_mask(self.hard)) == 0
        return passes_hard_rules & (
            F.bit_count(failure_bits.bitwiseAND(rule_mask(self.soft))) <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, hard=("few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "symbols",
        "repeated_lines",
        "shouting",
        "poor_vocabulary",
        "broken_encoding",
    ),
    soft=(
        "few_letters",
        "odd_word_length",
        "many_digits",
        "mostly_bullets",
        "cut_off_lines",
        "short_lines",
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``failure_bits`` for each document's ``text``."""
    return _evaluate_rules(documents, F.col("doc_id"))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and ``failed_rules`` columns to the metrics table."""
    bits = F.col("failure_bits")
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": _rule_names(bits),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows whose ``text`` passes the policy, preserving all input columns."""
    metrics = _evaluate_rules(documents, F.struct("*").alias("document"))
    return metrics.where(policy.keeps(F.col("failure_bits"))).select("document.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``regained_words`` count the additional
    documents and words retained without it. ``implies`` lists the other rules that fail whenever this one does.
    """
    pattern_counts = _count_failure_patterns(metrics)
    bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("bigint").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    ablated_bits = bits.bitwiseAND(F.bitwise_not(rule_bit))
    regained = {
        policy.version: policy.keeps(ablated_bits) & ~policy.keeps(bits)
        for policy in policies
    }
    ablations = [
        F.struct(F.lit(version).alias("policy_version"), regained[version].alias("won"))
        for version in regained
    ]
    failed = bits != ablated_bits
    return (
        pattern_counts.select("*", F.inline(F.array(*rules)))
        .select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(F.when(failed, F.col("n_documents")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("won"), F.col("n_documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(F.col("won"), F.col("n_words")).otherwise(0)).alias(
                "regained_words"
            ),
            _rule_names(F.bit_and(F.when(failed, ablated_bits))).alias("implies"),
        )
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by outcome under the old (``kept_before``) and new (``kept_after``) policies."""
    bits = F.col("failure_bits")
    grouped = _count_failure_patterns(metrics).groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    )
    return grouped.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _count_failure_patterns(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _rule_names(bits: Column) -> Column:
    return F.concat_ws(
        ",",
        *[F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()],
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(extract_words(text).alias("words"), lines.alias("lines"))
    # The generator blocks Catalyst predicate pushdown, so a downstream policy filter can't recompute the metrics.
    metric_cols = F.inline_outer(
        F.array(_let(tokenized, lambda doc: _text_metrics(text, doc.words, doc.lines)))
    )
    bits = sum(
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("bigint")
        for name, bit in RULE_BITS.items()
    )
    return documents.select(passthrough_col, metric_cols).withColumn(
        "failure_bits", bits
    )


def _text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_lines_with_prefix(pattern: str) -> Column:
        return F.size(
            F.filter(lines, lambda line: F.left(F.ltrim(line), F.lit(2)).rlike(pattern))
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": count_chars(r"\p{IsAlphabetic}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_broken": F.length(text)
        - F.length(F.replace(text, F.lit("\N{REPLACEMENT CHARACTER}"))),
        "n_bullet_lines": count_lines_with_prefix("^[-*\N{BULLET}] "),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low bits. Sorting
    these finds the few candidate duplicates. Only the candidates are then sorted by text, which makes the count exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def pack_trigram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    packed_keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
    )
    candidates = _find_duplicates_by_key(
        packed_keys, lambda packed_key: F.shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate.phrase
    )
    positions = F.transform(
        duplicates,
        lambda trigram: F.array(*[trigram.start + offset for offset in range(3)]),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Items with equal keys must be adjacent when sorted."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` or its nested lambdas reuse it."""
    return F.transform(F.array(value), body)[0]
