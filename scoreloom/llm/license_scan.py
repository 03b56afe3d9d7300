"""Detect licence and rights statements using ordered signature rules, in a single pass with no shuffle.

Text is ASCII-lowercased and tokenized on ASCII punctuation, whitespace and control characters. A signature is only
evaluated if its keyword is among the text's words, so most texts skip pattern matching. Matches are then accepted by
priority, length and rule order. A match is suppressed if it overlaps an accepted match of higher priority, or is
contained in one of equal priority: "GNU Lesser General Public License version 3" is not also reported as GPL version 3.

Null text is treated as empty, and long text is never truncated. Each input row produces one output row, even if its id
is null or duplicated, and empty input produces empty output. Labels reflect what a text states, not its legal status.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.license_signatures import BASE_PHRASES, SIGNATURES, Signature
from scoreloom.llm.text import split_batches_by_bytes
from scoreloom.shipping import ship_library

_BATCH_BYTES = 4 << 20
_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "detections array<struct<start: bigint, end: bigint, label: string, priority: int, is_base: boolean>>"
)
_DETECTIONS_TYPE = pa.list_(
    pa.struct(
        dict(
            start=pa.int64(),
            end=pa.int64(),
            label=pa.string(),
            priority=pa.int32(),
            is_base=pa.bool_(),
        )
    )
)


class Detection(NamedTuple):
    """A match spanning the zero-based word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    label: str | None
    priority: int
    is_base: bool


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the ``text`` of each ``doc_id`` for licence and rights statements.

    ``detections`` lists the unsuppressed matches in text order, and ``labels`` holds their distinct labels, sorted and
    comma-separated. ``score`` is the highest match confidence, or 0 with no matches. ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` cover only base phrase matches, which are never suppressed.
    """
    ship_library(documents.sparkSession)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(signatures)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            word_counts, matches = zip(*map(scanner.scan, batch["text"].to_pylist()))
            detections = pa.array(matches, _DETECTIONS_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "detections": detections,
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    detections = F.col("detections")
    base_detections = F.filter(detections, lambda detection: detection["is_base"])
    return texts.mapInArrow(scan_batches, _SCAN_SCHEMA).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        _join_labels(base_detections).alias("base_labels"),
        _join_labels(detections).alias("labels"),
        F.coalesce(F.array_max(detections["priority"]) / 100, F.lit(0.0)).alias(
            "score"
        ),
        detections,
    )


class LicenseScanner:
    """Match text against the base phrases and the given signatures, precompiled and indexed by keyword."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        rules = (*BASE_PHRASES, *signatures)
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )".encode())) for rule in rules
        ]
        self._gated_by = defaultdict(list)
        for rule_index, (rule, _) in enumerate(self._rules):
            self._gated_by[rule.keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._gated_by)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for UTF-8 encoded text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_indices = sorted(
            i
            for keyword in self._keywords.intersection(words)
            for i in self._gated_by[keyword]
        )
        if not rule_indices:
            return len(words), []
        normalized = b" ".join([b"", *words, b""])
        detections = [
            detection
            for i in rule_indices
            for detection in self._matches(i, normalized)
        ]
        accepted = _drop_suppressed(
            [detection for detection in detections if not detection.is_base]
        )
        return len(words), sorted(
            [*(detection for detection in detections if detection.is_base), *accepted]
        )

    def _matches(self, rule_index: int, normalized: bytes) -> Iterator[Detection]:
        (rule, pattern), is_base = self._rules[rule_index], rule_index < len(
            BASE_PHRASES
        )
        word_index = byte_offset = 0
        for match in pattern.finditer(normalized):
            word_index = word_index + normalized.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield Detection(
                word_index,
                word_index + match[0].count(b" "),
                rule.label,
                int(rule.evidence),
                is_base,
            )


def _drop_suppressed(detections: list[Detection]) -> Iterator[Detection]:
    accepted_by_word = defaultdict(list)
    for match in sorted(
        detections,
        key=lambda detection: (-detection.priority, detection.start - detection.end),
    ):
        overlapping = (
            d
            for word_index in range(match.start, match.end)
            for d in accepted_by_word[word_index]
        )
        if any(
            d.priority > match.priority or d.start <= match.start and match.end <= d.end
            for d in overlapping
        ):
            continue
        for word_index in range(match.start, match.end):
            accepted_by_word[word_index].append(match)
        if match.label is not None:
            yield match


def _join_labels(detections: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")
