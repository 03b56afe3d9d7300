"""Tests for the license scanner. The license notices are synthetic test data and grant no rights."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreloom.llm.license_scan import LicenseScanner, scan_licenses
from scoreloom.llm.license_signatures import SIGNATURES, Evidence, Signature
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_from_texts,
    generate_text,
    create_documents_from_rows,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(SIGNATURES)


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        detection.label
        for detection in scanner.scan(text.encode())[1]
        if not detection.is_base
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Photo: CC BY-NC-SA 3.0; text: CC-BY-4.0", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General Public License version 3", ["lgpl-3.0"]),
        ("the GNU Affero General Public Licence", ["agpl"]),
        ("GPLv2+ or LGPL-2.1", ["gpl-2.0", "lgpl-2.1"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
        ("Copyright (c) 2019 Nobody. Tous droits réservés.", ["copyright", "reserved"]),
        ("This picture is not in the public domain.", []),
        (
            "It is not licensed under the GNU General Public License, but under the ISC License.",
            ["isc"],
        ),
        ("Er kam mit seiner Lizenz; submit licenses to the apache helicopter crew", []),
    ],
)
def test_detects_most_specific_license(text, expected):
    assert labels(text) == expected


def test_overlapping_matches_resolve_by_priority_then_containment():
    rules = [
        ("ab", Evidence.NAME, "a b"),
        ("bc", Evidence.NAME, "b c"),
        ("b", Evidence.NAME, "b"),
    ]
    rules += [("again", Evidence.NAME, "a b"), ("long", Evidence.MENTION, "a b c d")]
    scanner = LicenseScanner(
        [Signature(label, evidence, "b", pattern) for label, evidence, pattern in rules]
    )
    assert labels("a b c d, b", scanner) == ["ab", "bc", "b"]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        scanner = LicenseScanner([signature._replace(label="found")])

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(f"(?a){signature.pattern}", fullmatch=True))
        def assert_detected(text):
            assert "found" in labels(f"before {text}. After", scanner)

        assert_detected()


def test_counts_base_phrases_on_word_boundaries_across_full_text(spark):
    long_text = f"{generate_text(1, 100_000)} ALL\nRIGHTS--reserved"
    texts = [
        "CC-BY cc_by; (general public license) acc by cc bye cc\u00a0by",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = by_id(scan_licenses(create_documents_from_texts(spark, texts)))
    assert rows[0][1:8] == (12, 3, 0, 4, "cc-by,gpl", "cc-by,gpl", 0.5)
    assert rows[1][1:8] == (100_003, 1, 100_000, 100_000, "reserved", "reserved", 0.7)
    assert rows[2].n_words == 0
    assert {rows[doc_id][2:8] for doc_id in range(2, len(texts))} == {
        (0, None, None, "", "", 0.0)
    }


def test_handles_duplicates_null_ids_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        create_documents_from_rows(
            spark, [(1, "CC BY-SA"), (1, "CC BY-SA"), (None, None)]
        ),
        "labels",
        "detections",
    )
    scanned_df = scan_licenses(documents_df)
    assert Counter(scanned_df.select("doc_id", "labels").collect()) == {
        (1, "cc-by,cc-by-sa"): 2,
        (None, ""): 1,
    }
    assert (
        "Exchange" not in get_query_plan(scanned_df)
        and scan_licenses(create_documents_from_rows(spark, [])).isEmpty()
    )
