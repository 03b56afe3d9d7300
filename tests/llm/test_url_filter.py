"""Tests for the URL filter. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.llm.queries import URL_RULES
from scoreloom.llm.url_filter import (
    NaiveBayes,
    segment_words,
    filter_urls,
    classify_urls,
    url_words,
)
from scoreloom.session import run_concurrently
from tests.helpers import create_df
from tests.llm.corpus import by_id, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
EXPECTED_RULE_MATCHES = {
    "http://Example.COM/en/x?y#z": ("example.com", "/en/x", "example.com/en/", "block"),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://casino.notexample.com/en/": (
        "casino.notexample.com",
        "/en/",
        "com/",
        "allow",
    ),
    "x://net/es/?next=http://example.com/": ("net", "/es/", "net/es/", "block"),
    "http://example.net/ES/": ("example.net", "/ES/", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://Ü@example.com:80/en/\nx": ("Ü@example.com:80", "/en/\nx", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://bestcasinobonus.example.org/": (
        "bestcasinobonus.example.org",
        "/",
        None,
        "block",
    ),
    "http://roads.example.org/": ("roads.example.org", "/", None, "allow"),
    f"http://example.org/{'best' * 2_000}": (
        "example.org",
        f"/{'best' * 2_000}",
        None,
        "allow",
    ),
}
SHADY = ["casino", "bonus", "cheap", "pills", "win"]
PLAIN = ["city", "library", "garden", "news", "winter"]


def generate_labelled_urls() -> list[tuple]:
    rng, rows = random.Random(0), []
    for url_id in range(300):
        blocked = url_id % 3 == 0
        host_words = [
            *rng.sample(SHADY if blocked else PLAIN, 2),
            rng.choice(["my", "best", "online"]),
        ]
        rng.shuffle(host_words)
        rows.append(
            (
                url_id,
                f"http://{''.join(host_words)}.test/Home/{url_id}",
                blocked,
                [*host_words, "test"],
            )
        )
    return rows


@pytest.fixture(scope="module")
def results(spark) -> dict:
    """Run the Spark jobs concurrently, since they mostly wait on small stages."""

    def train_and_classify():
        labelled_df = create_df(
            spark,
            "id int, url string, blocked boolean, truth array<string>",
            generate_labelled_urls(),
        )
        vocabulary = [*SHADY, *PLAIN, "my", "best", "online"]
        word_counts_df = create_df(
            spark, "word string, n bigint", [(word, 9) for word in vocabulary]
        )
        tokenized_df = url_words(labelled_df, word_counts_df, "id", "blocked", "truth")
        return classify_urls(
            tokenized_df, [], NaiveBayes.fit(tokenized_df.where("id < 200"))
        ).collect()

    html = "<p class='ro'>Best bonus roads, for example</p><script>ro</script>"
    pages = [
        (page_id, url, html if page_id % 2 else None)
        for page_id, url in enumerate(EXPECTED_RULE_MATCHES)
    ]
    pages += [
        (None, "http://example.org/", ""),
        *[(-1, f"http://example.{tld}/", html) for tld in ("org", "com")] * 15,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages), "host", "row", "word", "verdict"
    )
    jobs = {
        "learnt": train_and_classify,
        "ruled": lambda: filter_urls(pages_df, URL_RULES).collect(),
        "nothing": lambda: by_id(
            filter_urls(create_df(spark, PAGE_SCHEMA, []), URL_RULES)
        ),
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values())))


def test_verdict_uses_longest_matching_rule_then_falls_back_to_words(results):
    rows = {row.page_id: row for row in results["ruled"]}
    actual = [rows[page_id] for page_id in range(len(EXPECTED_RULE_MATCHES))]
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        EXPECTED_RULE_MATCHES.values()
    )
    assert rows[10].host_words == ["best", "casino", "bonus", "example", "org"]
    assert rows[11].host_words[0] == "roads" and rows[12].path_words == ["best"] * 2_000


def test_filter_returns_one_result_per_row_and_handles_empty_input(results):
    assert Counter(row.page_id for row in results["ruled"]) == {
        **dict.fromkeys(range(len(EXPECTED_RULE_MATCHES)), 1),
        None: 1,
        -1: 30,
    }
    assert results["nothing"] == {}


def test_segments_hostnames_and_classifies_held_out_hosts(results):
    assert all(
        row.host_words == row.truth and row.path_words == ["home"]
        for row in results["learnt"]
    )
    assert all(
        (row.verdict == "block") == row.blocked
        for row in results["learnt"]
        if row.id >= 200
    )


def test_probabilities_match_multinomial_naive_bayes(results):
    training_rows = [row for row in results["learnt"] if row.id < 200]
    class_sizes = Counter(row.blocked for row in training_rows)
    counts_by_class = [
        Counter(
            word
            for row in training_rows
            if row.blocked == label
            for word in [*row.truth, "/"]
        )
        for label in (0, 1)
    ]
    smoothing = 0.1 / (counts_by_class[0] + counts_by_class[1]).total()
    for row in results["learnt"]:
        allow_score, block_score = (
            (class_sizes[label] + 1)
            * math.prod(
                word_counts[word] / word_counts.total() + smoothing
                for word in [*row.truth, "/"]
            )
            for label, word_counts in enumerate(counts_by_class)
        )
        assert row.block_probability == pytest.approx(
            block_score / (allow_score + block_score)
        )


@given(
    st.text("ab", min_size=1, max_size=7),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(0, 5)),
)
def test_viterbi_finds_min_cost_segmentation(text, costs):
    def compute_cost(words):
        return sum(costs.get(word, 5 + math.log(10) * len(word)) for word in words)

    spans = combinations(range(len(text) + 1), 2)
    edges = sorted(
        (end, start, costs[text[start:end]])
        for start, end in spans
        if text[start:end] in costs
    )
    all_splits = (
        boundaries
        for count in range(len(text))
        for boundaries in combinations(range(1, len(text)), count)
    )
    min_cost = min(
        compute_cost(text[a:b] for a, b in pairwise([0, *boundaries, len(text)]))
        for boundaries in all_splits
    )
    actual = segment_words(text, edges, 5)
    assert "".join(actual) == text and compute_cost(actual) == pytest.approx(min_cost)
