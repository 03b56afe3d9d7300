"""Classify URLs with host and path rules, falling back to a classifier trained on the words in each URL.

Host names often concatenate words, as in ``freecasinobets``. Each distinct run of letters is segmented into its most
likely words by Viterbi search under a unigram model estimated from the corpus. A multinomial naive Bayes classifier
then scores the host and path words. Counts and weights are kept in DataFrames and joined, so the vocabulary is never
truncated. They are broadcast only when small enough, and skewed hosts are salted.

A null URL, or one without ``://``, has an empty host and path, matches no rule and is classified by the class priors
alone. URLs are never truncated. A URL with even odds is allowed. Every input row produces one output row, even if its
id is null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.text import ascii_lower
from scoreloom.local import local_frame
from scoreloom.operators.joins import lookup_join
from scoreloom.session import run_concurrently
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

# Words that flag a host for exclusion from training data: gambling, adult, pharma, advertising, spam and piracy sites.
BLOCKLIST_WORDS = (
    *("casino", "poker", "bets", "betting", "slots", "roulette", "jackpot", "lottery"),
    *("adult", "porn", "xxx", "escort", "erotic"),
    *("pills", "viagra", "steroids"),
    *("ads", "adserver", "popunder", "clickbait"),
    *("spam", "phishing", "malware"),
    *("warez", "keygen", "torrent"),
)

MAX_WORD_LETTERS = 24

_LETTER_RUN = r"\p{L}+"
_MARKUP = r"(?is)<(?:script|style)\b[^<]*+|<[^<>]*+>|&#?\w++;"

# Per-letter penalty for out-of-vocabulary words, in nats, added to the cost of a word seen once.
_UNKNOWN_LETTER_COST = math.log(10)


class UrlRule(NamedTuple):
    """A rule matching ``host`` and its subdomains under the prefix ``path``. ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path up to ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def count_document_frequencies(
    pages: DataFrame, seed_words: Iterable[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Return the document frequency ``n`` of each ``word`` in the ``html`` text, adding one count per seed word."""
    page_words = F.array_distinct(
        _extract_letter_runs(F.regexp_replace("html", _MARKUP, " "))
    )
    seed_df = local_frame(
        pages.sparkSession, [{"word": word} for word in seed_words], "word string"
    )
    return (
        pages.select(F.explode(page_words).alias("word"))
        .union(seed_df)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def url_words(
    urls: DataFrame, word_counts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse each ``url`` into ``host``, ``path``, ``host_words`` and ``path_words``, and add a unique ``row`` id."""
    host, path = host_and_path(F.col("url"))
    parsed_df = urls.select(
        *passthrough_cols,
        host.alias("host"),
        path.alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    store_tasks = [
        partial(stored, parsed_df, "urls"),
        partial(stored, word_counts, "word-counts"),
    ]
    parsed_df, word_counts = run_concurrently(urls.sparkSession, store_tasks)

    host_runs = _extract_letter_runs(F.col("host"))
    path_runs = _extract_letter_runs(F.col("path"))
    exploded_runs = F.posexplode(F.concat(host_runs, path_runs)).alias("place", "run")
    runs = parsed_df.select("row", F.size(host_runs).alias("in_host"), exploded_runs)
    segmented_df = lookup_join(
        runs,
        stored(segment(runs.select("run").distinct(), word_counts), "segments"),
        ["run"],
    )

    def collect_words(condition: Column) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.when(condition, F.struct("place", "words"))))[
                "words"
            ]
        )

    in_host = F.col("place") < F.col("in_host")
    word_aggs = collect_words(in_host).alias("host_words"), collect_words(
        ~in_host
    ).alias("path_words")
    words_df = segmented_df.groupBy("row").agg(*word_aggs)
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in ("host_words", "path_words")
    }
    return stored(
        parsed_df.join(words_df, "row", "left").withColumns(coalesced_cols), "url-words"
    )


def segment(runs: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct letter ``run`` into its most likely ``words`` by joining its substrings to the counts."""
    ship_library(runs.sparkSession)
    log_total = math.log((word_counts.agg(F.sum("n")).first()[0] or 0) + 2)
    keyed_runs = runs.select("run", F.xxhash64("run").alias("run_key"))
    sliding_windows = F.regexp_extract_all(
        "run", F.lit(f"(?=(.{{1,{MAX_WORD_LETTERS}}})).")
    )
    windows_df = keyed_runs.select("run_key", F.posexplode(sliding_windows))
    spans = windows_df.select(
        "run_key",
        "pos",
        "col",
        F.explode(F.sequence(F.lit(1), F.length("col"))).alias("letters"),
    )
    spans = spans.select(
        "run_key", "pos", "letters", F.left("col", "letters").alias("word")
    )
    edge = F.struct(
        (F.col("pos") + F.col("letters")).alias("end"),
        "pos",
        (log_total - F.log("n")).alias("cost"),
    )
    lattices = (
        spans.join(word_counts, "word")
        .groupBy("run_key")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )

    @F.arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edges.to_pylist())
        segmentations = [
            segment_words(
                text, [tuple(edge.values()) for edge in lattice or []], log_total
            )
            for text, lattice in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    return keyed_runs.join(lattices, "run_key", "left").select(
        "run", segment_batch("run", "edges").alias("words")
    )


def segment_words(
    text: str, edges: Sequence[tuple[int, int, float]], oov_cost: float
) -> list[str]:
    """Find the lowest-cost segmentation of ``text`` by Viterbi search.

    ``edges`` holds the ``(end, start, cost)`` of each known word, in ascending order. Any other span is an
    out-of-vocabulary word, which costs ``oov_cost`` plus a per-letter penalty.
    """
    best = [(0.0, 0)]
    best_oov = (math.inf, 0)
    pending_edges = list(reversed(edges))
    for end in range(1, len(text) + 1):
        cost, start = min(best_oov, (best[-1][0] + oov_cost, end - 1))
        candidate = best_oov = (cost + _UNKNOWN_LETTER_COST, start)
        while pending_edges and pending_edges[-1][0] == end:
            _, start, cost = pending_edges.pop()
            candidate = min(candidate, (best[start][0] + cost, start))
        best.append(candidate)
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def label_by_words(
    urls: DataFrame, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Add a weak label to ``url_words`` output: ``blocked`` is true if the host contains a blocklisted word."""
    return urls.withColumn(
        "blocked", F.arrays_overlap("host_words", F.lit(list(blocklist)))
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes URL classifier.

    The log odds of blocking are ``prior`` plus the ``weight`` of each ``token``. Unseen tokens are ignored.
    """

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, labelled_df: DataFrame, smoothing: float = 0.1) -> NaiveBayes:
        """Fit on all ``url_words`` rows that have a non-null ``blocked`` label.

        Each token gets a pseudocount of ``smoothing``, split between the classes in proportion to their sizes. Equal
        pseudocounts would bias every rare word toward the minority class.
        """
        blocked = F.col("blocked")
        class_aggs = [
            F.count_if(blocked).alias("blocks"),
            F.count_if(~blocked).alias("allows"),
        ]
        tokens_df = labelled_df.where(blocked.isNotNull()).select(
            blocked, F.explode(_tokens()).alias("token")
        )
        row_totals, token_totals = run_concurrently(
            labelled_df.sparkSession,
            [labelled_df.agg(*class_aggs).first, tokens_df.agg(*class_aggs).first],
        )

        def log_likelihood(class_col: str) -> Column:
            return F.log(
                F.col(class_col) / max(token_totals[class_col], 1)
                + smoothing / max(sum(token_totals), 1)
            )

        counts = tokens_df.groupBy("token").agg(*class_aggs)
        weights = counts.select(
            "token",
            (log_likelihood("blocks") - log_likelihood("allows")).alias("weight"),
        )
        return cls(
            math.log((row_totals.blocks + 1) / (row_totals.allows + 1)),
            stored(weights, "url-weights"),
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_odds``, the log odds of blocking, to ``url_words`` output."""
        tokens_df = urls.select("row", F.explode(_tokens()).alias("token"))
        weights_by_row = lookup_join(
            tokens_df, self.weights, ["token"], "inner"
        ).groupBy("row")
        # Decimal sums are order-independent, which keeps verdicts near the decision boundary deterministic.
        weight_sums = weights_by_row.agg(
            F.sum(F.col("weight").cast("decimal(18, 9)"))
            .cast("double")
            .alias("evidence")
        )
        log_odds = self.prior + F.coalesce("evidence", F.lit(0.0))
        return (
            urls.join(weight_sums, "row", "left")
            .withColumn("block_odds", log_odds)
            .drop("evidence")
        )


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], classifier: NaiveBayes
) -> DataFrame:
    """Add the longest matching ``rule``, the ``verdict`` and the ``block_probability`` to ``url_words`` output.

    A matching rule takes precedence over the classifier. Among rules of equal length, the first listed is used.
    """
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    log_odds = F.col("block_odds")
    verdict = F.coalesce(
        best_match["verdict"], F.when(log_odds > 0, "block").otherwise("allow")
    )
    output_cols = {
        "rule": best_match["rule"],
        "verdict": verdict,
        "block_probability": 1 / (1 + F.exp(-log_odds)),
    }
    return classifier.score(urls).withColumns(output_cols).drop("row", "block_odds")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id`` using weak supervision and a vocabulary built from the pages' ``html``.

    Hosts containing a blocklisted word are the positive examples, from which the classifier learns co-occurring words.
    """
    urls = url_words(pages, count_document_frequencies(pages, blocklist), "page_id")
    return classify_urls(urls, rules, NaiveBayes.fit(label_by_words(urls, blocklist)))


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTER_RUN), 0)


def _tokens() -> Column:
    """Return a URL's distinct tokens, prefixing path words with ``/`` to distinguish them from host words.

    Tokens are deduplicated per URL so that a single path repeating a word many times can't outweigh an entire class.
    """
    path_tokens = F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    return F.array_distinct(F.concat("host_words", path_tokens))
