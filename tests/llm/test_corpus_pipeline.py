from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from scoreloom.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from scoreloom.session import run_concurrently
from scoreloom.sources.tables import stored
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_TEXTS = [
    generate_text(0, 20_000),
    *[generate_text(seed, 100 + seed) for seed in range(1, 60)],
]
REJECTED_TEXTS = [
    CLEAN_TEXTS[1],
    replace_random_words(CLEAN_TEXTS[2], 0, 1),
    replace_random_words(CLEAN_TEXTS[0], 0, 50),
    CLEAN_TEXTS[3].upper(),
    "buy now " * 80,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    """Return each stage's output for synthetic documents, followed by the full pipeline's output for empty input."""

    def run_stages():
        rows = [
            (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
            for doc_id, text in enumerate(CLEAN_TEXTS + REJECTED_TEXTS)
        ]
        dfs = [
            with_conflicting_columns(
                create_df(spark, SCHEMA, [*rows, rows[5]]),
                "kept",
                "row_key",
                "copies",
                "ids",
            )
        ]
        for name, stage in corpus_pipeline.STAGES:
            dfs.append(stored(stage(spark, dfs[-1], ""), name))
        assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
        return [df.collect() for df in dfs[1:]]

    def run_on_empty_input():
        input_dir = tmp_path_factory.mktemp("empty")
        create_df(spark, SCHEMA, []).write.parquet(str(input_dir / "documents.parquet"))
        return corpus_pipeline.run(spark, str(input_dir)).collect()

    stage_outputs, empty_output = run_concurrently(
        spark, [run_stages, run_on_empty_input]
    )
    return [*stage_outputs, empty_output]


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert sorted(row.doc_id for row in outputs[0]) == sorted([*range(63), 5])
    assert sorted(row.doc_id for row in outputs[1]) == list(range(60))


def test_mixture_upsamples_documents_to_budget(outputs):
    sampled_words, available_words = (
        sum(len(words(row.text)) for row in outputs[stage]) for stage in (2, 1)
    )
    assert (
        max(Counter(row.doc_id for row in outputs[2]).values()) == 2
        and abs(sampled_words - 1.5 * available_words) <= 10_000
    )


def test_tokenizes_every_mixture_row(outputs):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    decoded = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in outputs[3])
    assert decoded == Counter(row[:2] for row in outputs[2])


def test_empty_input_returns_no_rows(outputs):
    assert outputs[4] == []
