from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scoreloom.llm.piece_lattice import SCORE_UNIT, Lattice, PieceModel
from scoreloom.llm.queries import PIECE_MODEL, sentence_pieces, resolve_tokenizer_path
from scoreloom.llm.sentence_pieces import (
    explode_segmentations,
    decode_pieces,
    encode_pieces,
)
from tests.helpers import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_from_texts,
    generate_text,
    create_documents_from_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel(Path(path).read_bytes())


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given pieces, byte fallback and whitespace preserved."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        ("<unk>", 0, unknown_type),
        *[(f"<0x{value:02X}>", 0, byte_type) for value in range(256)],
    ]
    pieces += [(piece, score, normal_type) for piece, score in scores.items()]
    entries = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    ]
    specs = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def compute_nbest_scores(
    model: PieceModel, processor: SentencePieceProcessor, text: str | None, n_best: int
) -> list[int]:
    """Compute reference scores by keeping the top ``n_best`` at each character position of the full text."""
    prefixed_text = f" {text}" if text else ""
    best_scores = [[0]]
    for end in range(1, len(prefixed_text) + 1):
        candidates = []
        for start in range(max(end - 16, 0), end):
            piece = prefixed_text[start:end]
            piece_id = (
                0
                if "▁" in piece or "\0" in piece
                else processor.piece_to_id(piece.replace(" ", "▁"))
            )
            if not (
                processor.is_unknown(piece_id)
                or processor.is_control(piece_id)
                or processor.is_byte(piece_id)
            ):
                candidates += [
                    score + model.scores[piece_id] for score in best_scores[start]
                ]
            elif len(piece) == 1:
                fallback_score = sum(
                    model.scores[processor.piece_to_id(f"<0x{byte:02X}>")]
                    for byte in piece.encode()
                )
                candidates += [score + fallback_score for score in best_scores[start]]
        best_scores.append(sorted(candidates, reverse=True)[:n_best])
    return best_scores[-1]


@settings(deadline=None)
@given(
    text=st.text("the rain  é\n\0😀▁", min_size=1, max_size=20)
    | st.text(min_size=1, max_size=20)
)
def test_lattice_search_returns_distinct_paths_by_descending_score(
    model, library, text
):
    segments, _ = model.segments(pa.array([text]))
    lattice = Lattice(model, segments)
    scores, paths = zip(*lattice.best_paths(0, len(segments), 12))
    ids = [
        [
            piece_id
            for segment_piece_ids in path.values()
            for piece_id in segment_piece_ids
        ]
        for path in paths
    ]
    assert (
        list(scores)
        == compute_nbest_scores(model, library, text, 12)
        == [model.scores[piece_ids].sum() for piece_ids in ids]
    )
    assert (
        len(set(map(tuple, ids))) == len(ids)
        and ids[0] == lattice.best_cuts().field("ids").flatten().to_pylist()
    )
    assert set(model.decode(pa.array(ids))) == {text.encode()}


def test_unigram_path_scores_match_sentencepiece_nbest():
    rng = random.Random(0)
    pieces = sorted(
        {
            rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
            for _ in range(90)
        }
    )
    serialized = build_unigram_model(
        {piece: rng.uniform(-9, -1) for piece in ["▁", *"abé", *pieces]}
    )
    model = PieceModel(serialized)
    processor = SentencePieceProcessor(model_proto=serialized)
    for _ in range(50):
        text = "".join(rng.choices("abé ", k=12))
        segments, _ = model.segments(pa.array([text]))
        scores = [
            score
            for score, _ in Lattice(model, segments).best_paths(0, len(segments), 8)
        ]
        assert scores == [
            model.scores[ids].sum() for ids in processor.nbest_encode_as_ids(text, 8)
        ]
    assert model.scores[-1] * SCORE_UNIT == pytest.approx(
        processor.get_score(len(model.scores) - 1), abs=SCORE_UNIT
    )


def test_nbest_segmentations_are_exact_and_decode_with_sentencepiece(
    spark, path, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        " " * 70,
        "a",
        generate_text(1, 3_000),
        *[generate_text(seed, seed) for seed in range(12)],
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            create_documents_from_texts(spark, texts), "ids", "score"
        ),
        path,
        n_best=6,
    )
    rows_by_doc_id = defaultdict(list)
    for row in sorted(decode_pieces(explode_segmentations(encoded_df), path).collect()):
        rows_by_doc_id[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        rows, expected = rows_by_doc_id[doc_id], compute_nbest_scores(
            model, library, text, 6
        )
        assert [model.scores[row.ids].sum() for row in rows] == expected
        assert [round(row.score / SCORE_UNIT) for row in rows] == expected
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        assert (
            {row.text for row in rows}
            == {library.decode(row.ids) for row in rows}
            == {text or ""}
        )
    assert "Exchange" not in get_query_plan(encoded_df)


def test_query_round_trips_documents_and_scores_no_worse_than_bpe(
    spark, data_dir, model, library
):
    texts = [
        row.text
        for row in collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    ]
    rows = collect_sorted_rows(sentence_pieces(spark, data_dir))
    assert [library.decode(row.ids) for row in rows] == texts and all(
        row.round_trip for row in rows
    )
    assert all(
        model.scores[row.ids].sum() >= model.scores[ids].sum()
        for row, ids in zip(rows, library.encode(texts))
    )


def test_decode_handles_null_control_and_invalid_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([word_id, invalid_byte_id], "the�"),
    ]
    cases += [([word_id, unknown_id], "the ⁇ ") for unknown_id in (0, None, -1, 10**6)]
    rows = decode_pieces(
        create_df(spark, "ids array<int>, expected string", cases), path
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_encode_handles_duplicates_null_ids_one_best_and_empty_input(spark, path):
    rows = encode_pieces(
        create_documents_from_rows(spark, [(1, "the"), (1, "the"), (None, None)]),
        path,
        n_best=1,
    ).collect()
    assert Counter(
        (row.doc_id, row.n_pieces, len(row.alternatives)) for row in rows
    ) == {(1, 1, 0): 2, (None, 0, 0): 1}
    assert encode_pieces(create_documents_from_rows(spark, []), path).isEmpty()
