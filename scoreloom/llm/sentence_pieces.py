"""N-best SentencePiece encoding and decoding of whole documents, without a shuffle.

A document's best path is the concatenation of its segments' best paths. The next N - 1 paths can differ from it only
in the N - 1 segments with the smallest margin between their two best segmentations, so restricting the A* search to
those segments still gives an exact result. Alternatives are stored as edits to the best token ids, since N full copies
of a long document would differ in only a word or two.

Token ids come from the model's vocabulary and can be decoded by the SentencePiece library. For a BPE model they are the
highest-scoring segmentation, which may differ from greedy merging. Text isn't normalized, so decoding is lossless.

Null text is treated as an empty string and produces no ids or alternatives. Texts are never truncated. Ties between
paths are broken in favour of longer trailing pieces. Each input row produces one output row, even if its id is null or
duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.piece_lattice import (
    BEST_SEGMENTATION_TYPE,
    NO_ALTERNATIVE_MARGIN,
    SCORE_UNIT,
    Lattice,
    PieceModel,
)
from scoreloom.llm.text import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    segment_sums,
    split_batches_by_bytes,
)
from scoreloom.llm.word_cache import WordCache
from scoreloom.shipping import ship_library

_BATCH_BYTES = 4 << 20
_EDIT_TYPE = pa.struct(
    {"at": pa.int32(), "replaces": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = (
    "doc_id bigint, n_pieces bigint, ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<at: int, replaces: int, ids: array<int>>>>>, "
    "round_trip boolean"
)


def encode_pieces(documents: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode ``text`` and return each ``doc_id`` with its best ``ids``, piece count, log probability and alternatives.

    ``alternatives`` holds up to ``n_best - 1`` entries, each with a score and edits in descending position order. An
    edit replaces ``replaces`` of the best ids, starting at offset ``at``. ``round_trip`` is true if the ids decode to
    the original text. ``model_path`` is a driver-local model file with byte fallback enabled.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation is needed")
    ship_library(documents.sparkSession)
    serialized = Path(model_path).read_bytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield _encode_batch(batch, *_load_model_and_cache(serialized), n_best)

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Return one row per segmentation, with ``doc_id``, 1-based ``rank``, ``score`` and the full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["replaces"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    best_path = F.struct("score", F.array().alias("edits"))
    paths = F.posexplode(F.concat(F.array(best_path), "alternatives")).alias(
        "place", "path"
    )
    ranked_df = encoded_df.select("doc_id", "ids", paths)
    ids = F.aggregate("path.edits", F.col("ids"), apply_edit).alias("ids")
    return ranked_df.select(
        "doc_id", (F.col("place") + 1).alias("rank"), "path.score", ids
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. A null array decodes to null.

    Control ids are skipped, out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    ship_library(encoded_df.sparkSession)
    serialized = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model, _ = _load_model_and_cache(serialized)
        texts = [text.decode(errors="replace") for text in model.decode(ids)]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    return encoded_df.withColumn("text", decode("ids"))


@lru_cache(maxsize=1)
def _load_model_and_cache(serialized: bytes) -> tuple[PieceModel, WordCache]:
    model = PieceModel(serialized)
    return model, WordCache(
        lambda segments: Lattice(model, segments).best_cuts(),
        BEST_SEGMENTATION_TYPE,
        max_bytes=32 << 20,
    )


def _encode_batch(
    batch: pa.RecordBatch, model: PieceModel, cache: WordCache, n_best: int
) -> pa.RecordBatch:
    segments, doc_offsets = model.segments(batch["text"])
    segmentations = cache.lookup(segments)
    id_offsets = list_offsets(segmentations.field("ids"))
    ids = to_list_array(segmentations.field("ids").flatten(), id_offsets[doc_offsets])
    scores = segment_sums(segmentations.field("score").to_numpy(), doc_offsets)

    candidates_by_doc = _smallest_margins(
        segmentations.field("margin").to_numpy(), doc_offsets, n_best - 1
    )
    candidates = np.concatenate(candidates_by_doc)
    candidate_counts = [len(indices) for indices in candidates_by_doc]
    lattice = Lattice(model, segments.take(candidates))
    edit_offsets = (
        id_offsets[candidates]
        - np.repeat(id_offsets[doc_offsets[:-1]], candidate_counts)
    ).tolist()
    alternatives = [
        list(
            _iter_alternatives(
                lattice.best_paths(start, end, n_best), score, edit_offsets
            )
        )
        for score, (start, end) in zip(
            scores.tolist(), pairwise(lengths_to_offsets(candidate_counts).tolist())
        )
    ]
    columns = {
        "doc_id": batch["doc_id"],
        "n_pieces": np.diff(id_offsets[doc_offsets]),
        "ids": ids,
        "score": scores * SCORE_UNIT,
        "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        "round_trip": [
            decoded == text
            for decoded, text in zip(model.decode(ids), batch["text"].to_pylist())
        ],
    }
    return pa.record_batch(columns)


def _smallest_margins(
    margins: np.ndarray, doc_offsets: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return each document's ``count`` lowest-margin segment indices in text order. Earlier segments win ties."""
    sort_keys = margins.astype(np.int64) << 32 | np.arange(len(margins))
    smallest_keys = (
        np.sort(sort_keys[start:end])[:count]
        for start, end in pairwise(doc_offsets.tolist())
    )
    return [
        np.sort(doc_keys[doc_keys < NO_ALTERNATIVE_MARGIN << 32] & 0xFFFFFFFF)
        for doc_keys in smallest_keys
    ]


def _iter_alternatives(
    paths: Iterator[tuple[int, dict]], doc_score: int, edit_offsets: list[int]
) -> Iterator[tuple]:
    best_score, best_path = next(paths)
    for score, path in paths:
        edits = [
            (edit_offsets[idx], len(best_path[idx]), ids)
            for idx, ids in path.items()
            if ids != best_path[idx]
        ]
        yield (doc_score - best_score + score) * SCORE_UNIT, edits[::-1]
