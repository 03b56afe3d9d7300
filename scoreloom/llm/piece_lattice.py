"""SentencePiece segmentation lattice with Viterbi and n-best search.

Nodes are byte offsets and edges are pieces. The forward Viterbi pass computes the best prefix score at each offset.
These scores are an exact heuristic for a backward A* search, so paths are yielded in descending score order and the
search only expands hypotheses that it returns.

See Kudo, "Subword regularization", 2018, and Nagata, "A stochastic Japanese morphological analyzer", 1994.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from scoreloom.llm.text import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    list_offsets,
)

# Fixed-point score resolution, in nats. Scores are stored as integers so that ties compare exactly.
SCORE_UNIT = 1e-6

# Sentinel margin for a segment with only one possible segmentation.
NO_ALTERNATIVE_MARGIN = (1 << 31) - 1

BEST_SEGMENTATION_TYPE = pa.struct(
    {"ids": pa.list_(pa.int32()), "score": pa.int64(), "margin": pa.int32()}
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
_UNREACHABLE_SCORE = -(1 << 62)


class PieceModel:
    """Trie-backed vocabulary of a serialized SentencePiece model with byte fallback.

    Unigram scores are log probabilities and are used directly. BPE models store merge ranks, which are not additive,
    so their piece probabilities are estimated from vocabulary order using Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        piece_bytes = [
            _piece_to_bytes(processor, piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._unknown = processor.unk_id()
        self._opening = (
            b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        )
        fallbacks = sorted(
            (piece, piece_id)
            for piece_id, piece in enumerate(piece_bytes)
            if processor.is_byte(piece_id)
        )
        if len(fallbacks) != 256:
            raise ValueError(
                "the model has no byte pieces, so it can't spell every text"
            )
        self._byte_piece = np.array([piece_id for _, piece_id in fallbacks])

        special_ids = {self._unknown, *self._byte_piece.tolist()}
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(piece_bytes)
            if piece and piece_id not in special_ids
        }
        self.scores = _log_probabilities(processor, list(vocab.values()))
        self._is_character = np.array(
            [len(piece.decode(errors="replace")) == 1 for piece in piece_bytes]
        )

        # Number nodes in breadth-first order so that the (parent, byte) keys are sorted. Node 0 is the root.
        prefixes = {
            piece[:length] for piece in vocab for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self._keys = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in nodes]
        )
        self._piece_at = np.array([vocab.get(prefix, -1) for prefix in nodes])
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [int.from_bytes(prefix[-2:]) for prefix in nodes if len(prefix) > 1]
        ] = False

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts between bytes that are never adjacent in a piece. Return the segments and per-text offsets.

        Every path passes through these boundaries, so segments can be searched independently. Most segments are words.
        """
        raw = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.binary_join_element_wise(self._opening, raw, b"")
        data, text_offsets = flatten_bytes(
            pc.if_else(pc.equal(raw, b""), raw, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return segments, offsets.searchsorted(text_offsets)

    def edges(self, data: np.ndarray, max_end: np.ndarray) -> np.ndarray:
        """Return the start, end and id of each piece in ``data`` with ``end <= max_end[start]``, longest first.

        Out-of-vocabulary characters fall back to byte pieces.
        """
        edges_by_length = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            length = len(edges_by_length) + 1
            key = node << 8 | data[start + length - 1]
            node = self._keys.searchsorted(key, side="right") - 1
            matches = self._keys[node] == key
            is_piece = matches & (self._piece_at[node] >= 0)
            edges_by_length.append(
                np.stack(
                    (
                        start[is_piece],
                        start[is_piece] + length,
                        self._piece_at[node[is_piece]],
                    )
                )
            )
            can_extend = matches & (start + length < max_end[start])
            start, node = start[can_extend], node[can_extend]
        edges = np.concatenate(
            [np.empty((3, 0), np.int64), *reversed(edges_by_length)], axis=1
        )

        char_starts, char_ends, _ = edges[:, self._is_character[edges[2]]]
        deltas = np.bincount(char_starts, minlength=len(data) + 1) - np.bincount(
            char_ends, minlength=len(data) + 1
        )
        uncovered = np.flatnonzero(np.cumsum(deltas[:-1]) == 0)
        return np.concatenate(
            (
                edges,
                np.stack((uncovered, uncovered + 1, self._byte_piece[data[uncovered]])),
            ),
            axis=1,
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to UTF-8 bytes. Null and out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self._unknown
        )
        data, offsets = flatten_bytes(self._spellings.take(flat_ids))
        spans = itertools.pairwise(offsets[list_offsets(ids)].tolist())
        return [
            data[start:end].tobytes().removeprefix(self._opening)
            for start, end in spans
        ]


class Lattice:
    """Lattice over concatenated non-empty segments, with precomputed forward Viterbi scores."""

    def __init__(self, model: PieceModel, segments: pa.Array) -> None:
        data, self._bounds = flatten_bytes(segments)
        byte_to_segment = np.repeat(np.arange(len(segments)), np.diff(self._bounds))
        edges = model.edges(data, self._bounds[byte_to_segment + 1])
        start, end, piece = edges[:, np.argsort(edges[1], kind="stable")]
        score = model.scores[piece]
        segment = byte_to_segment[start]
        self._edges = np.stack((start, piece, score, segment), axis=1)
        self._ends = end
        self._arriving = lengths_to_offsets(np.bincount(end, minlength=len(data) + 1))

        # Vectorize across segments: each starts at score 0, and edges are batched by end offset within their segment.
        depth = end - self._bounds[segment]
        source = np.where(start == self._bounds[segment], 0, start)
        order = np.argsort(depth, kind="stable")
        self._forward = np.full(len(data) + 1, _UNREACHABLE_SCORE)
        self._forward[0] = 0
        for layer_start, layer_end in itertools.pairwise(
            lengths_to_offsets(np.bincount(depth))
        ):
            layer = order[layer_start:layer_end]
            np.maximum.at(
                self._forward, end[layer], self._forward[source[layer]] + score[layer]
            )
        self._forward[1:] += lengths_to_offsets(self._forward[self._bounds[1:]])[
            byte_to_segment
        ]

    def best_cuts(self) -> pa.StructArray:
        """Return each segment's best segmentation: its ``ids``, ``score`` and ``margin`` over the second best.

        Ties are broken in favor of the path with the longest final piece.
        """
        start, piece, score, segment = self._edges.T
        slack = self._forward[self._ends] - self._forward[start] - score
        best_edge = np.full(len(self._forward), len(slack))
        np.minimum.at(best_edge, self._ends[slack == 0], np.flatnonzero(slack == 0))

        on_path = np.zeros(len(self._forward), bool)
        position = self._bounds[1:]
        goal = self._bounds[:-1]
        while len(position):
            on_path[position] = True
            position = start[best_edge[position]]
            position, goal = position[position > goal], goal[position > goal]

        # Traced backward, every alternative path diverges through an incoming edge of a node on the best path.
        is_alternative = on_path[self._ends] & (
            best_edge[self._ends] != np.arange(len(slack))
        )
        margin = np.full(len(self._bounds) - 1, NO_ALTERNATIVE_MARGIN)
        np.minimum.at(margin, segment[is_alternative], slack[is_alternative])
        ids = to_list_array(
            piece[best_edge[on_path]].astype(np.int32), np.cumsum(on_path)[self._bounds]
        )
        columns = [ids, np.diff(self._forward[self._bounds]), margin.astype(np.int32)]
        return pa.StructArray.from_arrays(columns, type=BEST_SEGMENTATION_TYPE)

    def best_paths(
        self, start_segment: int, end_segment: int, n_best: int
    ) -> Iterator[tuple[int, dict[int, list[int]]]]:
        """Yield up to ``n_best`` paths through ``[start_segment, end_segment)`` as (score, ids by segment) pairs."""
        goal = int(self._bounds[start_segment])
        tiebreaker = itertools.count()
        agenda = [(0, int(self._bounds[end_segment]), next(tiebreaker), 0, None)]
        while agenda:
            _, position, _, suffix_score, path = agenda.pop(0)
            if position == goal:
                n_best -= 1
                yield suffix_score, _group_ids_by_segment(path)
                continue
            incoming_edges = self._edges[
                self._arriving.item(position) : self._arriving.item(position + 1)
            ]
            for start, piece, score, segment in incoming_edges.tolist():
                total_score = self._forward.item(start) + score + suffix_score
                agenda.append(
                    (
                        -total_score,
                        start,
                        next(tiebreaker),
                        score + suffix_score,
                        (segment, piece, path),
                    )
                )
            # The heuristic is exact, so the agenda can be pruned to the number of paths still needed.
            agenda.sort()
            del agenda[n_best:]


def _group_ids_by_segment(path: tuple | None) -> dict[int, list[int]]:
    ids_by_segment = defaultdict(list)
    while path:
        segment, piece, path = path
        ids_by_segment[segment].append(piece)
    return ids_by_segment


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_byte(piece_id):
        return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
    if processor.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    if processor.is_control(piece_id) or processor.is_unused(piece_id):
        return b""
    return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()


def _log_probabilities(
    processor: SentencePieceProcessor, regular_ids: list[int]
) -> np.ndarray:
    """Return the fixed-point log probability of each id. Byte pieces get the score of the rarest regular piece."""
    regular_scores = np.array(
        [processor.get_score(piece_id) for piece_id in regular_ids]
    )
    if (regular_scores == np.rint(regular_scores)).all():
        zipf = 1 / np.arange(1, len(regular_scores) + 1)
        regular_scores = np.log(zipf / zipf.sum())
    scores = np.full(processor.get_piece_size(), regular_scores.min())
    scores[regular_ids] = regular_scores
    return np.rint(scores / SCORE_UNIT).astype(np.int64)
