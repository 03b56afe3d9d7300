"""A context-mixing range coder that compresses token ids in independent blocks.

An id's probability is a weighted sum of three models. Order 0 uses the id's frequency in the block so far, reserving
probability mass for unseen ids. Orders 1 and 2 predict the id that last followed the same one- or two-id context, with
a confidence based on recent accuracy. Order 2 is weighted by its confidence, order 1 by its confidence times the
remaining weight, and order 0 gets the remainder.

Coding is sequential within a block, so it is vectorized across blocks, with a few array operations per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from scoreloom.llm.text import lengths_to_offsets

BLOCK_IDS = 4096
MAX_VOCABULARY = 1 << 20

# _BASE is the total frequency available to order 0. Mixing scales it by weights that sum to 1 << _WEIGHT_BITS.
_BASE_BITS = 22
_BASE = 1 << _BASE_BITS
_WEIGHT_BITS = 8
_TOTAL_BITS = np.uint64(_BASE_BITS + _WEIGHT_BITS)

# Weights are learned with _WEIGHT_BITS extra bits of precision, and capped so that order 0 keeps a nonzero weight.
_MAX_WEIGHT = np.int32(254 << _WEIGHT_BITS)
_LEARNING_SHIFT = 4

# Order-0 frequencies are rebuilt at these increasingly spaced steps, which also reset the order-1 and order-2 tables.
_RECOUNT_STEPS = (0, 64, 256, 768, 2048)

_SLOT_BITS = 8
_CHECK_MASK = np.uint32((1 << 32) - _BASE)
_CONTEXT_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max


def encode_blocks(ids: np.ndarray, vocab_size: int) -> list[bytes]:
    """Encode ids in blocks of ``BLOCK_IDS``. Ids must be below ``vocab_size``. Memory grows with the block count."""
    if not len(ids):
        return []
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_steps = min(len(ids), BLOCK_IDS)
    blocks = np.pad(
        ids.astype(np.uint32), (0, -len(ids) % n_steps), mode="edge"
    ).reshape(-1, n_steps)
    model = _ContextMixer(len(blocks))
    shape = (n_steps, len(blocks))
    low, width = np.zeros(len(blocks), np.uint64), np.full(
        len(blocks), _FULL_RANGE, np.uint64
    )
    high_words = np.empty(shape, np.uint32)
    emit_mask = np.empty(shape, bool)
    carry_mask = np.empty(shape, bool)
    for start, end in _recount_intervals(n_steps):
        model.forget_contexts()
        entries = _FrequencyModel(blocks[:, :start], vocab_size).entries(
            blocks[:, start:end]
        )
        for step, entry in enumerate(entries, start):
            model.predict()
            cum_freq, freq = model.observe(entry)
            width >>= _TOTAL_BITS
            cum_freq *= width
            low += cum_freq
            width *= freq
            np.less(low, cum_freq, out=carry_mask[step])
            high_words[step] = low >> _WORD_BITS
            shift = np.less(width, _WORD, out=emit_mask[step]) * _WORD_BITS
            low <<= shift
            width <<= shift
    return [
        _finalize_block(*state)
        for state in zip(
            _iter_columns(high_words),
            _iter_columns(emit_mask),
            _iter_columns(carry_mask),
            low.tolist(),
        )
    ]


def decode_blocks(blocks: Sequence[bytes], n_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the first ``n_ids`` token ids from consecutive encoded blocks."""
    if not n_ids:
        return np.empty(0, np.int32)
    decoded = np.empty((min(n_ids, BLOCK_IDS), len(blocks)), np.uint32)
    model = _ContextMixer(len(blocks))
    words = np.frombuffer(b"".join([*blocks, bytes(4)]), ">u4").astype(np.uint32)
    cursor = lengths_to_offsets([len(code) // 4 for code in blocks])[:-1] + 2
    code = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(len(blocks), _FULL_RANGE, np.uint64)
    for start, end in _recount_intervals(len(decoded)):
        model.forget_contexts()
        frequencies = _FrequencyModel(decoded[:start].T, vocab_size)
        for step in range(start, end):
            model.predict()
            width >>= _TOTAL_BITS
            entry = frequencies.find(model.unmix((code // width).astype(np.int32)))
            decoded[step], (cum_freq, freq) = entry >> 2 * _BASE_BITS, model.observe(
                entry
            )
            code -= cum_freq * width
            width *= freq
            to_refill = np.flatnonzero(width < _WORD)
            offsets = cursor[to_refill]
            code[to_refill] = code[to_refill] << _WORD_BITS | words.take(offsets)
            width[to_refill] <<= _WORD_BITS
            cursor[to_refill] = offsets + 1
    return np.concatenate(list(_iter_columns(decoded)))[:n_ids].view(np.int32)


def _recount_intervals(n_steps: int) -> Iterator[tuple[int, int]]:
    return pairwise([*(step for step in _RECOUNT_STEPS if step < n_steps), n_steps])


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each column as a contiguous array, transposing in chunks that fit in the CPU cache."""
    for start in range(0, matrix.shape[1], 64):
        yield from matrix[:, start : start + 64].copy().T.copy()


def _finalize_block(
    high_words: np.ndarray,
    emit_mask: np.ndarray,
    carry_mask: np.ndarray,
    final_low: int,
) -> bytes:
    """Serialize one block's words, propagating each carry into the last word emitted before it."""
    emit_steps = emit_mask.nonzero()[0]
    carries = np.bincount(
        emit_steps.searchsorted(carry_mask.nonzero()[0]) - 1, minlength=len(emit_steps)
    )
    code = sum(
        int.from_bytes(words.astype(">u4").tobytes())
        for words in (high_words[emit_steps], carries)
    )
    return code.to_bytes(4 * len(emit_steps)) + final_low.to_bytes(8)


class _FrequencyModel:
    """Per-block order-0 model: uniform intervals for all ids, followed by count-proportional intervals for seen ids.

    The uniform region's total mass is the Good-Turing estimate of the probability of an unseen id. An *entry* packs an
    id, its interval start and its interval size into one integer.
    """

    def __init__(self, history: np.ndarray, vocab_size: int) -> None:
        sorted_ids = (
            history.copy() if history.size else np.zeros((len(history), 1), np.uint32)
        )
        sorted_ids.sort(axis=1)
        n_blocks, n_seen = sorted_ids.shape
        is_run_start = np.ones(sorted_ids.shape, bool)
        np.not_equal(sorted_ids[:, 1:], sorted_ids[:, :-1], out=is_run_start[:, 1:])
        run_starts = np.flatnonzero(is_run_start)
        block = run_starts // n_seen
        self._counts = np.diff(run_starts, append=sorted_ids.size)
        n_singletons = np.bincount(block[self._counts == 1], minlength=n_blocks)

        self._vocabulary = vocab_size
        self._ids = sorted_ids.ravel()[run_starts].astype(np.intp)
        self._unseen_size = np.maximum(
            _BASE * (n_singletons + 1) // ((n_seen + 2) * vocab_size), 1
        ).astype(np.int32)
        self._seen_from = self._unseen_size * np.int32(vocab_size)
        self._count_size = (_BASE - self._seen_from) // np.int32(n_seen)
        self._first_slot = n_seen * np.arange(n_blocks)
        self._own_ids = run_starts.searchsorted(n_seen * np.arange(n_blocks + 1))
        unit = self._count_size[block]
        self._seen = _pack_entry(
            self._ids,
            self._seen_from[block] + (run_starts - n_seen * block) * unit,
            self._counts * unit,
        )
        self._first_unseen, self._next_unseen = _pack_entry(
            0, 0, self._unseen_size
        ), _pack_entry(1, self._unseen_size, 0)

    def entries(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per step, containing the packed entry for each block's id."""
        lookup = np.zeros(self._vocabulary, np.uint64)
        seen_entries = np.empty(blocks.shape, np.uint64)
        for ids, entries, (start, end) in zip(
            blocks, seen_entries, pairwise(self._own_ids.tolist())
        ):
            lookup[self._ids[start:end]] = self._seen[start:end]
            lookup.take(ids, out=entries, mode="clip")
            lookup[self._ids[start:end]] = 0
        # An id's count-based interval starts after its uniform interval, so the maximum selects it when present.
        return (
            np.maximum(seen, self._unseen(ids))
            for seen, ids in zip(_iter_columns(seen_entries), _iter_columns(blocks))
        )

    def find(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the entry whose interval contains ``cum_freq`` for each block."""
        offset = cum_freq - self._seen_from
        seen = self._slots.take(
            self._first_slot
            + (np.maximum(offset, 0) / self._count_size).astype(np.intp)
        )
        return np.where(
            offset >= 0,
            seen,
            self._unseen((cum_freq / self._unseen_size).astype(np.int32)),
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.repeat(self._seen, self._counts)

    def _unseen(self, ids: np.ndarray) -> np.ndarray:
        return ids.astype(np.uint64) * self._next_unseen + self._first_unseen


def _pack_entry(
    token_id: np.ndarray | int, start: np.ndarray | int, size: np.ndarray | int
) -> np.ndarray:
    return (
        np.uint64(token_id) << _BASE_BITS | np.uint64(start)
    ) << _BASE_BITS | np.uint64(size)


class _ContextMixer:
    """Order-1 and order-2 models and weights, mirrored by encoder and decoder. 2D arrays have one row per order."""

    def __init__(self, n_blocks: int) -> None:
        table_ids = np.arange(2 * n_blocks, dtype=np.uint32).reshape(2, -1)
        self._contexts = np.zeros(table_ids.shape, np.uint32)
        self._trust = np.zeros(table_ids.shape, np.int32)
        # One hash table per order and block. Slots pack context check bits (high) and the next id's interval start (low).
        self._followers = np.empty(table_ids.size << _SLOT_BITS, np.uint32)
        self._first_slot = table_ids << _SLOT_BITS

    def forget_contexts(self) -> None:
        """Clear the hash tables, since rebuilding the order-0 model invalidates their interval starts."""
        self._followers.fill(0)

    def predict(self) -> None:
        """Look up each order's prediction and compute its weight. A miss gives the out-of-range start ``_BASE``."""
        self._slot = (self._contexts >> (32 - _SLOT_BITS) | self._first_slot).astype(
            np.intp
        )
        self._check = self._contexts << _SLOT_BITS & _CHECK_MASK
        self._expected = np.minimum(
            self._followers.take(self._slot) ^ self._check, _BASE
        ).view(np.int32)
        self._staked = (self._expected - _BASE) >> 31 & self._trust
        weight = self._staked >> _WEIGHT_BITS
        remaining_weight = (1 << _WEIGHT_BITS) - weight[1]
        self._scale = remaining_weight - np.right_shift(
            weight[0] * remaining_weight, _WEIGHT_BITS, out=weight[0]
        )
        self._boost = weight << _BASE_BITS

    def unmix(self, cum_freq: np.ndarray) -> np.ndarray:
        """Map a cumulative frequency in the mixture to an order-0 cumulative frequency for the same id."""
        starts = self._scale * self._expected
        minus_each = np.maximum(cum_freq - self._boost, np.minimum(starts, cum_freq))
        minus_both = np.maximum(
            cum_freq - self._boost[0] - self._boost[1], np.maximum(starts[0], starts[1])
        )
        return (
            np.minimum(np.minimum(minus_each[0], minus_each[1]), minus_both)
            / self._scale
        ).astype(np.int32)

    def observe(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed entries and return their interval starts and sizes in the mixture."""
        start = (entry >> _BASE_BITS).astype(np.int32) & _BASE - 1
        size = entry.astype(np.int32) & _BASE - 1
        # An arithmetic right shift by 31 gives an all-ones mask where the difference is negative.
        delta = self._expected - start
        before_mask = delta >> 31
        hit_mask = (delta - 1) >> 31 ^ before_mask
        offset = before_mask & self._boost
        hit_boost = hit_mask & self._boost
        cum_freq = self._scale * start + offset[0] + offset[1]
        freq = self._scale * size + hit_boost[0] + hit_boost[1]

        self._trust += ((hit_mask & _MAX_WEIGHT) - self._staked) >> _LEARNING_SHIFT
        start = start.view(np.uint32)
        self._followers[self._slot.ravel()] = (self._check | start).ravel()
        np.multiply(
            self._contexts[0] ^ start, _CONTEXT_MULTIPLIERS[1], out=self._contexts[1]
        )
        np.multiply(start, _CONTEXT_MULTIPLIERS[0], out=self._contexts[0])
        return cum_freq.astype(np.uint64), freq.astype(np.uint64)
