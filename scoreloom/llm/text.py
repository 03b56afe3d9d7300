"""Text helpers for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COUNT_BATCH_BYTES = 1 << 18


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the word count, or 0 for null. Counting word starts is much cheaper than extracting the words."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _COUNT_BATCH_BYTES
        )
        return pa.array(
            [n_words for batch in batches for n_words in _word_counts(batch["text"])],
            pa.int64(),
        )

    return count(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it. Null text is treated as empty."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_offsets(word_lists)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's offsets into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and each value's offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds at most ``max_bytes`` of a text column, plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        start_rows = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*start_rows, batch.num_rows]):
            yield batch.slice(start, end - start)


def _word_counts(texts: pa.Array) -> list[int]:
    data, offsets = flatten_bytes(texts.cast(pa.binary()))
    is_whitespace = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_boundary = np.concatenate(([True], is_whitespace))
    is_boundary[offsets] = True
    is_word_start = is_boundary[:-1] & ~is_whitespace
    return [
        np.count_nonzero(is_word_start[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
