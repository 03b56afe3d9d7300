"""Cache per-word results so that a Python worker avoids recomputing repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.text import split_batches_by_bytes

_CHUNK_BYTES = 1 << 17


class WordCache:
    """Memoizes ``compute`` per word. Exceeding ``max_bytes`` evicts all words except those in the latest lookup."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        max_bytes: int = 64 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], kind)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and caching any misses."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = split_batches_by_bytes(
            [pa.record_batch({"word": misses})], "word", _CHUNK_BYTES
        )
        self._values = pa.concat_arrays(
            [self._values, *[self._compute(chunk["word"]) for chunk in chunks]]
        )
        self._words = pa.concat_arrays([self._words, misses])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = encoded.dictionary, values
        return values.take(encoded.indices)
