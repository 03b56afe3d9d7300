"""Read and write a corpus as range-coded files of token ids, in ascending ``doc_id`` order.

Spark range-partitions and sorts the documents. Each task tokenizes its partition and writes files of bounded size,
which are decoded in parallel on read. The file layout is little-endian:

    header       magic number, vocabulary size, document count, block count
    documents    per document: doc_id, non-null flag, token count
    blocks       per block: byte length, CRC-32 of the encoded bytes, CRC-32 of the token ids
    checksum     CRC-32 of all of the above
    payload      the encoded blocks, each independently decodable

Null text is treated as an empty string and written as just the end id. Documents are never truncated or split across
files. Null document ids sort first. Rows with duplicate ids are all written, ordered deterministically by text hash.
Empty input produces no files.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreloom.errors import ValidationError
from scoreloom.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from scoreloom.llm.task_files import (
    commit_manifest,
    new_file_name,
    open_file,
    read_manifest,
    write_file,
)
from scoreloom.llm.text import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    list_offsets,
    split_batches_by_bytes,
    split_words,
)
from scoreloom.llm.word_cache import WordCache
from scoreloom.operators.running import RunningAggregate, add_running_aggregates
from scoreloom.session import get_shuffle_partitions
from scoreloom.shipping import ship_library

# Maximum token ids per vectorized range coder call. Larger chunks are faster but use more memory.
MAX_IDS_PER_CHUNK = 2000 * BLOCK_IDS

_BATCH_BYTES = 6 << 20
_PHRASE_WORDS = 64
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in '.,;:!?")' for byte in range(256))

_MAGIC = b"TOKRANG1"
_HEADER = struct.Struct("<8sIII")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_BLOCK_DTYPE = np.dtype([("n_bytes", "<u4"), ("bytes_crc", "<u4"), ("ids_crc", "<u4")])
_IDS_TYPE = pa.list_(pa.int32())


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    *,
    word_by_word: bool = False,
    ids_per_file: int = MAX_IDS_PER_CHUNK,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the token files and return their manifest.

    ``tokenizer_path`` is a driver-local ``tokenizers`` file. Set ``word_by_word`` only if the tokenizer discards
    whitespace and uses no context across it, or between a letter and trailing punctuation such as a full stop or comma.
    Each distinct word is then encoded once and cached, with identical output.
    """
    ship_library(documents.sparkSession)
    definition = Path(tokenizer_path).read_bytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition, word_by_word)
        encoded_tables = (
            pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "ids": encoder.encode(batch["text"], end_id),
                }
            )
            for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES)
        )
        for file_index, table in enumerate(
            _batch_by_token_count(encoded_tables, ids_per_file)
        ):
            ids = table["ids"].combine_chunks()
            file_name = new_file_name(file_index, ".tok")
            content = pack_file(
                table["doc_id"].combine_chunks(),
                ids,
                max(encoder.vocabulary, end_id + 1),
            )
            write_file(directory, file_name, content)
            entry = {
                "file": file_name,
                "n_documents": len(ids),
                "n_tokens": len(ids.flatten()),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_df = texts.orderBy("doc_id", F.xxhash64("text"))
    files_df = sorted_df.mapInArrow(
        write_partition,
        "file string, n_documents bigint, n_tokens bigint, n_bytes bigint",
    )
    return commit_manifest(files_df, directory)


def read_token_files(
    spark: SparkSession, directory: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode all files into rows of ``doc_id``, corpus offset ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum covers the decoded ids as little-endian 32-bit integers. A corrupt file fails the job.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(directory, entry["file"]) as file:
                doc_ids, ids = unpack_file(file.read())
            offsets, flat_ids = list_offsets(ids), ids.flatten().to_numpy()
            columns = {
                "doc_id": doc_ids,
                "start": offsets[:-1] + (entry["end"] - entry["n_tokens"]),
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    _ids_crc(flat_ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(columns | {"ids": ids} if with_ids else columns)

    files_df = add_running_aggregates(
        read_manifest(spark, directory),
        [],
        ["file"],
        {"end": RunningAggregate(F.sum, F.col("n_tokens"))},
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return files_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def pack_file(doc_ids: pa.Array, ids: pa.ListArray, vocab_size: int) -> bytes:
    """Serialize documents to the token file format."""
    documents = np.empty(len(ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["n_ids"] = np.diff(list_offsets(ids))
    flat_ids = ids.flatten().to_numpy()
    payloads = [
        data
        for chunk in _parts(flat_ids, MAX_IDS_PER_CHUNK)
        for data in encode_blocks(chunk, vocab_size)
    ]
    blocks = [
        (len(data), zlib.crc32(data), _ids_crc(block))
        for data, block in zip(payloads, _parts(flat_ids, BLOCK_IDS))
    ]
    metadata = _HEADER.pack(_MAGIC, vocab_size, len(ids), len(payloads))
    metadata += documents.tobytes() + np.array(blocks, _BLOCK_DTYPE).tobytes()
    return b"".join([metadata, _CHECKSUM.pack(zlib.crc32(metadata)), *payloads])


def unpack_file(content: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Validate and deserialize a token file, returning each document's ``doc_id`` and token ids."""
    _require(
        content.startswith(_MAGIC) and len(content) >= _HEADER.size,
        "it isn't a token file",
    )
    _, vocab_size, n_documents, n_blocks = _HEADER.unpack_from(content)
    blocks_offset = _HEADER.size + n_documents * _DOCUMENT_DTYPE.itemsize
    crc_offset = blocks_offset + n_blocks * _BLOCK_DTYPE.itemsize
    data_offset = crc_offset + _CHECKSUM.size
    _require(
        content[crc_offset:data_offset]
        == _CHECKSUM.pack(zlib.crc32(content[:crc_offset])),
        "its head is damaged",
    )
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    blocks = np.frombuffer(content, _BLOCK_DTYPE, n_blocks, blocks_offset)

    payloads = [
        content[start:end]
        for start, end in pairwise(data_offset + lengths_to_offsets(blocks["n_bytes"]))
    ]
    _require(
        list(map(zlib.crc32, payloads)) == blocks["bytes_crc"].tolist(),
        "a block is damaged",
    )
    offsets = lengths_to_offsets(documents["n_ids"])
    flat_ids = np.empty(offsets[-1], np.int32)
    for chunk, encoded in zip(
        _parts(flat_ids, MAX_IDS_PER_CHUNK),
        _parts(payloads, MAX_IDS_PER_CHUNK // BLOCK_IDS),
    ):
        chunk[:] = decode_blocks(encoded, len(chunk), vocab_size)
    _require(
        list(map(_ids_crc, _parts(flat_ids, BLOCK_IDS))) == blocks["ids_crc"].tolist(),
        "a block decodes to other ids",
    )
    return pa.array(
        documents["doc_id"].copy(), mask=~documents["has_id"]
    ), to_list_array(flat_ids, offsets)


class _Encoder:
    """A tokenizer wrapper that is cached per Python worker and reused across tasks."""

    def __init__(self, definition: bytes, word_by_word: bool) -> None:
        # Each task has a single core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._words = WordCache(self._word_ids, _IDS_TYPE) if word_by_word else None
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.vocabulary = max(vocab.values()) + 1
        self._ends_word = np.zeros(self.vocabulary, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Tokenize each text and append ``end_id``."""
        if self._words is None:
            ids = self._ids(texts)
            offsets = list_offsets(ids)
        else:
            words, word_offsets = split_words(_separate_punctuation(texts))
            ids = self._words.lookup(words)
            offsets = list_offsets(ids)[word_offsets]
        return to_list_array(
            np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, batching alphabetic ones into phrases for speed if end-of-word suffixes can separate them."""
        words = words.cast(pa.string())
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        phrases = pc.binary_join(
            to_list_array(
                alpha_words,
                np.r_[0 : len(alpha_words) : _PHRASE_WORDS, len(alpha_words)],
            ),
            " ",
        )
        flat_ids = self._ids(phrases).flatten().to_numpy()
        word_ends = np.flatnonzero(self._ends_word[flat_ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._ids(words)
        all_ids = pa.concat_arrays(
            [
                to_list_array(flat_ids, np.r_[0, word_ends]),
                self._ids(words.filter(~is_alpha)),
            ]
        )
        return all_ids.take(np.argsort(np.argsort(~is_alpha, kind="stable")))

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, word_by_word: bool) -> _Encoder:
    return _Encoder(definition, word_by_word)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation, so that "end" and "end." share a cache entry."""
    data, offsets = flatten_bytes(texts.cast(pa.string()))
    before_punct = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    )
    splits = before_punct[np.frombuffer(_IS_LETTER, bool)[data[before_punct]]] + 1
    new_offsets = (offsets + splits.searchsorted(offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(new_offsets),
        pa.py_buffer(np.insert(data, splits, ord(" "))),
    )


def _batch_by_token_count(
    tables: Iterable[pa.Table], max_ids: int
) -> Iterator[pa.Table]:
    """Rebatch documents into tables of at most ``max_ids`` tokens. An oversized document gets its own table."""
    buffer = pa.schema({"doc_id": pa.int64(), "ids": _IDS_TYPE}).empty_table()
    for table in tables:
        buffer = pa.concat_tables([buffer, table])
        while (offsets := list_offsets(buffer["ids"]))[-1] > max_ids:
            n_rows = max(offsets.searchsorted(max_ids, side="right") - 1, 1)
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer.num_rows:
        yield buffer


def _parts(values: np.ndarray | list, size: int) -> list:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _ids_crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValidationError(f"can't read a token file: {message}")
