"""Build an index of web archive captures, ordered by URL key and timestamp, using an external merge sort.

Each capture is one index line, ``key time {fields}``, compared bytewise. Tasks sort their input into bounded runs.
Sampled splitters divide the key space into roughly equal range partitions, which may split a single URL's history.
Each partition then merges its slice of every run with a loser tree.

Runs are shuffled in small blocks. The merge needs a run's next block right after emitting the preceding line, so
blocks are ordered by that line using Spark's sort, which can spill. The merge holds only one block per run in memory.

Ties on key and timestamp are broken by the remaining fields, compared as text. Empty input produces no rows.

See Knuth, "The Art of Computer Programming", volume 3, sections 5.4.1 and 5.4.6.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.llm.text import ascii_lower
from scoreloom.llm.warc import CAPTURE_SCHEMA
from scoreloom.session import get_shuffle_partitions
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

MAX_PARTITIONS = 20_000

_SAMPLES_PER_PARTITION = 20
_SPLITTER_BYTES = 1024
_LINES_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``."""
    origin_pattern = r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)"
    pattern = rf"^(?:{origin_pattern})?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(ascii_lower(url), pattern, group) for group in range(1, 5)
    )
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    path_and_query = F.concat_ws(
        "?", F.coalesce(F.nullif(path, F.lit("")), F.lit("/")), sorted_query
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        path_and_query,
    )


def build_capture_index(
    captures: DataFrame, *, run_lines: int = 100_000, block_lines: int = 128
) -> DataFrame:
    """Add ``url_key`` to the output of ``read_archives`` and sort ascending by that key and ``captured_at``.

    ``(part, position)`` defines the global order. ``part`` is the Spark partition ID, so output files keep that order.
    """
    spark = captures.sparkSession
    ship_library(spark)
    timestamp = F.replace(F.col("captured_at").cast("string"), F.lit(" "), F.lit("T"))
    fields = F.to_json(F.struct(*StructType.fromDDL(CAPTURE_SCHEMA).names))
    lines = captures.select(
        F.concat_ws(" ", url_key(F.col("url")), timestamp, fields)
        .cast("binary")
        .alias("line")
    )
    lines = stored(lines, "capture-lines")
    splitters = _sample_splitters(
        lines, min(get_shuffle_partitions(spark), MAX_PARTITIONS)
    )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _chunks(
            (line for batch in batches for line in batch["line"].to_pylist()), run_lines
        ):
            yield pa.RecordBatch.from_pylist(
                list(_split_run_into_blocks(sorted(run), splitters, block_lines))
            )

    blocks = lines.mapInArrow(
        sort_runs,
        "part bigint, after binary, run string, is_last boolean, lines array<binary>",
    )
    partitioned_blocks = blocks.repartitionById(
        len(splitters) + 1, F.col("part").cast("int")
    )
    sorted_blocks = partitioned_blocks.sortWithinPartitions("part", "after", "run")
    merged = sorted_blocks.mapInArrow(
        _merge_partitions, "part bigint, position bigint, line binary"
    )
    line_fields = F.split(F.col("line").cast("string"), " ", 3)
    return merged.select(
        line_fields[0].alias("url_key"),
        line_fields[1].cast("timestamp_ntz").alias("captured_at"),
        F.inline(F.array(F.from_json(line_fields[2], CAPTURE_SCHEMA))),
        "part",
        "position",
    )


def merge_runs(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Perform a stable k-way merge of sorted runs. On ties, lines from earlier runs come first.

    Uses a loser tree, where each internal node stores the loser of its comparison. Advancing the winning run only
    updates its leaf-to-root path, with one comparison per level.
    """

    def read_next_entry(run_index: int) -> tuple[bool, bytes, int]:
        line = next(runs[run_index], None)
        return line is None, line or b"", run_index

    if not runs:
        return
    winners = [None] * len(runs) + [
        read_next_entry(run_index) for run_index in range(len(runs))
    ]
    losers = [None] * len(runs)
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run_index = winners[1]
    while not exhausted:
        yield line
        winner = read_next_entry(run_index)
        node = (len(runs) + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, line, run_index = winner


def _sample_splitters(lines: DataFrame, num_partitions: int) -> list[bytes]:
    """Sample boundaries for up to roughly ``num_partitions`` even ranges. They affect partitioning, not sort order."""
    sample_interval = max(
        math.ceil(lines.count() / (num_partitions * _SAMPLES_PER_PARTITION)), 1
    )
    sample = lines.where(F.pmod(F.xxhash64("line"), sample_interval) == 0).select(
        F.substring("line", 1, _SPLITTER_BYTES)
    )
    return sorted(set(sample.toArrow().column(0).to_pylist()))[
        _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
    ]


def _split_run_into_blocks(
    run: list[bytes], splitters: list[bytes], block_lines: int
) -> Iterator[dict[str, Any]]:
    """Split a sorted run into blocks. ``after`` is the run's preceding line in the same partition, or empty if none."""
    run_id, partition_start = uuid.uuid4().hex, 0
    while partition_start < len(run):
        partition_id = bisect_right(splitters, run[partition_start])
        partition_end = (
            bisect_left(run, splitters[partition_id])
            if partition_id < len(splitters)
            else len(run)
        )
        for start in range(partition_start, partition_end, block_lines):
            stop = min(start + block_lines, partition_end)
            prev_line = run[start - 1] if start > partition_start else b""
            yield {
                "part": partition_id,
                "after": prev_line,
                "run": run_id,
                "is_last": stop == partition_end,
                "lines": run[start:stop],
            }
        partition_start = partition_end


def _merge_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_blocks = (
        block.as_py() for batch in batches for block in batch.to_struct_array()
    )
    for partition_id, blocks in groupby(input_blocks, itemgetter("part")):
        for indexed_lines in _chunks(
            enumerate(merge_runs(_open_runs(blocks))), _LINES_PER_BATCH
        ):
            positions, lines = zip(*indexed_lines)
            yield pa.record_batch(
                {
                    "part": [partition_id] * len(lines),
                    "position": positions,
                    "line": lines,
                }
            )


def _open_runs(blocks: Iterator[dict[str, Any]]) -> list[Iterator[bytes]]:
    """Create one reader per run. They share an iterator whose next block always belongs to the requesting reader."""

    def read_run(block: dict[str, Any]) -> Iterator[bytes]:
        yield from block["lines"]
        while not block["is_last"]:
            block = next(remaining_blocks)
            yield from block["lines"]

    readers, remaining_blocks = [], blocks
    for block in blocks:
        if block["after"]:
            remaining_blocks = chain([block], blocks)
            break
        readers.append(read_run(block))
    return readers


def _chunks(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk
