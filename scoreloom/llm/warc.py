"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

Each task writes its pages to ``.warc.gz`` files, one gzip member per record, so any record can be read by offset. Among
pages with the same payload, the one with the smallest id is written as a ``response`` and the others as ``revisit``
records that refer to it. Finding duplicates shuffles digests rather than payloads, and skewed digests are salted.

Null HTML becomes an empty payload, and payloads of any length or content are preserved byte for byte. A null URL is
recorded as ``about:blank``, and characters that are invalid in a header are percent-encoded. Every input row produces a
record. Rows that share their payload's smallest id are all written as responses, as are rows with a null id. Empty
input produces no archives.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.errors import ValidationError
from scoreloom.llm.task_files import (
    commit_manifest,
    new_file_name,
    open_file,
    read_manifest,
    write_file,
)
from scoreloom.llm.text import split_batches_by_bytes
from scoreloom.operators.joins import lookup_join
from scoreloom.session import get_shuffle_partitions
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, "
    "archive string, offset bigint, length bigint"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 14
_RECORDS_PER_BATCH = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    ``captured_at`` is each page's capture time in UTC, without a time zone. It defaults to the Unix epoch when null or
    omitted. Payloads under ``min_revisit_bytes`` are never deduplicated, since a revisit record would be no smaller.
    """
    ship_library(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    timestamps = [
        F.lit(timestamp).cast("timestamp_ntz")
        for timestamp in (captured_at, "1970-01-01")
    ]
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        F.coalesce(*timestamps).alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = captures.where(
        (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    ).groupBy("digest")
    originals = by_digest.agg(
        F.min(F.struct("page_id", "url", "date")).alias("first"),
        F.count("*").alias("copies"),
    )
    joined_df = lookup_join(
        captures, originals.where(F.col("copies") > 1).drop("copies"), ["digest"]
    )
    records = joined_df.withColumn(
        "first", F.when(F.col("first.page_id") < F.col("page_id"), F.col("first"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for index, members in enumerate(
            _batch_by_bytes(map(_build_gzip_member, rows), archive_bytes)
        ):
            name = new_file_name(index, ".warc.gz")
            content = b"".join(members)
            write_file(folder, name, content)
            yield pa.RecordBatch.from_pylist(
                [{"archive": name, "n_records": len(members), "n_bytes": len(content)}]
            )

    return commit_manifest(
        records.mapInArrow(
            write_partition, "archive string, n_records bigint, n_bytes bigint"
        ),
        folder,
    )


def read_archives(
    spark: SparkSession, folder: str, *, with_payloads: bool = False
) -> DataFrame:
    """Read all records in ``folder`` as ``CAPTURE_SCHEMA`` plus ``captured_at`` and an optional response ``payload``.

    The size and digest describe the full payload, even for revisit records. They are recomputed for responses, and a
    corrupt or truncated archive fails the job.
    """
    ship_library(spark)
    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    ddl = f"{CAPTURE_SCHEMA}, captured_at timestamp_ntz" + (
        ", payload binary" if with_payloads else ""
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(folder, entry["archive"]) as file:
                content = file.read()
            if len(content) != entry["n_bytes"]:
                raise ValidationError(
                    f"{entry['archive']} hasn't the length that it was written with"
                )
            captures = (
                capture | {"archive": entry["archive"]}
                for capture in parse_archive(content)
            )
            while batch_rows := list(islice(captures, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return manifest_df.mapInArrow(read_partition, ddl)


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every record, resolving revisits to their response's payload."""
    captures = read_archives(spark, folder, with_payloads=True)
    responses = captures.where(F.col("record_type") == "response").select(
        "page_id", "url", "payload_digest", "payload"
    )
    revisits = read_archives(spark, folder).where(F.col("record_type") == "revisit")
    revisits = stored(revisits.select("page_id", "url", "payload_digest"), "revisits")
    originals = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    payloads = originals.select("payload_digest", "payload").distinct()
    pages = responses.unionByName(lookup_join(revisits, payloads, ["payload_digest"]))
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def parse_archive(content: bytes) -> Iterator[dict[str, Any]]:
    """Parse captures from consecutive gzip members, such as a whole archive or the byte range of an index entry."""
    offset, view = 0, memoryview(content)
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        while not decompressor.eof:
            chunk = view[end : end + _READ_BYTES]
            if not chunk:
                raise ValidationError(f"the record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield _parse_capture(b"".join(parts)) | {
            "offset": offset,
            "length": end - offset,
        }
        offset = end


def _build_gzip_member(row: dict[str, Any]) -> bytes:
    original, payload = row["first"], row["payload"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, row["digest"]),
        "WARC-Date": f"{row['date'].isoformat()}Z",
        "WARC-Target-URI": _quote_url(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _quote_url(original["url"]),
            "WARC-Refers-To-Date": f"{original['date'].isoformat()}Z",
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def _parse_capture(record: bytes) -> dict[str, Any]:
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValidationError(
            f"the payload of {warc_headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
        "captured_at": datetime.fromisoformat(
            warc_headers["WARC-Date"].removesuffix("Z")
        ),
        "payload": None if is_revisit else payload,
    }


def _format_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _record_id(page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a response that is written independently."""
    name = f"{page['page_id']} {page['date']} {digest} {_quote_url(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _quote_url(url: bytes) -> str:
    return quote(url, safe=string.punctuation)


def _batch_by_bytes(members: Iterable[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for member in members:
        if batch and batch_bytes + len(member) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(member)
        batch_bytes += len(member)
    if batch:
        yield batch
