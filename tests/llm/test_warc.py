"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from scoreloom.errors import ValidationError
from scoreloom.llm.capture_index import build_capture_index, merge_runs, url_key
from scoreloom.llm.warc import (
    parse_archive,
    read_archives,
    restore_pages,
    write_archives,
)
from tests.helpers import evaluate_expression, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string, fetched timestamp_ntz"


def generate_pages() -> list[tuple]:
    rng = random.Random(0)
    start = datetime(2025, 3, 9, 2, 30)
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 49 + "x",
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5,
    ]
    urls = ["http://example.com/hot"] * 4 + [
        "https://www.example.com/hot",
        "http://b.example.org/?z=1&a=2",
        "",
        None,
    ]
    pages = [
        (
            page_id,
            rng.choice(urls),
            rng.choice(bodies),
            start + timedelta(seconds=rng.randrange(40) / 4),
        )
        for page_id in rng.sample(range(-100, 200), 300)
    ]
    edge_cases = [
        (500, "http://x.test/a b\r\nWARC-Type: é", generate_text(1, 200_000), None),
        (None, None, "é" * 50, None),
    ]
    return [
        *pages,
        *edge_cases,
        *[(600, "http://example.com/twice", "y" * 200, start)] * 2,
    ]


PAGES = generate_pages()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    archive_dir = tmp_path_factory.mktemp("archives")
    pages_df = create_df(spark, SCHEMA, PAGES).coalesce(2)
    pages_df = with_conflicting_columns(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
        "payload",
        "digest",
        "first",
        "date",
    )
    write_archives(pages_df, str(archive_dir), F.col("fetched"), archive_bytes=10_000)
    return archive_dir


@pytest.fixture(scope="module")
def histories(spark, folder):
    return build_capture_index(
        read_archives(spark, str(folder)), run_lines=30, block_lines=2
    ).collect()


def test_large_duplicate_payloads_are_written_as_revisit_records(histories):
    expected = Counter()
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            page[0] for page in PAGES if page[2] == html and page[0] is not None
        )
        refers_to = (
            canonical_id
            if len(payload) >= 100 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        ] += 1
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    actual = Counter(tuple(row[name] for name in columns) for row in histories)
    assert actual == expected


def test_every_page_is_restored_exactly(spark, folder):
    restored = restore_pages(spark, str(folder)).select("page_id", "html").collect()
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html, _ in PAGES
    )


def test_capture_index_is_globally_sorted_and_hot_url_spans_partitions(histories):
    assert histories == sorted(histories, key=lambda row: (row.part, row.position))
    sort_keys = [(row.url_key, row.captured_at) for row in histories]
    assert sort_keys == sorted(sort_keys)
    assert Counter(row.captured_at for row in histories) == Counter(
        page[3] or datetime(1970, 1, 1) for page in PAGES
    )
    assert len({row.part for row in histories if row.url_key == "com,example)/hot"}) > 2


def test_index_entry_points_to_one_well_formed_record(histories, folder):
    record_ids = set()
    for row in sorted(histories, key=lambda row: row.record_type):
        record = gzip.decompress(
            (folder / row.archive).read_bytes()[row.offset : row.offset + row.length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(fields), fields["WARC-Type"]) == (
            "WARC/1.1",
            len(lines),
            row.record_type,
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        assert row.record_type == "response" or fields["WARC-Refers-To"] in record_ids


def test_rejects_truncated_or_corrupted_records(histories, folder):
    row = next(row for row in histories if row.page_id == 600)
    gzip_member = (folder / row.archive).read_bytes()[
        row.offset : row.offset + row.length
    ]
    # Simulate a truncated record and a modified payload.
    for corrupted in (
        gzip_member[:-3],
        gzip.compress(gzip.decompress(gzip_member).replace(b"yyy", b"yzy")),
    ):
        with pytest.raises(ValidationError):
            list(parse_archive(corrupted))


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://WWW.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "about:blank": ")about:blank",
        "": ")/",
    }
    assert evaluate_expression(
        spark, url_key(F.col("x")), "string", list(expected_keys)
    ) == list(expected_keys.values())


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_df(spark, SCHEMA, []), str(tmp_path)).isEmpty()
    assert build_capture_index(read_archives(spark, str(tmp_path))).isEmpty()
