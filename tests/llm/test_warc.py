"""Tests for WARC archives and the capture index. All pages are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, lit

from rowsmith.llm.capture_index import (
    get_capture_history,
    index_archives,
    merge_runs,
    url_key,
)
from rowsmith.llm.warc import iter_captures, read_archives, write_archives
from tests.helpers import assert_same_rows, make_df, to_records, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"


def read_archive_bytes(archive_uri):
    return Path(archive_uri.removeprefix("file:")).read_bytes()


def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, no_broadcast
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random.Random(1).randbytes(10**6).hex()
    cases = [
        (1, "http://a.org/1", large_html, "revisit", 3),
        (1, "http://a.org/1", large_html, "revisit", 3),
        (3, "http://a.org/3", large_html, "response", None),
        (None, "http://a.org/no-id", large_html, "revisit", 3),
        (4, "http://a.org/\r\nWARC-Type: revisit", small_html, "response", None),
        (5, None, small_html, "response", None),
        (6, "", None, "response", None),
        (7, "http://[", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
        (8, "http://a.org/é", huge_html, "response", None),
    ]
    pages_df = make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    archives = write_archives(pages_df.withColumns({"digest": lit(1), "page": lit(2)}))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]

    def build_expected_row(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            sha1(payload).hexdigest(),
            stored_payload,
        )

    assert_same_rows(
        read_archives(archives).select(columns),
        [build_expected_row(*case) for case in cases],
    )


def test_index_is_sorted_and_has_correct_record_offsets(spark, tmp_path):
    rng = random.Random(2)
    urls = [
        f"http://h{rng.randrange(40)}.org/" if i % 3 else "http://hot.org"
        for i in range(900)
    ]
    timestamps = [datetime(2024, 1, rng.randint(1, 28), 23, tzinfo=UTC) for _ in urls]
    rows = [(i, urls[i], f"page {i}", timestamps[i]) for i in range(900)]
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, at timestamp")
    archives = write_archives(
        pages_df, str(tmp_path / "with space"), "at", archive_bytes=20_000
    )
    index_df = index_archives(archives, captures_per_task=50)

    captures = to_records(index_df.orderBy("position"))
    sort_keys = [(capture["url_key"], capture["timestamp"]) for capture in captures]
    assert sort_keys == sorted(
        (url_key(url), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")
        for _, url, _, timestamp in rows
    )
    for capture in captures:
        gzip_member = read_archive_bytes(capture["archive"])[capture["offset"] :][
            : capture["length"]
        ]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\npage {capture['page_id']}\r\n\r\n".encode())
    assert get_capture_history(index_df, "https://WWW.hot.org:443/#top").count() == 300
    assert (
        max(count for _, count in rows_of(index_df.groupBy(input_file_name()).count()))
        < 100
    )


def test_empty_input_returns_empty_index(spark):
    assert index_archives(write_archives(make_df(spark, [], PAGES_SCHEMA))).count() == 0


def test_corrupt_archive_raises_error(tmp_path):
    # Simulated corruption: a record shorter than its Content-Length, and a truncated file.
    gzip_member = gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    for content in (gzip_member, gzip_member[:-5]):
        (tmp_path / "a.warc.gz").write_bytes(content)
        with pytest.raises(ValueError, match="offset 0"):
            list(iter_captures(str(tmp_path / "a.warc.gz")))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("http://www.a.org/B?y&x#z", "org,a)/b?x&y"),
        ("https://user@sub.a.org:8080", "org,a,sub:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))
