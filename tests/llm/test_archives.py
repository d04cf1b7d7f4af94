"""Tests for WARC archives: round trips, revisit records, corrupt files and index ordering."""

import gzip
import hashlib
import io
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncgauge.llm.archives import read_archives, read_manifest, write_archives
from syncgauge.llm.captures import (
    get_capture_history,
    build_capture_index,
    merge_runs,
    run_archived_pages,
    url_key,
)
from syncgauge.llm.warc import Page, build_page_record, read_records
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import make_arrow_table, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGE = Page(7, "http://example.com/a", "2024-01-31T00:00:00Z")


def run_archive_report(spark, folder, rows):
    pq.write_table(make_arrow_table(PAGES_SCHEMA, rows), folder / "pages.parquet")
    return run_archived_pages(spark, str(folder)).drop("url_key", "position")


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(row for run in runs for row in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A/?c=2&b=1#top", "com,example)/a?b=1&c=2"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("About:blank", "about:blank"),
        ("http://[broken", "http://[broken"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_revisit_references_response_and_omits_payload():
    response = gzip.decompress(build_page_record(PAGE, b"payload", None)).decode()
    revisit = gzip.decompress(
        build_page_record(PAGE._replace(page_id=3), b"payload", PAGE)
    ).decode()
    record_id = response.split("WARC-Record-ID: ")[1].split()[0]
    assert response.startswith("WARC/1.1\r\n") and response.endswith(
        "\r\n\r\npayload\r\n\r\n"
    )
    assert f"WARC-Refers-To: {record_id}\r\n" in revisit and "\npayload" not in revisit


def test_truncated_and_altered_records_raise():
    # Both inputs are deliberately corrupted.
    record = build_page_record(PAGE, b"payload", None)
    altered = gzip.compress(gzip.decompress(record).replace(b"\npayload", b"\nPAYLOAD"))
    for corrupted, expected_error in (
        (record[:-9], "cut off"),
        (altered, "does not match"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            list(read_records(io.BytesIO(record + corrupted)))


def test_report_marks_only_large_duplicates_as_revisits(spark, tmp_path):
    forged_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    extra_pages = [
        *EDGE_CASE_TEXTS,
        "x" * 999,
        "é" * 500,
        forged_header,
        prose(100_000, 1),
    ] * 3
    pages = [*read_sample_table("pages")["html"].to_pylist(), *extra_pages]
    urls = [None, "", "http://example.com/ü b\r\nPage-ID: 1"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(pages)]

    expected = []
    last_id_by_html = {html: page_id for page_id, html in enumerate(pages)}
    for page_id, html in enumerate(pages):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1000 and last_id_by_html[html] != page_id
        record_fields = (
            ("revisit", last_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(run_archive_report(spark, tmp_path, rows), expected)


def test_index_sorts_captures_across_many_archives(spark, tmp_path):
    start = datetime(2024, 1, 1)
    target = str(tmp_path / "crawl")
    urls = [
        f"http://example.com/{n % 17}" if n % 3 else "http://example.org"
        for n in range(300)
    ]
    rows = [
        (n, url, f"<p>{n}", start + timedelta(hours=n * 7 % 300))
        for n, url in enumerate(urls)
    ]
    pages = make_df(spark, f"{PAGES_SCHEMA}, seen timestamp_ntz", rows)
    write_archives(pages, target, F.col("seen"), archive_bytes=5000)
    assert read_manifest(spark, target).count() > 10
    # An orphaned file from a lost task is not in the manifest, so it is never read.
    (tmp_path / "crawl" / "lost.warc.gz").write_bytes(
        build_page_record(PAGE, b"", None)[:50]
    )

    index = build_capture_index(spark, target, captures_per_task=20)
    captures = index.orderBy("position").collect()
    sorted_rows = sorted(rows, key=lambda row: (url_key(row[1]), row[3]))
    assert [(row.position, row.page_id) for row in captures] == [
        (position, row[0]) for position, row in enumerate(sorted_rows)
    ]
    history = get_capture_history(index, "HTTPS://example.org/").collect()
    assert [row.date for row in history] == sorted(
        f"{row[3].isoformat()}Z" for row in rows[::3]
    )

    with open(f"{target}/{history[5].archive}", "rb") as archive:
        archive.seek(history[5].offset)
        assert (
            next(read_records(archive)).payload == f"<p>{history[5].page_id}".encode()
        )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    rows = [(None, "u", "same"), (1, "u", "same"), (1, "u", "same"), (None, None, None)]
    target = str(tmp_path / "crawl")
    write_archives(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)),
        target,
        min_revisit_bytes=1,
    )
    records = read_archives(spark, target).select(
        "page_id", "url", "refers_to", "payload"
    )
    expected = [(None, "u", 1, None), *[(1, "u", None, b"same")] * 2]
    assert_same_rows(records, [*expected, (None, "about:blank", None, b"")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_archive_report(spark, tmp_path, []).collect() == []
