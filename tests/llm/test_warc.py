"""Tests for lossless WARC round trips and for the merged index against a reference sort."""

import gzip
import io
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    prose,
    run_reference_sql,
    table,
    add_extra_columns,
)
from tests.support.compare import assert_same_rows
from weekone.llm import queries, warc
from weekone.llm.warc import loser_tree
from weekone.llm.warc.index import url_key
from weekone.llm.warc.records import ArchiveError, Record, read_records

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def test_query_matches_reference_sql(spark, sample_dir):
    captures_df = queries.archived_captures(spark, sample_dir)

    assert_same_rows(
        captures_df.select(SUMMARY_COLUMNS),
        run_reference_sql("payload_revisits", sample_dir),
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    shuffling_spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    # This payload and the last URL deliberately mimic WARC syntax.
    injection_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        *(
            (100 + i, html, None)
            for i, html in enumerate([*EDGE_CASE_TEXTS, injection_payload])
        ),
        *(
            (page_id, at_threshold, None if page_id == -5 else -5)
            for page_id in (9, -5, -5, 7, 7, None)
        ),
        (1, below_threshold, None),
        (2, below_threshold, None),
    ]
    urls = [
        None,
        "",
        "http://example.com/ü",
        "http://example.com/a b\r\nWARC-Type: revisit",
    ]
    rows = [(page_id, urls[i % 4], html) for i, (page_id, html, _) in enumerate(pages)]
    archive_dir = str(tmp_path / "a crawl")
    crawl_df = add_extra_columns(
        table(shuffling_spark, rows, PAGES_SCHEMA), "digest", "payload", "size"
    )

    warc.write_archives(crawl_df, archive_dir, max_file_bytes=1500)
    captures_df = warc.read_captures(shuffling_spark, archive_dir)

    def build_expected_record(
        page_id: int | None, html: str | None, refers_to: int | None
    ) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", b"")
        )
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            refers_to,
            stored_payload,
        )

    fetched_df = warc.fetch_payloads(warc.capture_histories(captures_df))
    assert_same_rows(
        fetched_df.select(*SUMMARY_COLUMNS, "payload"),
        [build_expected_record(*page) for page in pages],
    )
    assert {row.url for row in captures_df.collect()} == {
        "about:blank",
        "http://example.com/ü",
        "http://example.com/a%20b%0D%0AWARC-Type:%20revisit",
    }


def test_archives_are_standard_gzip_and_only_listed_files_are_read(spark, tmp_path):
    pages_df = table(spark, [(1, "http://example.com/", "<p>hello</p>")], PAGES_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path))
    [file] = tmp_path.glob("*.warc.gz")
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(file.read_bytes()[:-9])
    content = gzip.decompress(file.read_bytes())

    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert content.endswith(b"Content-Length: 12\r\n\r\n<p>hello</p>\r\n\r\n")
    assert warc.read_captures(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))

    # Deliberately corrupt the payload.
    response = content[content.rindex(b"WARC/1.1") :]
    file.write_bytes(gzip.compress(response.replace(b"hello", b"jello")))
    with pytest.raises(PythonException, match="was altered"):
        warc.read_captures(spark, str(tmp_path)).collect()


def test_rejects_truncated_file():
    member = Record({"WARC-Type": "resource"}, prose(9000, 1).encode()).compressed()

    assert [offset for offset, _, _ in read_records(io.BytesIO(2 * member))] == [
        0,
        len(member),
    ]
    with pytest.raises(ArchiveError, match="cut short"):
        list(read_records(io.BytesIO(member + member[:-1])))


def test_multi_crawl_histories_are_globally_sorted_across_ranges(
    shuffling_spark, tmp_path
):
    rng, captures = Random(0), []
    for crawl in range(2):
        rows = []
        for page_id in range(crawl, 400, 2):
            path = max(rng.randrange(-60, 40), 0)
            second = rng.randrange(9)
            rows.append((page_id, f"http://example.org/{path}", "", second))
            captures.append((f"org,example)/{path}", second, page_id))
        pages_df = table(shuffling_spark, rows, f"{PAGES_SCHEMA}, second long")
        warc.write_archives(
            pages_df, f"{tmp_path}/{crawl}", timestamp_seconds("second")
        )

    captures_df = warc.read_captures(shuffling_spark, f"{tmp_path}/0", f"{tmp_path}/1")
    merged_df = warc.capture_histories(
        add_extra_columns(captures_df, "visit", "part"), captures_per_merge=20
    )

    visits, expected = Counter(), []
    for position, (key, second, page_id) in enumerate(sorted(captures), 1):
        visits[key] += 1
        expected.append(
            (position, key, datetime.fromtimestamp(second, UTC), page_id, visits[key])
        )
    columns = ["position", "url_key", "captured_at", "page_id", "visit"]
    assert_same_rows(merged_df.select(columns), expected)


def test_url_key_normalizes_equivalent_urls(spark):
    expected_keys = {
        "http://www.Example.com/a/?y=2&x=1": "com,example)/a?x=1&y=2",
        "https://user@example.com:443/A?x=1&y=2#top": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com/": "com,example)/",
        "about:blank": "about:blank)/",
    }
    urls_df = table(spark, zip(expected_keys), "url string")

    assert_same_rows(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_orders_captures_with_null_fields(spark):
    schema = "page_id long, url string, captured_at timestamp, file string, offset long"
    captures_df = table(spark, [(1, "a.org", None, "f", 0), *[(None,) * 5] * 2], schema)

    assert_same_rows(
        warc.capture_histories(captures_df).select("url_key", "position", "visit"),
        [("", 1, 1), ("", 2, 2), ("org,a)/", 3, 1)],
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))

    assert warc.capture_histories(warc.read_captures(spark, str(tmp_path))).count() == 0


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_matches_stable_sort(runs):
    typed_runs = [list(map(float if i % 2 else int, run)) for i, run in enumerate(runs)]

    assert repr(list(loser_tree.merge(typed_runs))) == repr(
        sorted(x for run in typed_runs for x in run)
    )
