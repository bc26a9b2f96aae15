"""Test that pages round-trip through WARC archives and that the merged index matches an in-memory sort."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyworks.llm.capture_index import (
    add_capture_versions,
    index_captures,
    loser_tree_merge,
    url_key,
)
from tallyworks.llm.warc import read_archives, restore_pages, write_archives
from tallyworks.llm.warc_format import (
    CorruptArchiveError,
    decode_records,
    encode_record,
)
from tests.llm.support import create_df, prose, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

START = datetime(2024, 3, 10, 9, 30, tzinfo=UTC)
LONG_ENOUGH, TOO_SHORT = "é" * 500, "x" * 999
# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    *(
        (page_id, "http://a.example/", LONG_ENOUGH)
        for page_id in (*range(30), 29, None)
    ),
    (40, "http://b.example/é", TOO_SHORT),
    (41, None, TOO_SHORT),
    (42, "", None),
    (43, "http://c.example/", ""),
    (44, "http://c.example/", FAKE_WARC_RECORD),
    (45, "http://c.example/", prose(1, 5000) * 100),
]


def pages(spark, rows):
    timestamped_rows = [
        (*row, START + timedelta(hours=i)) for i, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_df(
            spark,
            timestamped_rows,
            "page_id bigint, url string, html string, fetched timestamp",
        )
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, any_task_size
):
    pages_df = pages(spark, PAGES)
    archive_dir = str(tmp_path)
    manifest = write_archives(
        pages_df, archive_dir, "fetched", archive_bytes=4000
    ).collect()
    assert len(manifest) > 3 and all(
        (tmp_path / row.archive).stat().st_size == row.n_bytes for row in manifest
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(
        (tmp_path / manifest[0].archive).read_bytes()[:-9]
    )

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 29)
            if html == LONG_ENOUGH and page_id != 29
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(
        read_archives(spark, archive_dir).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert_rows_equal(
        restore_pages(spark, archive_dir),
        collect_rows(
            pages_df.selectExpr("page_id", "url", "fetched", "ifnull(html, '')")
        ),
    )


def test_restore_spreads_skewed_revisits_across_partitions(spark, tmp_path, tiny_tasks):
    write_archives(
        pages(
            spark,
            [(page_id, "http://a.example/", LONG_ENOUGH) for page_id in range(800)],
        ),
        str(tmp_path),
    )
    restored = collect_rows(
        restore_pages(spark, str(tmp_path)).selectExpr(
            "page_id", "html", "spark_partition_id()"
        )
    )
    assert sorted(row[:2] for row in restored) == [
        (page_id, LONG_ENOUGH) for page_id in range(800)
    ]
    assert max(Counter(partition_id for *_, partition_id in restored).values()) < 300


def test_records_are_readable_by_offset_with_standard_gzip(spark, tmp_path):
    rows = [
        (1, "http://a.example/ x\r\nWARC-Type: forged", LONG_ENOUGH),
        (2, "http://b.example/", LONG_ENOUGH),
    ]
    write_archives(pages(spark, rows), str(tmp_path))
    fields = {}
    for row in read_archives(spark, str(tmp_path)).collect():
        member = (tmp_path / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        fields[row.page_id] = dict(
            line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
        )
        assert len(block) == int(fields[row.page_id]["Content-Length"]) + 4
        assert (LONG_ENOUGH.encode() in block) == (row.page_id == 2)
    assert (
        fields[1]["WARC-Type"] == "revisit"
        and fields[1]["WARC-Refers-To"] == fields[2]["WARC-Record-ID"]
    )
    assert (
        fields[1]["WARC-Target-URI"] == "http://a.example/%20x%0D%0AWARC-Type:%20forged"
    )
    assert fields[2]["WARC-Date"] == "1970-01-01T00:00:00Z"
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, rows), str(tmp_path))


def test_rejects_corrupt_archives():
    record = encode_record({"WARC-Type": "resource"}, b"content")
    # Each of these is corrupted on purpose.
    for corrupt_record in (
        record[:-3],
        record[:20] + b"\0\0" + record[22:],
        gzip.compress(b"no record"),
    ):
        with pytest.raises(CorruptArchiveError):
            list(decode_records(io.BytesIO(record + corrupt_record)))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_keys(spark):
    keys = {
        "https://www.Example.org/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "example.org:8080/a/b/": "org,example:8080)/a/b/",
        "http://example.org?q": "org,example)/?q",
        None: "",
    }
    assert (
        dict(
            collect_rows(
                create_df(spark, [(url,) for url in keys], "url string").select(
                    "url", url_key("url")
                )
            )
        )
        == keys
    )


def test_index_is_globally_sorted_with_skewed_urls_and_ties(spark, tiny_tasks):
    rng = random.Random(1)
    hosts = ["hot"] * 10 + [f"h{i}" for i in range(20)]
    timestamps = [START + timedelta(days=days) for days in (-30_000, 0, 1, 2)]
    captures = [
        (rng.choice(hosts), rng.choice(timestamps), rng.randint(-3, 3), "f", offset)
        for offset in range(400)
    ]
    captures += captures[:3]
    schema = "url string, captured_at timestamp, page_id bigint, archive string, offset bigint"
    captures_df = create_df(spark, captures, schema).selectExpr(
        "*", "1 AS sort_key", "2 AS capture_no", "3 AS capture"
    )
    total_counts = Counter(row[0] for row in captures)
    running_counts = Counter()
    expected = []
    for capture_no, (host, *_, offset) in enumerate(sorted(captures)):
        running_counts[host] += 1
        expected.append(
            (capture_no, f"{host})/", offset, running_counts[host], total_counts[host])
        )
    versioned_df = add_capture_versions(
        index_captures(captures_df.repartition(3), run_rows=25)
    )
    assert_rows_equal(
        versioned_df.select(
            "capture_no", "url_key", "offset", "version_no", "n_versions"
        ),
        expected,
    )


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert index_captures(read_archives(spark, str(tmp_path))).count() == 0
    assert restore_pages(spark, str(tmp_path)).count() == 0
