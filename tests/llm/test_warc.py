"""Test lossless WARC round trips and compatibility with other crawlers' output. All pages are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.llm.corpus import assert_matches_duckdb, random_text
from tillhouse.llm import jobs, jobs_sql
from tillhouse.llm.captures import assemble_captures
from tillhouse.llm.warc import read_records, write_archives

WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\npage-id: 5\r\n"
    * 2
)
PAGES = [
    (7, "https://example.org/a", WARC_LIKE_PAYLOAD),
    (-3, "https://example.org/b c\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    (None, "https://example.org/é", WARC_LIKE_PAYLOAD),
    *[(8, None, "é" * 50)] * 2,
    (9, "", "é" * 50),
    (10, "x", "a" * 99),
    (11, "x", "a" * 99),
    (12, "x", None),
    (13, "x", ""),
    (13, "x", random_text(0, 800_000)),
]


@pytest.fixture
def pages(spark):
    df = spark.createDataFrame(
        PAGES, "page_id bigint, url string, html string"
    ).coalesce(3)
    return df.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS record_type")


def record(record_type: str, record_id: str, block: str, *fields: str) -> bytes:
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header, "", block, "", ""]).encode()


def test_archive_report_matches_sql(spark, sample_dir):
    assert_matches_duckdb(
        jobs.archive_pages(spark, sample_dir),
        sample_dir,
        "pages",
        jobs_sql.ARCHIVED_PAGES,
    )


@pytest.mark.parametrize("keep", ["true", "false"])
def test_edge_case_pages_and_skewed_payloads_match_sql(
    spark, nothing_is_small, pages, tmp_path, keep
):
    html_expr = "repeat(IF(id % 3 = 0, 0, id), 100) AS html"
    skewed_df = spark.range(100, 1000).selectExpr(
        "id AS page_id", "'u' AS url", html_expr
    )
    pages.unionByName(skewed_df, allowMissingColumns=True).filter(keep).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_duckdb(
        jobs.archive_pages(spark, tmp_path), tmp_path, "pages", jobs_sql.ARCHIVED_PAGES
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, pages, tmp_path):
    archive_dir = write_archives(
        pages, f"{tmp_path}/new crawl", captured_at=datetime(2026, 1, 2, tzinfo=UTC)
    )
    captures = assemble_captures(read_records(spark, archive_dir)).collect()
    payloads = [
        bytes((row.original or row).response.payload).decode() for row in captures
    ]
    assert sorted(payloads) == sorted(html or "" for _, _, html in set(PAGES))
    for row in captures:
        assert (
            row.request.http_head.startswith("GET /")
            and row.response.date == "2026-01-02T00:00:00Z"
        )
        assert (
            row.request.concurrent_to
            == row.metadata[0].concurrent_to
            == [row.capture_id]
        )
        assert row.response.record_type == "response" or row.response.payload == b""

    num_members = 0
    for path in Path(tmp_path, "new crawl").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decoder = zlib.decompressobj(31)
            content = decoder.decompress(remaining)
            remaining = decoder.unused_data
            num_members = num_members + 1
            assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert num_members == 3 * len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    response = record(
        "response",
        "a",
        "HTTP/1.1 200 OK\r\n\r\nbody",
        "WARC-Concurrent-To: <ask a>",
        content_type,
    )
    plain_records = [
        record("warcinfo", "info", "x"),
        record("request", "ask a", "GET"),
        response,
        record("request", "lost", ""),
    ]
    gzip_records = [
        response,
        record("metadata", "note 2", "2", "WARC-Concurrent-To: <ask a>"),
        record(
            "metadata",
            "note 1",
            "1",
            "WARC-Concurrent-To: <gone>",
            "WARC-Concurrent-To: <a>",
        ),
        record("metadata", "note 3", "3", "WARC-Concurrent-To: <lost>"),
        record("request", "ask b", "GET", "WARC-Concurrent-To: <b>"),
        record("revisit", "b", "", "WARC-Refers-To: <a>"),
        record("revisit", "c", "", "WARC-Refers-To: <gone>"),
    ]
    Path(tmp_path, "1.warc").write_bytes(b"".join(plain_records))
    Path(tmp_path, "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(
        read_records(spark, str(tmp_path)).selectExpr("*", "0 AS id", "0 AS owner")
    )
    columns = (
        "capture_id",
        "request.record_id",
        "metadata.record_id",
        "string(response.payload)",
        "original.capture_id",
    )
    assert sorted(map(tuple, captures.selectExpr(*columns).collect())) == [
        ("<a>", "<ask a>", ["<note 1>", "<note 2>"], "body", None),
        ("<b>", "<ask b>", [], "", "<a>"),
        ("<c>", None, [], "", None),
        ("<lost>", "<lost>", ["<note 3>"], None, None),
    ]


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    # Deliberately corrupted for the test.
    Path(tmp_path, "cut.warc").write_bytes(record("response", "a", "0123456789")[:-8])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()
