"""Tests for WARC round trips and filter pushdown that skips payloads. All records are synthetic."""

import gzip
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.warc.pages import archive_pages, restore_pages
from tillmark.llm.warc.records import gzip_record
from tillmark.llm.warc.source import WarcWriter, read_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, block, extra_headers=""):
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}"
    return b"\r\n\r\n".join([headers.encode(), block, b""])


def make_response_record(uri, status_and_headers, body):
    extra_headers = f"WARC-Target-URI: {uri}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    return record(
        "response",
        f"HTTP/1.1 {status_and_headers}\r\n\r\n".encode() + body,
        extra_headers,
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Write the same four records uncompressed, gzipped as a whole file, and gzipped per record."""
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    records = [
        record("warcinfo", b"software: test"),
        make_response_record(
            "http://a.example/",
            f"200 OK\r\nContent-Type: text/html\r\n{encoding_headers}",
            chunked,
        ),
        make_response_record("http://b.example/", "404 Not Found", b""),
        make_response_record(
            "http://b.example/nested",
            "200 OK\r\nContent-Type: application/warc",
            record("resource", b"in"),
        ),
    ]
    crawl_dir = tmp_path_factory.mktemp("crawl")
    (crawl_dir / "plain.warc").write_bytes(b"".join(records))
    (crawl_dir / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (crawl_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    return str(crawl_dir)


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.warc_round_trip(spark, corpus_dir), "warc_round_trip", corpus_dir
    )


@pytest.mark.usefixtures("no_broadcast")
def test_round_trip_with_duplicates_and_edge_cases(spark, tmp_path):
    at_threshold_html = "é" * 50
    below_threshold_html = "x" * 99
    hot_key_html = generate_text(1, 50)
    expected = [
        (5, "http://a.example/", "response", None, at_threshold_html),
        (5, "http://a.example/", "response", None, at_threshold_html),
        (7, None, "revisit", 5, at_threshold_html),
        (None, "http://c.example/", "revisit", 5, at_threshold_html),
        *(
            (page_id, "http://d.example/", "response", None, below_threshold_html)
            for page_id in (8, 9)
        ),
        *(
            (page_id, None, "response", None, html)
            for page_id, html in [(10, None), (11, ""), (None, generate_text(2, 50))]
        ),
        (
            12,
            "http://é.example/",
            "response",
            None,
            "\r\n\r\nWARC/1.1\r\n\x00" + generate_text(3, 200_000),
        ),
        (100, None, "response", None, hot_key_html),
        *(
            (page_id, f"http://e.example/{page_id}", "revisit", 100, hot_key_html)
            for page_id in range(101, 300)
        ),
    ]
    pages_df = spark.createDataFrame(
        [(*row[:2], row[-1]) for row in expected], PAGES_SCHEMA
    ).coalesce(2)
    archive_pages(with_conflicting_columns(pages_df), str(tmp_path))
    assert_rows(
        restore_pages(spark, str(tmp_path)),
        [(*row[:-1], (row[-1] or "").encode()) for row in expected],
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(hot_key_html.encode())
            for file in tmp_path.iterdir()
        )
        == 1
    )


def test_empty_table(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], PAGES_SCHEMA).coalesce(1), f"{tmp_path}/new"
    )
    assert restore_pages(spark, f"{tmp_path}/new").collect() == []


def test_reads_third_party_archives_in_parallel(spark, crawl):
    records_df = read_warc(spark, crawl)
    expected = [
        ("warcinfo", None, None, b"software: test"),
        ("response", 200, "text/html", b"<p>packed</p>"),
        ("response", 404, None, b""),
        ("response", 200, "application/warc", record("resource", b"in")),
    ]
    assert records_df.filter("record_type = 'warcinfo'").count() == 3
    assert_rows(
        collect_sorted_rows(
            records_df, "record_type", "http_status", "http_content_type", "payload"
        ),
        expected * 3,
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    "condition, count",
    [
        (
            "record_type IN ('response', 'request') AND http_status < 400 AND content_type LIKE '%; msgtype%'",
            2,
        ),
        ("target_uri NOT LIKE 'http://b.%'", 1),
        ("target_uri IS NULL AND content_length >= 14", 1),
        ("NOT http_content_type <=> 'text/html' AND length(payload) > 0", 2),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, crawl, condition, count):
    assert read_warc(spark, f"{crawl}/members.warc.gz", condition).count() == count


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the record after its headers so that decompressing the payload fails.
    corrupt_record = bytearray(
        gzip_record([("WARC-Type", "resource")], random.Random(0).randbytes(200_000))
    )
    corrupt_record[30_000:] = b"\xff" * (len(corrupt_record) - 30_000)
    valid_record = gzip_record(
        [("WARC-Type", "metadata"), ("WARC-Target-URI", "a\r\nWARC-Type: b")], b"sound"
    )
    (tmp_path / "a.warc.gz").write_bytes(valid_record + corrupt_record + valid_record)
    metadata_df = read_warc(spark, str(tmp_path), "record_type = 'metadata'")
    assert (
        collect_sorted_rows(metadata_df, "target_uri", "payload")
        == [("a%0D%0AWARC-Type: b", b"sound")] * 2
    )
    assert read_warc(spark, str(tmp_path), columns=["record_type"]).count() == 3
    assert read_warc(spark, str(tmp_path), skip_damaged=True).count() == 1
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_decompresses_bodies_unless_corrupt_or_oversized(spark, tmp_path):
    page = b"<p>packed</p>"
    # Synthetic inputs: a decompression bomb (about 1000x expansion) and a truncated body.
    gzip_bomb = gzip.compress(bytes(65 << 20))
    truncated = gzip.compress(page)[:-9]
    expected_by_body = {
        zlib.compress(page): page,
        zlib.compress(page, wbits=-zlib.MAX_WBITS): page,
    }
    expected_by_body |= {body: body for body in (gzip_bomb, truncated, page, b"")}
    records = (
        make_response_record(
            "http://a.example/", "200 OK\r\nContent-Encoding: deflate", body
        )
        for body in expected_by_body
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert_rows(
        read_warc(spark, str(tmp_path), columns=["payload"]),
        [(body,) for body in expected_by_body.values()],
    )


@pytest.mark.parametrize(
    "column, expected", [("payload", b"sound"), ("record_type", "metadata")]
)
def test_oversized_content_length_is_treated_as_corruption(
    spark, tmp_path, column, expected
):
    for digits in (16, 30):
        # Deliberately corrupted: the second record's Content-Length far exceeds any real file size.
        archive = record(
            "metadata", b"sound"
        ) + b"WARC/1.0\r\nContent-Length: %b\r\n\r\nrest" % (b"9" * digits)
        (tmp_path / f"{digits}.warc").write_bytes(archive)
        (tmp_path / f"{digits}.warc.gz").write_bytes(gzip.compress(archive))
    result_df = read_warc(spark, str(tmp_path), columns=[column], skip_damaged=True)
    assert_rows(result_df.dropna(), [(expected,)] * 4)


def test_ignores_files_from_uncommitted_task_attempts(spark, tmp_path):
    batch = pa.RecordBatch.from_pylist(
        [{"record_type": "resource", "record_id": "<urn:x>", "block": b"once"}] * 3
    )
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    rows = collect_sorted_rows(read_warc(spark, str(tmp_path)), "file", "payload")
    assert len(rows) == len(set(rows)) == 3
