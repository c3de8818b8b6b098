"""Archive web pages as WARC records with deduplicated payloads, and restore them."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillmark.llm.documents import utf8_bytes
from tillmark.llm.sieve import BloomFilter
from tillmark.llm.warc.source import read_warc, write_warc
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

_PAGE_ID = "Page-ID"
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

    Among identical payloads of at least ``min_revisit_bytes``, the smallest id is written as a ``response``
    and the others as ``revisit`` records. Smaller payloads are always responses. Only candidate
    duplicates are shuffled.

    Null html is written as an empty payload, and the header for a null id or url is omitted. Null ids sort
    last. Rows that tie for the smallest id are all responses, and rows identical in all three columns
    share a record id. Other columns are ignored. Empty input produces an empty directory.
    """
    rows = pages.select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    page_key = struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    groups = rows.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest", xxhash64("payload").alias("hash")
    )
    payload_counts = groups.agg(
        F.min(page_key).alias("original"), count("*").alias("count")
    )
    originals = materialize(payload_counts.filter(col("count") > 1), "originals")

    unmatched, candidates = BloomFilter(originals, col("hash")).split(
        rows, xxhash64("payload")
    )
    joined = lookup_join(
        candidates,
        originals.select("digest", "original"),
        ["digest"],
        "left",
        skew_probe=rows,
    )

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    extra_headers = {
        _PAGE_ID: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    records = unmatched.unionByName(joined, allowMissingColumns=True).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_key).alias("record_id"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def restore_pages(
    spark: SparkSession,
    path: str,
    transform_payload: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read the output of :func:`archive_pages` as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit gets the payload of the response it references, and that page's id as ``refers_to``; both are
    null if the response is missing. ``transform_payload`` is applied to each payload on read, for example
    to extract its length or text, so that only the required data is materialized and shuffled.
    """
    page_cols = [
        col("headers")[_PAGE_ID.lower()].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
    ]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark,
            path,
            col("record_type") == record_type,
            ["record_type", "target_uri", "headers", *columns],
        )

    payload = (
        transform_payload(col("payload")) if transform_payload else col("payload")
    ).alias("payload")
    responses = read_records("response", "record_id", "payload").select(
        *page_cols, "record_type", "record_id", payload
    )
    revisits = read_records("revisit", "refers_to").select(
        *page_cols, "record_type", col("refers_to").alias("record_id")
    )
    responses = materialize(responses, "responses")
    revisits = materialize(revisits, "revisits")

    _, candidates = BloomFilter(revisits, col("record_id")).split(
        responses, col("record_id")
    )
    originals = candidates.select(
        "record_id", col("page_id").alias("refers_to"), "payload"
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "payload")


def _record_id(page_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids and revisits can reference them."""
    record_hash = sha2(
        to_json(
            struct(
                page_key["page_id"].alias("page_id"),
                page_key["url"].alias("url"),
                "digest",
            )
        ),
        256,
    )
    return regexp_replace(
        record_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
