"""Remove long duplicate substrings from a corpus using suffix arrays and the Burrows-Wheeler transform.

A suffix array of the whole corpus would not fit on one machine, so the corpus is first partitioned
to co-locate identical *windows*, substrings of the minimum length:

1. A window's *anchor* is the minimum hash of its substrings of a fixed shorter length, so identical
   windows have the same anchor. Consecutive windows with the same anchor form a *passage*. Every
   window belongs to exactly one passage.
2. A passage whose anchor occurs only once, both within it and across passages, has no repeated window.
   The remaining passages are deduplicated by content and fetched once each, with their copy counts.
3. Passages with a skewed anchor are split again using longer anchors, up to the full window length.
4. All passages with the same anchor go to one shard. Bounded interval expansion on the shard's
   Burrows-Wheeler transform yields the intervals of suffixes that share a full window. A window
   is repeated if the copy counts in its interval sum to two or more.
5. All windows of a passage overlap, so its repeated windows merge into a single span. Only that span
   is joined back to the passage's occurrences: one row each, regardless of how many there are.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from tillmark.llm.batches import to_list_array, merge_spans
from tillmark.llm.documents import document_key, utf8_bytes
from tillmark.llm.passages import extract_anchored_passages, extract_byte_ranges
from tillmark.llm.sieve import BloomFilter, split_by_matches
from tillmark.llm.suffix_arrays import build_bounded_lcp_array, build_suffix_array
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Small enough for the working arrays to fit in the CPU cache.
_SHARD_BYTES = 1 << 19


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, passages_per_anchor: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans as
    half-open ``start`` and ``end`` offsets) and ``kept`` (the remaining bytes; a span boundary may
    split a UTF-8 character). Other columns are ignored, and empty input produces empty output.

    All occurrences are removed, including the first. They may overlap or share a document, but never
    cross documents, and are detected on the original input. A duplicate row counts as another occurrence
    of its text. Null text is treated as empty, and null or duplicate ids do not affect matching.
    ``passages_per_anchor`` bounds the shard size and has no effect on the result.
    """
    if min_bytes < 1 or passages_per_anchor < 1:
        raise ValueError("min_bytes and passages_per_anchor must be positive.")
    docs = docs.select("doc_id", utf8_bytes("text").alias("text"))
    texts = docs.select(
        document_key().alias("owner"), "text", lit(1).cast("long").alias("copies")
    )

    def fetch_text(ranges: DataFrame) -> DataFrame:
        return split_by_matches(docs, ranges.withColumnRenamed("owner", "key"))[
            1
        ].select("row.text", "wanted")

    spans = _find_repeated_spans(
        texts, fetch_text, min_bytes, max(min_bytes // 6, 1), passages_per_anchor
    )
    unmatched, candidates = split_by_matches(
        docs, spans.withColumnsRenamed({"owner": "key", "spans": "removed"})
    )

    empty_spans = array().cast(_SPANS_TYPE)
    text = col("row.text")
    base_cols = [col("row.doc_id"), length(text).cast("long").alias("n_bytes")]
    removed_spans = coalesce("removed", empty_spans)
    cleaned = candidates.select(
        *base_cols,
        removed_spans.alias("removed"),
        _remove_spans(text, removed_spans).alias("kept"),
    )
    return unmatched.select(
        *base_cols, empty_spans.alias("removed"), text.alias("kept")
    ).unionByName(cleaned)


def _find_repeated_spans(
    texts: DataFrame,
    fetch_text: Callable[[DataFrame], DataFrame],
    window: int,
    anchor_bytes: int,
    crowd: int,
) -> DataFrame:
    """Map ``(owner, text, copies)`` rows to ``(owner, spans)``, the maximal repeated spans of each source text.

    ``fetch_text`` joins ``text`` onto rows keyed by ``owner``. ``crowd`` is the skew threshold in passages per anchor.
    """
    split_texts = texts.select(
        "owner",
        "copies",
        extract_anchored_passages("text", window, anchor_bytes).alias("passages"),
    )
    occurrences = _filter_shared_anchors(
        materialize(split_texts.select("owner", "copies", inline("passages")), "places")
    )

    distinct_passages = occurrences.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("owner", "start")).alias("first")
    )
    ranges = distinct_passages.groupBy("first.owner").agg(
        collect_list(
            struct("anchor", "digest", "copies", "first.start", "length")
        ).alias("wanted")
    )
    ranges_with_text = arrays_zip(
        "wanted", extract_byte_ranges(col("text"), col("wanted")).alias("text")
    )
    fetched = fetch_text(materialize(ranges, "wanted")).select(inline(ranges_with_text))
    passages = fetched.select(
        "wanted.anchor", col("wanted.digest").alias("owner"), "wanted.copies", "text"
    )
    passages = materialize(passages, "passages")

    passage_spans = _spans_in_passages(
        passages, window, anchor_bytes, crowd
    ).withColumnRenamed("owner", "digest")
    relative_spans = lookup_join(occurrences, passage_spans, ["digest"]).select(
        "owner", "start", explode("spans").alias("span")
    )
    absolute_span = struct(
        *(
            (col("start") + col("span")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    spans_by_owner = relative_spans.groupBy("owner").agg(
        collect_set(absolute_span).alias("spans")
    )
    return materialize(
        spans_by_owner.select(
            "owner", _merge_overlapping_spans("spans").alias("spans")
        ),
        "spans",
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    anchor_counts = occurrences.groupBy("anchor").agg(
        F.sum(col("copies") * col("occurrences")).alias("total")
    )
    shared_anchors = materialize(
        anchor_counts.filter(col("total") > 1).select("anchor"), "anchors"
    )
    _, candidates = BloomFilter(shared_anchors, col("anchor")).split(
        occurrences, col("anchor")
    )
    return materialize(
        lookup_join(candidates, shared_anchors, ["anchor"], skew_probe=occurrences),
        "shared-places",
    )


def _spans_in_passages(
    passages: DataFrame, window: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return one row per passage with a repeated span. Duplicate source rows may produce duplicate input passages."""
    anchor_counts = passages.groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.filter(col("count") > crowd).select("anchor"), "crowded"
    )
    if anchor_bytes == window or skewed_anchors.isEmpty():
        return _search_shards(passages, window)

    skewed_passages = (
        lookup_join(passages, skewed_anchors, ["anchor"], "left_semi")
        .drop("anchor")
        .dropDuplicates(["owner"])
    )
    next_anchor_bytes = window - (window - anchor_bytes) // 20
    refined_spans = _find_repeated_spans(
        skewed_passages,
        lambda ranges: skewed_passages.join(ranges, "owner"),
        window,
        next_anchor_bytes,
        crowd,
    )
    return _search_shards(
        lookup_join(passages, skewed_anchors, ["anchor"], "left_anti"), window
    ).unionByName(refined_spans)


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    distinct_passages = passages.repartition("anchor").dropDuplicates(
        ["anchor", "owner"]
    )
    sorted_passages = distinct_passages.select(
        "anchor", "owner", "copies", "text"
    ).sortWithinPartitions("anchor")
    return sorted_passages.mapInArrow(
        partial(_search_partition, window=window), f"owner binary, spans {_SPANS_TYPE}"
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    shard, shard_bytes = [], 0
    for _, passages in groupby(rows, itemgetter(0)):
        for passage in passages:
            shard.append(passage)
            shard_bytes += len(passage[-1])
        if shard_bytes >= _SHARD_BYTES:
            yield _search_shard(shard, window)
            shard, shard_bytes = [], 0
    if shard:
        yield _search_shard(shard, window)


def _search_shard(passages: list[tuple], window: int) -> pa.RecordBatch:
    _, owners, copies, texts = zip(*passages)
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths)
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    # Map bytes to symbols starting at 2, reserving 1 as the passage separator and 0 as the final sentinel.
    symbols = (np.cumsum(np.bincount(data) > 0) + 1).astype(np.uint16)[data]
    symbols[ends - 1] = 1
    symbols[-1] = 0

    suffix_array = build_suffix_array(symbols)
    interval_ids = np.cumsum(
        build_bounded_lcp_array(symbols[suffix_array - 1], window) < window
    )
    has_full_window = np.arange(len(symbols)) + window < ends.repeat(lengths)
    weights = (np.minimum(copies, 2).astype(np.int8).repeat(lengths) * has_full_window)[
        suffix_array
    ]
    repeat_offsets = suffix_array[np.bincount(interval_ids, weights)[interval_ids] > 1]

    span_starts, span_ends = merge_spans(repeat_offsets, repeat_offsets + window)
    passage_indices = np.searchsorted(ends, span_starts, side="right")
    bounds = [
        pa.array(bound - (ends - lengths)[passage_indices], pa.int32())
        for bound in (span_starts, span_ends)
    ]
    matched_indices, span_counts = np.unique(passage_indices, return_counts=True)
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), span_counts
    )
    return pa.record_batch(
        [pa.array(owners, pa.binary()).take(matched_indices), spans], ["owner", "spans"]
    )


def _merge_overlapping_spans(spans: str) -> Column:
    """Merge overlapping or adjacent spans in a non-empty array, splitting wherever the next start exceeds an end."""
    starts, ends = (sort_array(col(spans)[bound]) for bound in ("start", "end"))
    boundary_pairs = arrays_zip(
        ends.alias("end"), F.slice(starts, 2, size(spans)).alias("next")
    )
    gaps = F.filter(boundary_pairs, lambda pair: pair["next"] > pair["end"])
    merged_starts = concat(F.slice(starts, 1, 1), gaps["next"])
    merged_ends = concat(gaps["end"], F.slice(ends, -1, 1))
    return arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return array_join(extract_byte_ranges(text, gaps).cast("array<string>"), "").cast(
        "binary"
    )
