"""Find near-duplicate groups using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, one segment
differs in at most one bit. Each segment is therefore indexed both unchanged and with each of its bits
replaced by a wildcard. An equi-join on these signatures finds all candidates, which are then
verified by their exact Hamming distance.

The join operates on *blocks*: bounded sets of distinct fingerprints that share a segment value.
Exact duplicates therefore add no work, skewed segment values are spread over many tasks, and each task
emits only enough edges to connect its verified matches rather than all pairs.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmark.llm.batches import (
    GOLDEN_RATIO,
    arrow_batch_udf,
    split_at_boundaries,
    expand_ranges,
    split_by_weight,
)
from tillmark.llm.documents import document_key, deduplicate_by_key, utf8_bytes
from tillmark.llm.sieve import split_by_matches
from tillmark.operators.components import connected_components
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize
from tillmark.session import shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BLOCK_FINGERPRINTS = 1024
# Number of shingles hashed, or candidates verified, per chunk.
_STEP_SIZE = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text, as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words``
    words, or all words of a shorter text, is joined with spaces and hashed with XXH64. A bit is set if
    it is set in more than half of those hashes. Null texts and texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    @arrow_batch_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, including the 0 of null
    and empty texts. Rows with duplicate ids are separate documents. ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input gives an empty result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Identical rows are deduplicated too. Null ids sort last, and a hash of the text breaks ties.
    """
    rows_per_key = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", "first")
        .count()
    )
    keep_flags = rows_per_key.select(
        "key", "count", (col("key") == col("first")).alias("stays")
    )
    duplicate_keys = keep_flags.filter(~col("stays") | (col("count") > 1)).drop("count")
    unmatched, candidates = split_by_matches(
        docs, materialize(duplicate_keys, "surplus")
    )
    retained = candidates.filter(coalesce("stays", lit(True)))
    return unmatched.union(deduplicate_by_key(retained, col("key"))).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges ``(a, b)`` that connect exactly the ``fingerprint`` values transitively within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    num_segments = max_distance // 2 + 1
    blocks = materialize(
        _blocks(fingerprints.select("fingerprint").dropna().distinct(), num_segments),
        "blocks",
    )
    candidates = _find_candidate_block_pairs(blocks, num_segments, max_distance)
    # Join the members by block, which spreads the pairs of a skewed signature over all tasks.
    for side in "ab":
        repartitioned = candidates.repartition(
            shuffle_partitions(blocks.sparkSession), f"block_{side}"
        )
        candidates = repartitioned.join(
            blocks.select("block", "members").toDF(f"block_{side}", side),
            f"block_{side}",
        )
    return candidates.select("a", "b").mapInArrow(
        partial(_verify_candidate_edges, max_distance=max_distance), "a long, b long"
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, num_segments: int, max_distance: int
) -> DataFrame:
    """Find block pairs that share a signature, pruning those whose constant bits already rule out a match."""
    variants = blocks.select(
        "block", "block.segment", "block.value", "ones", "zeros"
    ).withColumn(
        "wildcard",
        explode(
            _lookup_segment_summary(num_segments, lambda bit_masks: [0, *bit_masks])
        ),
    )
    # With a wildcard, join only blocks that differ in that bit: the others already match without one.
    value = col("value")
    wildcard = col("wildcard")
    has_bit = value.bitwiseAND(wildcard) != 0
    signature = ["segment", "wildcard", value.bitwiseOR(wildcard).alias("variant")]
    block_summary = struct("block", "ones", "zeros")
    left = variants.filter(~has_bit).select(*signature, block_summary.alias("a"))
    right = variants.filter(has_bit | (wildcard == 0)).select(
        *signature, block_summary.alias("b")
    )

    a, b = col("a"), col("b")
    known_diff_bits = (
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )
    has_multiple_members = a["ones"].bitwiseOR(a["zeros"]) != -1
    needs_comparison = (
        (wildcard != 0)
        | (a["block"] < b["block"])
        | (a["block"] == b["block"]) & has_multiple_members
    )
    return (
        left.join(right, ["segment", "wildcard", "variant"])
        .filter((bit_count(known_diff_bits) <= max_distance) & needs_comparison)
        .select(a["block"].alias("block_a"), b["block"].alias("block_b"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the key of its group's canonical document."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    assigned = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    assigned = materialize(
        assigned.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )

    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    groups = assigned.groupBy("component").agg(
        canonical_key.alias("first"), count("*").alias("size")
    )
    duplicate_groups = materialize(
        groups.filter(col("size") > 1).drop("size"), "groups"
    )
    return lookup_join(assigned, duplicate_groups, ["component"], "left").withColumn(
        "first", coalesce("first", "key")
    )


def _lookup_segment_summary(
    num_segments: int, summarize: Callable[[list[int]], object]
) -> Column:
    """Apply ``summarize`` to each segment's single-bit masks and look up the result by the ``segment`` column."""
    bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)
    summaries = [
        lit(summarize(segment_masks.tolist()))
        for segment_masks in np.array_split(bit_masks, num_segments)
    ]
    return array(*summaries)[col("segment")]


def _blocks(distinct: DataFrame, num_segments: int) -> DataFrame:
    """Group distinct fingerprints into blocks by ``segment`` and ``value``, salting skewed values.

    ``ones`` and ``zeros`` mask the bits that are one, or zero, in every member of a block.
    """
    segments = distinct.select(
        "fingerprint", explode(sequence(lit(0), lit(num_segments - 1))).alias("segment")
    )
    segments = materialize(
        segments.withColumn(
            "value",
            col("fingerprint").bitwiseAND(_lookup_segment_summary(num_segments, sum)),
        ),
        "segments",
    )
    block_counts = segments.groupBy("value", "segment").agg(
        ceil(count("*") / _BLOCK_FINGERPRINTS).alias("parts")
    )
    skewed_values = materialize(block_counts.filter(col("parts") > 1), "crowded")
    joined = lookup_join(segments, skewed_values, ["value", "segment"], "left")
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    return joined.groupBy(struct("segment", "value", salt).alias("block")).agg(
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
        sort_array(collect_list("fingerprint")).alias("members"),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk.lower().split()
        for chunk in split_at_boundaries(text, _WHITE_SPACE, _STEP_SIZE)
    )
    first_shingle = list(islice(words, shingle_words))
    streams = [
        islice(stream, offset, None)
        for offset, stream in enumerate(
            tee(chain(first_shingle, words), len(first_shingle))
        )
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*streams)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_chunk := np.fromiter(islice(hashes, _STEP_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hash_chunk)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(side.value_lengths().to_numpy() for side in batch.columns)
        for rows in split_by_weight(sizes, _STEP_SIZE):
            left, right = batch["a"][rows], batch["b"][rows]
            fingerprints = np.unique(np.append(left.flatten(), right.flatten()))
            roots = np.arange(len(fingerprints))
            for a, b in _find_close_pairs(left, right, fingerprints, max_distance):
                _union_components(roots, a, b)
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
                ["a", "b"],
            )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member pairs within ``max_distance`` for each block pair, as indexes into ``fingerprints``.

    A matching pair is identical in one of ``max_distance + 1`` interleaved bands, so only such pairs are compared.
    """
    left_indexes, right_indexes = (
        np.searchsorted(fingerprints, side.flatten()) for side in (left, right)
    )
    # Salt the keys by block pair so that members of unrelated blocks rarely collide.
    left_salts, right_salts = (
        side.value_parent_indices().to_numpy().astype(np.uint64) * GOLDEN_RATIO
        for side in (left, right)
    )
    bits = fingerprints.view(np.uint64)
    for band in range(max_distance + 1):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, max_distance + 1)))
        left_keys, right_keys = (bits[left_indexes] & mask) + left_salts, (
            bits[right_indexes] & mask
        ) + right_salts
        order = np.argsort(right_keys)
        starts, ends = (
            np.searchsorted(right_keys[order], left_keys, side)
            for side in ("left", "right")
        )
        for chunk in split_by_weight(ends - starts, _STEP_SIZE):
            counts = ends[chunk] - starts[chunk]
            a = left_indexes[chunk].repeat(counts)
            b = right_indexes[order[expand_ranges(starts[chunk], counts)]]
            is_close = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            yield a[is_close], b[is_close]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
