"""Exact deduplication in stages: compare length, then prefix, then full content.

The first scan computes only each text's length and prefix hash. A text with a unique length, or a
unique prefix for its length, cannot have a duplicate. Only the remaining candidates are hashed in
full with SHA-256, which does not require shuffling the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillmark.llm.documents import deduplicate_by_key, pack_rows, utf8_bytes
from tillmark.llm.sieve import BloomFilter
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

PREFIX_BYTES = 256


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size`` and ``kept``, and drop ``text``.

    Rows with identical text form a group; null and empty text are treated as equal. ``keep_id`` is the
    group's largest id (null only if all its ids are null), and ``kept`` flags the rows with that id.
    Fully duplicated rows each count toward ``group_size`` and get the same result. Other columns pass
    through, unless they share a name with one of the three added columns. Empty input produces no rows.
    """
    packed_docs = pack_rows(docs)
    flagged = _build_candidate_filter(packed_docs, prefix_bytes).mark(
        packed_docs, _prefix_key(prefix_bytes)
    )
    digest = when(col("suspect"), _content_hash())
    hashed = materialize(
        flagged.select(
            col("row").dropFields("text").alias("row"), digest.alias("digest")
        ),
        "hashed",
    )

    candidates = hashed.filter(isnotnull("digest"))
    groups = candidates.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1), "groups")
    annotated_candidates = lookup_join(candidates, duplicate_groups, ["digest"], "left")
    all_docs = annotated_candidates.unionByName(
        hashed.filter(isnull("digest")), allowMissingColumns=True
    )

    keep_id = coalesce("keep_id", "row.doc_id")
    output_row = (
        col("row")
        .withField("keep_id", keep_id)
        .withField("group_size", coalesce("group_size", lit(1)))
        .withField("kept", col("row.doc_id").eqNullSafe(keep_id))
    )
    return all_docs.select(output_row.alias("row")).select("row.*")


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even if rows are fully duplicated.

    Null and empty text are treated as equal, and null ids rank lowest. All columns are returned unchanged.
    """
    packed_docs = pack_rows(docs)
    unique_docs, candidates = _build_candidate_filter(packed_docs, prefix_bytes).split(
        packed_docs, _prefix_key(prefix_bytes)
    )
    return unique_docs.unionByName(
        deduplicate_by_key(candidates, _content_hash())
    ).select("row.*")


def _prefix_key(prefix_bytes: int) -> Column:
    text = utf8_bytes("row.text")
    return struct(
        length(text).alias("length"),
        xxhash64(substring(text, 1, prefix_bytes)).alias("prefix"),
    )


def _content_hash() -> Column:
    return unhex(sha2(utf8_bytes("row.text"), 256))


def _build_candidate_filter(packed_docs: DataFrame, prefix_bytes: int) -> BloomFilter:
    prefix_keys = materialize(
        packed_docs.select(_prefix_key(prefix_bytes).alias("outline")).select(
            "outline.*"
        ),
        "outlines",
    )
    duplicate_lengths = materialize(
        _find_duplicate_keys(prefix_keys, "length"), "lengths"
    )
    duplicate_prefixes = _find_duplicate_keys(
        lookup_join(prefix_keys, duplicate_lengths, ["length"]), "length", "prefix"
    )
    return BloomFilter(
        materialize(duplicate_prefixes, "prefixes"), struct("length", "prefix")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
