"""Prefilter documents with a Bloom filter so that joins shuffle only the texts of candidate matches."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillmark.functions.ids import is_true
from tillmark.llm.documents import document_key, pack_rows
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

# A key sets one bit in each word of its block.
_WORDS = [f"_word{index}" for index in range(8)]
_WORD_BITS = 64
_KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 64 MB, regardless of the number of keys.
_MAX_BLOCKS = 1 << 20


class BloomFilter:
    """A blocked Bloom filter over the keys of a materialized table (Putze, Sanders and Singler, 2007).

    It has no false negatives, even for null keys, and a false positive rate of about 0.1% at two bytes
    per key. Its size is capped at 33 million keys, beyond which the rate rises to about one in eight at
    100 million. Use it only as a prefilter: candidates still need an exact check.
    """

    def __init__(self, rows: DataFrame, key: Column) -> None:
        num_blocks = min(rows.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        self._block = pmod(xxhash64("_hash"), lit(num_blocks))
        by_block = rows.select(xxhash64(key).alias("_hash")).groupBy(
            self._block.alias("_block")
        )
        self._blocks = materialize(
            by_block.agg(*(bit_or(_bit_mask(word)).alias(word) for word in _WORDS)),
            "sieve",
        )

    def mark(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add a ``suspect`` flag that is false only when ``key`` is definitely not in the filter."""
        hashed = rows.withColumn("_hash", xxhash64(key))
        joined = hashed.join(
            broadcast(self._blocks), self._block == col("_block"), "left"
        )
        all_bits_set = reduce(
            and_, (col(word).bitwiseAND(_bit_mask(word)) != 0 for word in _WORDS)
        )
        return joined.withColumn("suspect", is_true(all_bits_set)).drop(
            "_hash", "_block", *_WORDS
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and candidate matches, in that order."""
        flagged = self.mark(rows, key)
        return flagged.filter(~col("suspect")).drop("suspect"), flagged.filter(
            "suspect"
        ).drop("suspect")


def split_by_matches(
    docs: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents, packed as ``row``, into definite non-matches and candidates left-joined to ``matches``.

    ``matches`` must be a materialized table with one row per document ``key``. The non-matches are not shuffled.
    """
    rows = pack_rows(docs)
    unmatched, candidates = BloomFilter(matches, col("key.doc_id")).split(
        rows, col("row.doc_id")
    )
    return unmatched, left_join_matches(candidates, matches, among=rows)


def left_join_matches(
    rows: DataFrame, matches: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Left-join packed documents to ``matches`` on ``key``.

    Skewed ids are detected in ``among``, which defaults to ``rows``, without reading the texts.
    """
    id_hash = xxhash64("row.doc_id").alias("id_hash")
    keyed = rows.select(
        "row", id_hash, document_key("row.doc_id", "row.text").alias("key")
    )
    matches = matches.withColumn("id_hash", xxhash64("key.doc_id"))
    probe = (rows if among is None else among).select(id_hash)
    return lookup_join(
        keyed, matches, ["id_hash", "key"], "left", skew_probe=probe
    ).drop("id_hash")


def _bit_mask(word: str) -> Column:
    bit_index = shiftright("_hash", 8 * _WORDS.index(word)).bitwiseAND(_WORD_BITS - 1)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
