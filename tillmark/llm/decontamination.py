"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds word-level suffix arrays over its own documents, one shard at a time, so no text
is shuffled. Every suffix of every benchmark item is binary-searched in every shard to find its
longest exact match and the range of all positions that share a window with it.

Words are sequences of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. The
benchmark (``item_id``, ``text``) is broadcast in bounded-size blocks, with one corpus scan per
block. Task memory depends on the block size, the shard size and the task's longest document.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillmark.llm.batches import arrow_batch_udf, split_by_weight, slice_by_bytes
from tillmark.llm.documents import document_key, utf8_bytes
from tillmark.llm.sieve import split_by_matches
from tillmark.llm.word_search import ShardSearch, Words
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 3 << 20


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark overlaps, returning ``doc_id``, ``n_words``, ``n_hit`` and ``matches`` for each row.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. ``matches``
    lists each maximal span covered by one item's windows as ``start``, ``end`` and ``item_id``, using
    zero-based, end-exclusive word offsets. ``n_hit`` counts the words covered by any span.

    Null text and text without words never match. Duplicate documents each produce a row, duplicate
    items count once, and items with a null id still match. Other columns are ignored. An empty
    benchmark produces no matches, and an empty corpus produces no rows.
    """
    results, *other_results = _match_benchmark_blocks(
        docs, benchmark, window, block_bytes
    )
    matches = col("matches")
    if other_results:
        other_matches = reduce(DataFrame.union, other_results).select(
            "key", explode("matches").alias("match")
        )
        other_matches = materialize(
            other_matches.groupBy("key").agg(collect_set("match").alias("later")),
            "matches",
        )
        results = lookup_join(
            materialize(results, "matches"), other_matches, ["key"], "left"
        )
        matches = coalesce(concat("matches", "later"), "matches")
    sorted_matches = results.select(
        "key.doc_id", "n_words", sort_array(matches).alias("matches")
    )
    return sorted_matches.select(
        "doc_id", "n_words", _count_covered_words("matches").alias("n_hit"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_overlaps` finds a match. Keep the rest unchanged, including duplicates."""
    results = reduce(
        DataFrame.union, _match_benchmark_blocks(docs, benchmark, window, block_bytes)
    )
    contaminated_keys = (
        results.filter(size("matches") > 0)
        .select("key", lit(True).alias("hit"))
        .distinct()
    )
    clean_docs, candidates = split_by_matches(
        docs, materialize(contaminated_keys, "contaminated")
    )
    return clean_docs.union(candidates.filter(isnull("hit")).select("row")).select(
        "row.*"
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each item's longest exact word sequence match in the corpus, with no minimum length.

    Return one row per ``item_id`` that shares a word with the corpus, with the match length
    (``n_words``) and one occurrence (``item_start``, ``doc_id``, ``doc_start``). This shows how close
    an uncontaminated item is to the match threshold.
    """
    texts = docs.select("doc_id", utf8_bytes("text").alias("text"))
    schema = f"item_id {_get_column_type(benchmark, 'item_id')}, n_words long, item_start long, "
    schema += f"doc_id {_get_column_type(docs, 'doc_id')}, doc_start long"

    def match_block(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids = block.value[0]
            items = Words.of(block.value[1])
            for batch in batches:
                for row_slice in split_by_weight(
                    pc.binary_length(batch["text"]).to_numpy() + 1, _SHARD_BYTES
                ):
                    yield ShardSearch(
                        batch["text"][row_slice], item_ids, items
                    ).longest_per_item(batch["doc_id"][row_slice])

        return texts.mapInArrow(search_shards, schema)

    shard_matches = reduce(
        DataFrame.union, map(match_block, _blocks(benchmark, block_bytes))
    )
    longest_match = F.max(struct("n_words", "item_start", "doc_id", "doc_start"))
    return (
        shard_matches.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the items into blocks based on their total size, and broadcast each block's ids and texts."""
    items = benchmark.select("item_id", utf8_bytes("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(length("text") + 8)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    for block_index in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block.columns)
        yield benchmark.sparkSession.sparkContext.broadcast((ids, texts))


def _match_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> list[DataFrame]:
    """Return one DataFrame per benchmark block, with ``(key, n_words, matches)`` for every document."""
    if window < 1:
        raise ValueError("window must be positive.")
    schema = f"n_words long, matches array<struct<start: long, end: long, item_id: {_get_column_type(benchmark, 'item_id')}>>"

    def match_block(block: Broadcast) -> DataFrame:
        @arrow_batch_udf(schema)
        def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            item_ids = block.value[0]
            items = Words.of(block.value[1])
            for shard in slice_by_bytes(batches, _SHARD_BYTES):
                yield ShardSearch(shard, item_ids, items).matches_per_document(window)

        search_result = search_shards(utf8_bytes("text"))
        return docs.select(
            document_key().alias("key"), search_result.alias("found")
        ).select("key", "found.*")

    return [match_block(block) for block in _blocks(benchmark, block_bytes)]


def _count_covered_words(sorted_matches_col: str) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["end"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    initial_value = struct(
        *(lit(0).cast("long").alias(name) for name in ("words", "end"))
    )
    return aggregate(sorted_matches_col, initial_value, merge_match)["words"]
