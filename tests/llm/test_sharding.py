"""Test that shards are balanced, have contiguous slots, and co-locate linked documents where capacity allows."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.sharding import (
    assign_shards,
    build_duplicate_edges,
    text_size,
    write_shards,
)


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size or 0
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def collect_shard_assignments(spark, nodes, edges, num_shards, **options):
    graph_dfs = spark.createDataFrame(
        nodes, "doc_id long, size long"
    ), spark.createDataFrame(edges, "a long, b long")
    return assign_shards(*graph_dfs, num_shards, **options).collect()


def test_query_balances_bytes_and_colocates_duplicates(spark, corpus_dir):
    texts = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shard_sizes = get_shard_sizes(rows)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    assert (
        len({(text, shard_by_doc[doc_id]) for doc_id, text in texts})
        == len({text for _, text in texts})
        < len(texts)
    )


def test_label_propagation_cuts_fewer_edges_than_random_and_respects_capacity(spark):
    rng = random.Random(0)
    nodes = [(n, rng.randint(5, 15)) for n in range(800)]
    edges = [
        (a, b) for a in range(800) for b in range(a % 100, a, 100) if rng.random() < 0.7
    ]
    rows = collect_shard_assignments(spark, nodes, edges, 4, slack=0.05, max_passes=4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)
    assert (
        max(get_shard_sizes(rows).values()) <= 1.05 * sum(size for _, size in nodes) / 4
    )


@pytest.mark.usefixtures("no_broadcast")
def test_oversized_component_fills_one_shard_and_overflows(spark):
    rows = collect_shard_assignments(
        spark,
        [(n, 10) for n in range(1200)],
        [(n, 399) for n in range(400)],
        8,
        slack=0,
    )
    assert set(get_shard_sizes(rows).values()) == {1500}
    assert max(Counter(row.shard for row in rows if row.doc_id < 400).values()) >= 145


def test_handles_edge_case_rows_and_redundant_or_dangling_edges(spark):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_documents()))
    extra_edges_df = spark.createDataFrame(
        [(1, 2), (2, 1), (5, 5), (5, None), (5, 404)], "a long, b long"
    )
    nodes_df = (
        docs.withColumn("size", text_size()).drop("text").replace(1, None, "size")
    )
    rows = assign_shards(
        nodes_df, build_duplicate_edges(docs).union(extra_edges_df), 3
    ).collect()
    get_shard_sizes(rows)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_documents()
    )
    for colocated_ids in ({1, 2}, {3, 4}, {7}, {8}):
        assert len({row.shard for row in rows if row.doc_id in colocated_ids}) == 1


def test_written_shards_contain_every_row_exactly_once(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_documents()))
    write_shards(
        docs, spark.createDataFrame([(1, 2)], "a long, b long"), 3, f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(
        collect_sorted_rows(written_df, "doc_id", "text"), edge_case_documents()
    )
    shard_by_doc = dict(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert (
        set(shard_by_doc.values()) == {0, 1, 2} and shard_by_doc[1] == shard_by_doc[2]
    )


def test_empty_table(spark):
    assert collect_shard_assignments(spark, [], [], 8) == []
