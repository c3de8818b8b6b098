"""Test exact deduplication by length, prefix and full content."""

import pytest

from tests.llm.support import (
    assert_matches_reference_sql,
    create_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark.llm import queries, sieve
from tillmark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_groups(rows):
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(member_ids), doc_id == keep_id


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.exact_duplicates(spark, corpus_dir), "exact_duplicates", corpus_dir
    )


@pytest.mark.parametrize("word_bits", [1, 64])
def test_each_step_distinguishes_texts_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    rows = [
        (1, "abcdef"),
        (2, "abcdef"),
        (3, "abcdeX"),
        (4, "Xbcdef"),
        (5, "abcdef "),
        (6, "ABCDEF"),
    ]
    groups_df = find_exact_duplicates(create_documents_df(spark, rows), prefix_bytes=3)
    assert_rows(
        groups_df,
        [(1, 2, 2, False), (2, 2, 2, True), *((n, n, 1, True) for n in (3, 4, 5, 6))],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_cases_and_skewed_duplicate_group(spark):
    rows = edge_case_documents() + [(100 + n, "the same notice") for n in range(300)]
    groups_df = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS), list(reference_groups(rows))
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(create_documents_df(spark, edge_case_documents()))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, group in zip(
            edge_case_documents(), reference_groups(edge_case_documents())
        )
        if group[-1]
    }
    assert_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), list(expected))


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(create_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
