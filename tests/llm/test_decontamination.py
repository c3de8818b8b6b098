"""Test benchmark overlap detection against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest

from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    find_longest_matches,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[words[start : start + window]].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_documents_df(spark, items).toDF("item_id", "text")
    )


def summarize_overlaps(overlaps_df):
    return [
        (*row[:3], sorted({str(match.item_id) for match in row.matches}))
        for row in overlaps_df.collect()
    ]


EDGE_CASE_ITEMS = [
    (1, " ".join(generate_text(4, 100).split()[20:45])),
    (1, " ".join(generate_text(4, 100).split()[20:45])),
    (2, " ".join(generate_text(5, 80).split()[-10:])),
    (None, generate_text(2, 90)),
    (3, None),
    (4, "?!"),
    (5, "ÉCOLE X"),
    (6, "école"),
    (7, " ".join(generate_text(7, 30_000).split()[-1500:])),
]


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir):
    tables = read_sample_rows(
        corpus_dir, "documents", "doc_id", "text"
    ), read_sample_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (*row[:3], len(row[3]), digest(",".join(row[3])), row[2] > 0)
        for row in reference_overlaps(*tables)
    ]
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_matches_report_offsets_and_never_span_documents(spark):
    docs = create_documents_df(
        spark, [(1, "x A-b, c d! y a b c"), (2, "z a b"), (3, "c d"), (4, "lone")], 1
    )
    overlaps_df = find_benchmark_overlaps(
        docs,
        create_benchmark_df(spark, [(7, "a b c d e"), (8, "d y"), (9, "Lone.")]),
        window=3,
    )
    expected = [
        (1, 9, 8, [(1, 5, 7), (4, 6, 8), (6, 9, 7)]),
        (2, 3, 0, []),
        (3, 2, 0, []),
        (4, 1, 1, [(0, 1, 9)]),
    ]
    assert_rows(overlaps_df, expected)


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_repetitive_texts_with_single_or_multiple_benchmark_blocks(spark, block_bytes):
    rng = random.Random(1)
    rows = [
        (n % 50, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(60)
    ] + [(70, "a " * 300)] * 2
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(3, 14)))) for n in range(12)
    ] + [(20, "a " * 30)]
    overlaps_df = find_benchmark_overlaps(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        5,
        block_bytes,
    )
    assert_rows(
        summarize_overlaps(overlaps_df), list(reference_overlaps(rows, items, 5))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_reports_and_drops_contaminated_edge_case_rows(spark):
    rows = edge_case_documents()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = create_benchmark_df(spark, EDGE_CASE_ITEMS)
    expected = list(reference_overlaps(rows, EDGE_CASE_ITEMS))
    assert_rows(summarize_overlaps(find_benchmark_overlaps(docs, benchmark)), expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"),
        [row for row, overlap in zip(rows, expected) if not overlap[2]],
    )


def test_finds_longest_matches_across_shards(spark):
    rng = random.Random(2)
    rows, items = (
        [(n, " ".join(rng.choices("abc", k=25))) for n in range(size)]
        for size in (30, 8)
    )
    matches = find_longest_matches(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [*items, (99, "unseen")]),
    ).collect()
    assert sorted(row.item_id for row in matches) == list(range(8))
    for item_id, length, item_start, doc_id, doc_start in matches:
        item_words, doc_words = split_words(items[item_id][1]), split_words(
            rows[doc_id][1]
        )
        assert length == max(
            SequenceMatcher(None, item_words, split_words(text))
            .find_longest_match()
            .size
            for _, text in rows
        )
        assert (
            item_words[item_start : item_start + length]
            == doc_words[doc_start : doc_start + length]
        )


def test_handles_long_repetitive_item_and_high_match_count(spark):
    docs = create_documents_df(spark, [(1, "a " * 30_000), (2, "b x " * 100_000)], 1)
    benchmark = create_benchmark_df(spark, [(1, "a " * 40_000), (2, "b")])
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs, benchmark), "doc_id", "n_hit"
    ) == [(1, 30_000), (2, 100_000)]
    assert collect_sorted_rows(
        find_longest_matches(docs, benchmark), "item_id", "n_words"
    ) == [(1, 30_000), (2, 1)]


def test_empty_tables(spark):
    assert (
        find_benchmark_overlaps(
            create_documents_df(spark, []), create_benchmark_df(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    overlaps_df = find_benchmark_overlaps(
        create_documents_df(spark, [(1, "two words"), (2, None)]),
        create_benchmark_df(spark, []),
    )
    assert_rows(overlaps_df, [(1, 2, 0, []), (2, 0, 0, [])])


def test_polynomial_hash_collision_does_not_extend_longest_match(spark):
    # The Thue-Morse sequence and its complement have equal polynomial hashes modulo 2**64.
    prefix = [f"w{n}" for n in range(2100)]
    item_text, doc_text = (
        " ".join(prefix + [alphabet[n.bit_count() % 2] for n in range(2048)])
        for alphabet in ("ab", "ba")
    )
    matches_df = find_longest_matches(
        create_documents_df(spark, [(7, doc_text)]),
        create_documents_df(spark, [(1, item_text)]).toDF("item_id", "text"),
    )
    assert_rows(matches_df, [(1, 2100, 0, 7, 0)])
