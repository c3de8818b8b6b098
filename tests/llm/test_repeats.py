"""Test repeated substring removal against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillmark.llm import queries, repeats
from tillmark.llm.repeats import remove_repeats


def reference_remove_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_reference(result_df, rows, window):
    actual = [
        (doc_id, size, list(map(tuple, spans)), remaining)
        for doc_id, size, spans, remaining in result_df.collect()
    ]
    assert_rows(actual, list(reference_remove_repeats(rows, window)))


@pytest.fixture
def spans_per_passage(monkeypatch):
    """Record the span count per passage for each search. Each span is joined to every copy of its passage."""
    counts = []
    original_search = repeats._spans_in_passages

    def record_span_counts(*args):
        spans_df = original_search(*args)
        counts.extend(
            Counter(
                passage for passage, spans in spans_df.collect() for _ in spans
            ).values()
        )
        return spans_df

    monkeypatch.setattr(repeats, "_spans_in_passages", record_span_counts)
    return counts


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = [
        (doc_id, size, size - len(remaining), len(spans), digest(remaining))
        for doc_id, size, spans, remaining in reference_remove_repeats(
            read_sample_rows(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows(queries.repeated_spans(spark, data_dir), expected)


def test_handles_edge_cases_overlaps_and_threshold_boundary(spark):
    text = generate_text(20, 900).encode("ascii", "ignore").decode()
    at_threshold = text[:400]
    below_threshold = text[1000:1399]
    split_text = text[2000:2400]
    in_doc_repeat = text[3000:3450]
    injected = [
        *(f"{marker}{at_threshold}{marker}" for marker in "<>"),
        *(f"{marker}{below_threshold}{marker}" for marker in "<>"),
        *(split_text, split_text[:200], split_text[200:]),
        f"{in_doc_repeat}|{generate_text(21, 70)}|{in_doc_repeat}",
        *("a" * 400, "b" * 401, "xyz" * 9000, "\x00" * 500),
        *(f"{marker}{text[4000:4420]}" for marker in "éũ"),
        generate_text(7, 30_000)[16_000:17_000],
    ]
    rows = edge_case_documents() + list(enumerate(injected, 100))
    assert_matches_reference(
        remove_repeats(with_conflicting_columns(create_documents_df(spark, rows))),
        rows,
        400,
    )


@pytest.mark.usefixtures("no_broadcast")
def test_splits_skewed_anchors_without_missing_repeats(spark):
    rng = random.Random(0)
    boilerplate = "a notice that a third of all documents carry"
    noise = [
        "".join(rng.choices("ab", weights=[5, 1], k=rng.randint(0, 60)))
        for _ in range(181)
    ]
    rows = [
        (n, noise[n] + boilerplate * (n % 3 == 0) + noise[n + 1][::-1])
        for n in range(180)
    ]
    assert_matches_reference(
        remove_repeats(
            create_documents_df(spark, rows), min_bytes=25, passages_per_anchor=2
        ),
        rows,
        25,
    )


@pytest.mark.parametrize("copies", [30, 1100])
def test_duplicate_rows_do_not_multiply_spans_per_passage(
    spark, spans_per_passage, copies
):
    first = generate_text(22, 110)
    second = generate_text(23, 110)
    rows = [(1, first), (None, second)] * copies + [
        (2, first[:500] + generate_text(24, 70)),
        (3, generate_text(25, 90)),
    ]
    assert_matches_reference(
        remove_repeats(create_documents_df(spark, rows)), rows, 400
    )
    assert set(spans_per_passage) == {1}


def test_merges_spans_from_skewed_anchors_before_joining_to_passage_copies(
    spark, spans_per_passage
):
    text = generate_text(26, 130)
    near_duplicates = [
        f"{text[:offset]}#{text[offset:]}" for offset in range(0, len(text), 20)
    ]
    rows = list(enumerate([text] * 20 + near_duplicates))
    assert_matches_reference(
        remove_repeats(create_documents_df(spark, rows), passages_per_anchor=10),
        rows,
        400,
    )
    assert set(spans_per_passage) == {1}


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
