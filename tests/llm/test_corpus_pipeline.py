"""Test the corpus pipeline, from raw documents to token ids, on injected documents and edge cases."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from tillmark.scratch import materialize


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, corpus_dir, tmp_path):
    rows = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    good_ids = {
        doc_id
        for doc_id, quality in read_sample_rows(
            corpus_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    # Reverse the words of high-quality documents to get texts with the same statistics that resemble no other text.
    texts_by_length = sorted(
        {text for doc_id, text in rows if doc_id in good_ids}, key=len, reverse=True
    )
    near_dup, exact_dup, contaminated, clean = (
        " ".join(reversed(text.split(" "))) for text in texts_by_length[0:40:10]
    )
    item_text = read_sample_rows(corpus_dir, "benchmark", "text")[0][0]
    injected = [
        near_dup,
        f"{near_dup} end",
        exact_dup,
        exact_dup,
        f"{contaminated} {item_text}",
        "!! ".join(clean.upper().split()),
        clean,
    ]
    create_documents_df(spark, rows + list(enumerate(injected, 5000))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{corpus_dir}/{table}.parquet")

    result = collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id", "decoded_sha256"
    )
    assert_rows(
        [row for row in result if row[0] >= 5000],
        [(n, digest(injected[n - 5000])) for n in (5000, 5003, 5006)],
    )
    assert len({text_hash for _, text_hash in result}) == len(result) > 0.6 * len(rows)


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_cases_and_empty_input(spark, data_root, rows):
    docs = materialize(
        with_conflicting_columns(create_documents_df(spark, rows)), "documents"
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs, f"{data_root}/sf0.001"), "kept")
        assert filtered_df.dtypes == docs.dtypes
        assert set(collect_sorted_rows(filtered_df, "doc_id", "text")) <= set(
            rows
        ) and filtered_df.isEmpty() == (not rows)
    encoded_df = encode(spark, docs, f"{data_root}/sf0.001")
    assert_rows(
        collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256"),
        [(doc_id, digest(text)) for doc_id, text in rows],
    )
