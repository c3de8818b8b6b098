"""Test the quality classifier on held-out documents and with insufficient labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tillmark.llm import queries
from tillmark.llm.documents import read_table
from tillmark.llm.quality import (
    QualityModel,
    drop_low_quality_documents,
    fit_quality_model,
    is_held_out,
)
from tillmark.llm.text_statistics import text_statistics

# Synthetic text, deliberately corrupted to be low quality.
JUNK = [
    (200 + n, "!! ".join(generate_text(n, 60 + n).upper().split())) for n in range(25)
]
CLEAN = [(300 + n, generate_text(n, 1 + n * n // 4)) for n in range(60)]
LABELS = [(doc_id, 0) for doc_id, _ in JUNK] + [(doc_id, 1) for doc_id, _ in CLEAN]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir)
    rows = scores_df.collect()
    true_labels = dict(read_sample_rows(corpus_dir, "labels", "doc_id", "quality"))
    assert len(rows) == len(read_sample_rows(corpus_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
    assert "Exchange" not in get_physical_plan(scores_df)


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    original_model = fit_quality_model(spark, data_dir)
    flipped_model = fit_quality_model(spark, str(tmp_path))
    assert np.allclose(original_model.poor.whitening, flipped_model.poor.whitening)
    assert np.allclose(original_model.good.mean, flipped_model.good.mean)


@pytest.mark.usefixtures("no_broadcast")
def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    docs = create_documents_df(spark, JUNK + CLEAN)
    ignored_labels = [*LABELS[:5], (None, 0), (300, None), (301, 7), (999, 0)]
    model = QualityModel.fit(
        docs, create_labels_df(spark, LABELS + ignored_labels), pooling=1, ridge=3
    )
    scored_df = docs.select("doc_id", text_statistics("text"), model.score("text"))
    _, features, scores = map(np.array, zip(*collect_sorted_rows(scored_df)))
    features_by_class = features[: len(JUNK)], features[len(JUNK) :]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in features_by_class
    ) / len(features)
    precision = np.linalg.inv(pooled_cov + 3 * np.eye(len(pooled_cov)))
    offsets = [
        (len(samples) + 1, features - samples.mean(axis=0))
        for samples in features_by_class
    ]
    poor_density, good_density = (
        weight * np.exp(-((offset @ precision) * offset).sum(axis=1) / 2)
        for weight, offset in offsets
    )
    assert np.allclose(scores, good_density / (poor_density + good_density))


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, JUNK + CLEAN + edge_case_documents())
    )
    model = QualityModel.fit(docs, create_labels_df(spark, LABELS))
    scores = dict(docs.select("text", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert (
        max(scores[text] for _, text in JUNK)
        < 0.3
        < min(scores[text] for _, text in [*CLEAN, edge_case_documents()[-1]])
    )
    filtered_df = drop_low_quality_documents(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        collect_sorted_rows(filtered_df, "doc_id", "text"),
        [row for row in CLEAN + edge_case_documents() if scores[row[1]] >= 0.3],
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(300, 1), (310, 1), (320, 1)], 0.8)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs = create_documents_df(spark, JUNK + CLEAN)
    model = QualityModel.fit(docs, create_labels_df(spark, labels))
    assert np.allclose(docs.select(model.score("text")).collect(), expected)


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert (
        drop_low_quality_documents(
            docs, QualityModel.fit(docs, create_labels_df(spark, LABELS))
        ).collect()
        == []
    )
