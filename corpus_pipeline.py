"""Prepare raw documents for training: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the data directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of
its input rows with all columns unchanged. Null text is treated as empty, ids may be null or
duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from tillmark.llm.bpe import BytePairCodec
from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.documents import read_table
from tillmark.llm.exact_dedup import drop_exact_duplicates
from tillmark.llm.quality import drop_low_quality_documents, fit_quality_model
from tillmark.llm.queries import RANK_FILE
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.llm.tokenizer_files import vocabulary_path
from tillmark.scratch import output_folder, scratch_scope
from tillmark.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the labelled data in ``sf_dir``. Does not deduplicate."""
    return drop_low_quality_documents(docs, fit_quality_model(spark, sf_dir))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded bytes' SHA-256."""
    codec = BytePairCodec(spark, vocabulary_path(RANK_FILE))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``<output_dir>/<stage name>`` and read back by the next stage.
    ``output_dir`` defaults to a new shared directory. Scratch files are removed after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sources",
        help="folder holding documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(session_builder().getOrCreate(), options.sources, options.target)
