"""Test that the Bloom filter has no false negatives, a low false positive rate and a bounded size."""

from pyspark.sql.functions import col, count_if

from tests.support import assert_rows
from tillmark.llm import sieve
from tillmark.llm.sieve import BloomFilter

KEYS, OTHERS = 20_000, 200_000


def count_bloom_filter_hits(spark) -> tuple[int, int]:
    """Build a Bloom filter and return its true positive and false positive counts."""
    _, candidates_df = BloomFilter(spark.range(KEYS), col("id")).split(
        spark.range(KEYS + OTHERS), col("id")
    )
    return candidates_df.agg(
        count_if(col("id") < KEYS), count_if(col("id") >= KEYS)
    ).first()


def test_no_false_negatives_and_low_false_positive_rate(spark):
    true_positives, false_positives = count_bloom_filter_hits(spark)
    assert true_positives == KEYS
    assert false_positives < OTHERS / 500


def test_false_positive_rate_increases_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", KEYS * sieve._MAX_BLOCKS // 100_000_000)
    true_positives, false_positives = count_bloom_filter_hits(spark)
    assert true_positives == KEYS
    assert OTHERS / 10 < false_positives < OTHERS / 7


def test_handles_null_keys_duplicate_keys_and_empty_input(spark):
    df = spark.sql("SELECT * FROM VALUES (NULL), (1), (1), (2) AS rows(id)")
    keys_df = df.filter("id IS DISTINCT FROM 2")
    assert_rows(
        BloomFilter(keys_df, col("id")).mark(df, col("id")),
        [(None, True), (1, True), (1, True), (2, False)],
    )
    assert BloomFilter(df.limit(0), col("id")).split(df, col("id"))[1].isEmpty()
