"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
)

from tillmark.llm.bpe import BytePairCodec
from tillmark.llm.decontamination import find_benchmark_overlaps
from tillmark.llm.documents import read_table, utf8_bytes
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.main_text import extract_main_text
from tillmark.llm.quality import MIN_SCORE, fit_quality_model, is_held_out
from tillmark.llm.repeats import remove_repeats
from tillmark.llm.sharding import assign_shards, build_duplicate_edges, text_size
from tillmark.llm.simhash import find_near_duplicate_groups
from tillmark.llm.token_counts import token_count
from tillmark.llm.tokenizer_files import vocabulary_path
from tillmark.llm.warc.pages import archive_pages, restore_pages
from tillmark.scratch import output_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive pages to the new directory ``target``, then read back their record metadata and payload digests."""
    archive_dir = output_folder(spark, target)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)

    def summarize_payload(payload: Column) -> Column:
        size = length(payload).cast("long")
        return struct(
            size.alias("payload_bytes"), sha2(payload, 256).alias("payload_digest")
        )

    return restore_pages(spark, archive_dir, summarize_payload).select(
        "page_id", "payload.*", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(
        array_distinct(array_compact(col("matches.item_id").cast("array<string>")))
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    ``grown_shard`` is null because assignment is size-based, so adding a shard requires a full reassignment.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        text_size().alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(doc_sizes, build_duplicate_edges(docs), shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the 20% holdout set."""
    score = fit_quality_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document retained from that group."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", sha2(utf8_bytes("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    n_tokens = token_count(
        spark, "text", vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    doc_counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return doc_counts.withColumn("over_limit", col("n_tokens") > limit)
