"""Chunking and batching give the same results as running the tokenizer libraries on the full text."""

import base64
import random
from functools import cache
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import element_at
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    digest,
    create_documents_df,
    edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan
from tillmark.llm import queries
from tillmark.llm.batches import split_at_boundaries
from tillmark.llm.bpe import SAFE_BOUNDARY, SPLIT_PATTERN, BytePairCodec
from tillmark.llm.token_counts import token_count
from tillmark.llm.tokenizer_files import vocabulary_path

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sdé1²中。,!▁́😀",
    " ",
    "  ",
    "'ll",
    "'re",
    "word",
    "<|endoftext|>",
    "<s>",
]


def tokenizer_edge_case_documents():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    no_whitespace_texts = [
        "中文，没有空格。" * 9000,
        "x1" * 20_000 + "<|endoftext|>" * 3000,
    ]
    return edge_case_documents() + list(
        enumerate(random_texts + no_whitespace_texts, 100)
    )


@cache
def plain_encoding():
    lines = Path(vocabulary_path(queries.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, vocabulary_path(queries.RANK_FILE), piece_chars=3)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_safe_boundaries_preserve_split_pattern_matches(text):
    chunked_matches = [
        match
        for chunk in split_at_boundaries(text, SAFE_BOUNDARY, 1)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert chunked_matches == regex.findall(SPLIT_PATTERN, text)


def test_chunked_encoding_matches_full_text_and_round_trips(spark, codec):
    rows = tokenizer_edge_case_documents()
    encoded_df = with_conflicting_columns(create_documents_df(spark, rows)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, plain_encoding().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)


def test_encodes_whitespace_run_exceeding_library_limit(spark, codec):
    text = "before" + " " * 1_200_000 + "after"
    encoded_df = create_documents_df(spark, [(1, text)], 1).select(
        codec.encode("text").alias("ids")
    )
    last_id, decoded = encoded_df.select(
        element_at("ids", -1), codec.decode("ids")
    ).first()
    assert [last_id] == plain_encoding().encode_ordinary(" after")
    assert decoded == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, codec):
    partial_utf8_token = plain_encoding().encode_single_token(b"\xe4")
    token_id_lists = [[partial_utf8_token], [], None, [None], [-1], [5, 10**6]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    assert_rows(
        df.select("n", codec.decode("ids")),
        list(enumerate([b"\xe4", b"", None, None, None, None])),
    )


def test_round_trip_query(spark, corpus_dir):
    documents = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = [
        (doc_id, plain_encoding().encode_ordinary(text), text)
        for doc_id, text in documents
    ]
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert_rows(
        result_df,
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, ids, text in encoded
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = tokenizer_edge_case_documents()
    count_tokens = reference_token_counter(name)
    token_count_col = token_count(
        spark, "text", vocabulary_path(name), batch_bytes=4096
    )
    result_df = with_conflicting_columns(create_documents_df(spark, rows)).select(
        "doc_id", token_count_col
    )
    assert_rows(result_df, [(doc_id, count_tokens(text)) for doc_id, text in rows])


def test_token_counts_query(spark, corpus_dir):
    count_tokens = reference_token_counter(queries.COUNTING_TOKENIZER)
    expected_counts = [
        (doc_id, len(text.encode()), count_tokens(text))
        for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[-1] > 512) for row in expected_counts],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, codec, rows):
    token_count_col = token_count(
        spark, "text", vocabulary_path(queries.COUNTING_TOKENIZER)
    )
    result_df = create_documents_df(spark, rows, 1).select(
        codec.decode(codec.encode("text")), token_count_col
    )
    assert_rows(result_df, [(b"", 0)] * len(rows))
