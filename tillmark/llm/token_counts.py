"""Count tokens with an Arrow UDF that encodes in batches and returns only the counts.

Texts are split at the start of each whitespace run if the tokenizer's configuration shows that no token
spans such a boundary. Long texts then need no more memory than short ones, and duplicate chunks
in a batch are encoded only once. Batches are sized by bytes rather than rows.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillmark.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    split_at_boundaries,
    slice_by_bytes,
)
from tillmark.llm.bpe import SAFE_BOUNDARY
from tillmark.llm.documents import utf8_bytes
from tillmark.llm.tokenizer_files import broadcast_vocabulary

# The tokenizer libraries use over 100 times the input size in memory while encoding.
_ENCODE_BATCH_BYTES = 1 << 15
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

_WHITESPACE_CHARS = [
    char for char in map(chr, range(1 << 16)) if char.isspace() or char == _SPACE_MARKER
]
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def token_count(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: str,
    batch_bytes: int = 8 << 20,
) -> Column:
    """Return the number of tokens in each row's full text as a long, without a shuffle.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``.
    No special tokens are added and nothing is truncated or padded; special tokens in the text follow the
    library's default behaviour. Null and empty texts have 0 tokens, and invalid UTF-8 counts as U+FFFD.
    """
    tokenizer_classes = {"json": _JsonTokenizer, "model": _SentencePieceTokenizer}
    tokenizer_cls = tokenizer_classes.get(tokenizer_file.rpartition(".")[2])
    if tokenizer_cls is None:
        raise ValueError(f"Expected a .json or .model file, got {tokenizer_file}.")
    vocabulary = broadcast_vocabulary(spark, tokenizer_file)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_cls(vocabulary.value)
        for texts in slice_by_bytes(batches, batch_bytes):
            chunks, text_offsets = _split_texts(texts, tokenizer.cut_before)
            encoded = pc.dictionary_encode(chunks)
            lengths = []
            for unique_chunks in slice_by_bytes(
                [encoded.dictionary], _ENCODE_BATCH_BYTES
            ):
                lengths += tokenizer.lengths(
                    [
                        chunk.decode(errors="replace")
                        for chunk in unique_chunks.to_pylist()
                    ]
                )
            cumulative_counts = np.concatenate(
                [[0], np.array(lengths, np.int64)[encoded.indices.to_numpy()].cumsum()]
            )
            yield pa.array(np.diff(cumulative_counts[text_offsets]))

    return count_tokens.asNondeterministic()(tokenizer_cls.prepared(utf8_bytes(text)))


def _split_texts(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and each text's offset into them. A text is never split just before its last byte."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        np.isin(np.arange(256), list(delimiters))[data[1:]]
        & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    )
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class _JsonTokenizer:
    """Hugging Face tokenizer adapter. Texts are split only for plain byte-level tokenizers, otherwise encoded whole."""

    def __init__(self, file: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._added = [token["content"] for token in added_tokens]
        is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"] or any(map(str.isspace, token["content"]))
                for token in added_tokens
            )
        )
        self.cut_before = b" \t\r\n" if is_plain_byte_level else b""

    @staticmethod
    def prepared(text: Column) -> Column:
        return text

    def lengths(self, chunks: list[str]) -> list[int]:
        if (
            len(chunks) == 1
            and self.cut_before
            and not any(token in chunks[0] for token in self._added)
        ):
            return [
                sum(
                    self._encode([part])[0]
                    for part in split_at_boundaries(
                        chunks[0], SAFE_BOUNDARY, _ENCODE_BATCH_BYTES
                    )
                )
            ]
        return self._encode(chunks)

    def _encode(self, chunks: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            )
        )


class _SentencePieceTokenizer:
    """SentencePiece adapter. Each chunk's leading space is stripped because the model's dummy prefix replaces it."""

    def __init__(self, file: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=file)
        vocabulary = self._model.id_to_piece(list(range(len(self._model))))
        has_cross_word_tokens = any(
            _SPACE_MARKER in token.lstrip(_SPACE_MARKER) for token in vocabulary
        )
        adds_dummy_prefix = self._model.normalize("a") == f"{_SPACE_MARKER}a"
        self.cut_before = (
            b" " if adds_dummy_prefix and not has_cross_word_tokens else b""
        )

    @staticmethod
    def prepared(text: Column) -> Column:
        return concat(lit(b" "), text)

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode([chunk[1:] for chunk in chunks], num_threads=1))
        )
