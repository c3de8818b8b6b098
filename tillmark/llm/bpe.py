"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from tillmark.llm.batches import (
    to_list_array,
    arrow_batch_udf,
    split_at_boundaries,
    split_by_weight,
    slice_by_bytes,
)
from tillmark.llm.documents import utf8_bytes
from tillmark.llm.tokenizer_files import broadcast_vocabulary

# Pre-tokenization pattern for GPT-2-style vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends, regardless of context: the start of whitespace,
# and transitions from letters or digits to another character class. The ranges cover Latin, kana and
# Han letters and common punctuation, whose classes are stable across Unicode versions.
SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])"
    r"|(?<=[A-Za-zぁ-ゖァ-ヺ一-龥])(?=[!-@\[-`{-~、。，！？])"
    r"|(?<=[0-9])(?=[!-/:-~])"
)

_BATCH_BYTES = 1 << 20
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_MATCHED_CHARS = 1 << 18


class BytePairCodec:
    """Column functions that encode text to token ids and back. Both work row by row, without a shuffle.

    ``rank_file`` has a base64 token and its rank on each line. There are no special tokens:
    ``<|endoftext|>`` is encoded as ordinary text. Text longer than ``piece_chars`` is encoded in
    chunks, split only at boundaries that do not change the resulting ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, piece_chars: int = 1 << 15
    ) -> None:
        if piece_chars < 1:
            raise ValueError("piece_chars must be positive.")
        self._rank_file = broadcast_vocabulary(spark, rank_file)
        self._piece_chars = piece_chars

    def encode(self, text: Column | str) -> Column:
        """Encode text as ``array<int>`` token ids. Null or empty text gives ``[]``; invalid UTF-8 becomes U+FFFD."""
        rank_file = self._rank_file
        piece_chars = self._piece_chars

        @arrow_batch_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(_ranks(rank_file.value), piece_chars)
            yield from map(encoder.encode, slice_by_bytes(batches, _BATCH_BYTES))

        return encode_texts(utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, so no data is lost if the sequence ends mid-character.

        Return null if the array is null or contains a null or out-of-vocabulary id.
        """
        rank_file = self._rank_file

        @arrow_batch_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(_ranks(rank_file.value))
            for batch in batches:
                for row_slice in split_by_weight(
                    batch.value_lengths().fill_null(0).to_numpy(), _BATCH_BYTES
                ):
                    yield decoder.decode(batch[row_slice])

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""
        rank_file = self._rank_file
        piece_chars = self._piece_chars

        @arrow_batch_udf("ids array<int>, decoded binary")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks = _ranks(rank_file.value)
            encoder = _Encoder(ranks, piece_chars)
            decoder = _Decoder(ranks)
            for ids in map(encoder.encode, slice_by_bytes(batches, _BATCH_BYTES)):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

        return encode_and_decode(utf8_bytes(text))


def _ranks(contents: bytes) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, contents.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], piece_chars: int) -> None:
        self._ranks = ranks
        self._piece_chars = piece_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._merging: tiktoken.Encoding | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._encode_text(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return to_list_array(pa.array(np.concatenate(ids)), map(len, ids))

    def _encode_text(self, text: str) -> np.ndarray:
        chunks = split_at_boundaries(text, SAFE_BOUNDARY, self._piece_chars)
        return np.concatenate(
            [np.array(self._encode_piece(chunk), np.int32) for chunk in chunks]
        )

    def _encode_piece(self, chunk: str) -> list[int]:
        if len(chunk) <= _MAX_MATCHED_CHARS:
            return self._splitting.encode_ordinary(chunk)
        self._merging = self._merging or self._encoding(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._merging.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


class _Decoder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._unknown + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        decoded = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)
