"""Split texts into overlapping, content-defined passages so that identical substrings get the same key.

A *window* is any substring of a given length. Its *anchor* is the minimum hash of its substrings of a
shorter length (a minimizer), and a *passage* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, substring, transform

from tillmark.llm.batches import GOLDEN_RATIO, arrow_batch_udf, slice_by_bytes

_BATCH_BYTES = 1 << 20
# Windows hashed per chunk; small enough for the working arrays to fit in the CPU cache.
_HASHED_WINDOWS = 1 << 14


def extract_anchored_passages(text_col: str, window: int, anchor_bytes: int) -> Column:
    """Return the byte range, anchor, anchor occurrence count and digest of each passage in a binary text."""

    @arrow_batch_udf(
        "array<struct<start: int, length: int, anchor: long, occurrences: int, digest: binary>>"
    )
    def split_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "start": "int32",
            "length": "int32",
            "anchor": "int64",
            "occurrences": "int32",
            "digest": "binary",
        }
        for texts in slice_by_bytes(batches, _BATCH_BYTES):
            passages = [
                list(_split_by_anchor(text, window, anchor_bytes))
                for text in texts.to_pylist()
            ]
            yield pa.array(passages, pa.list_(pa.struct(fields)))

    return split_passages(text_col)


def extract_byte_ranges(text: Column, ranges: Column) -> Column:
    """Extract the bytes of each ``(start, length)`` range from a binary text.

    The text is bound to a lambda variable first, because a column would be copied for every range.
    """

    def slice_ranges(data: Column) -> Column:
        return transform(
            ranges,
            lambda byte_range: substring(
                data, byte_range["start"] + 1, byte_range["length"]
            ),
        )

    return transform(array(text), slice_ranges)[0]


def _split_by_anchor(text: bytes, window: int, anchor_bytes: int) -> Iterator[tuple]:
    """Yield the passages of a text, each capped at ``window`` windows even if the anchor does not change."""
    hashes_per_window = window - anchor_bytes + 1
    for offset in range(0, len(text) - window + 1, _HASHED_WINDOWS):
        chunk = text[offset : offset + _HASHED_WINDOWS + window - 1]
        hashes = _reduce_sliding_windows(
            np.frombuffer(chunk, np.uint8).astype(np.uint64),
            anchor_bytes,
            _combine_hashes,
        ).view(np.int64)
        anchors = _reduce_sliding_windows(hashes, hashes_per_window, np.minimum)
        boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
        for run_start, run_end in zip([0, *boundaries], [*boundaries, len(anchors)]):
            anchor = anchors[run_start]
            for start in range(run_start, run_end, window):
                last_start = min(start + window, run_end) - 1
                passage = chunk[start : last_start + window]
                occurrences = np.count_nonzero(
                    hashes[start : last_start + hashes_per_window] == anchor
                )
                yield offset + start, len(passage), int(anchor), int(
                    occurrences
                ), _digest(passage)


def _digest(passage: bytes) -> bytes:
    return blake2b(passage, digest_size=16).digest()


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the width that each result covers."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left + np.uint64(1)) * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
