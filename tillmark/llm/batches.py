"""Arrow batching utilities that limit batches by byte size, even when text lengths are skewed."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# The standard odd multiplier for mixing 64-bit hashes: 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def arrow_batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF over batches of full texts.

    Batches are off-heap in both the JVM and Python, so they are capped at a few megabytes unless the
    session sets its own limit. The UDF is marked nondeterministic to stop the optimizer from
    re-evaluating it for each reference to its result.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)
    return lambda func: arrow_udf(func, return_type).asNondeterministic()


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        weight_offset = cum_weights[start - 1] if start else 0
        end = max(
            int(np.searchsorted(cum_weights, weight_offset + max_weight, side="right")),
            start + 1,
        )
        yield slice(start, end)
        start = end


def slice_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Split batches of non-null strings into zero-copy slices of about ``target_bytes``, preserving order."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch).to_numpy() + 1, target_bytes
        ):
            yield batch[row_slice]


def split_at_boundaries(
    text: AnyStr, boundary: re.Pattern, min_length: int
) -> Iterator[AnyStr]:
    """Split text at the first ``boundary`` match after every ``min_length`` characters, dropping the delimiter."""
    start = 0
    while match := (
        boundary.search(text, start + min_length)
        if start + min_length < len(text)
        else None
    ):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its integers and concatenate the results."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def to_list_array(values: pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
