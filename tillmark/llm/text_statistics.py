"""Compute language-independent text statistics, transformed to be approximately normally distributed."""

import re
import unicodedata
from collections import Counter
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillmark.llm.batches import arrow_batch_udf, split_at_boundaries
from tillmark.llm.documents import utf8_bytes

# Each entry is (numerator, denominator, typical ratio in ordinary prose).
_RATIO_FEATURES = (
    ("upper_case", "characters", 0.02),
    ("digits", "characters", 0.01),
    ("stops", "characters", 0.03),
    ("symbols", "characters", 0.01),
    ("short_words", "words", 0.3),
    ("stuttered_words", "words", 0.01),
    ("reused_words", "words", 0.15),
    ("repeated_lines", "lines", 0.05),
)
# Pseudocounts of ordinary prose added to every text, so that short texts are smoothed towards typical values.
_PRIOR_COUNTS = {"characters": 200, "words": 30, "lines": 20}
# The prior grows by this fraction of the text, so all statistics saturate and length alone never makes an outlier.
_PRIOR_RATIO = 0.05

STATISTICS = ("length", "word_length", *(feature for feature, _, _ in _RATIO_FEATURES))

_CHARACTER_CLASSES = ("letters", "upper_case", "digits", "spaces", "stops", "symbols")
# Word reuse is counted within windows of this many words, which makes it independent of text length.
_WINDOW_WORDS = 50
_CHUNK_CHARS = 1 << 20
_WHITE_SPACE = re.compile(r"(?=\s)")


def text_statistics(text: Column | str) -> Column:
    """Compute :data:`STATISTICS` for the full text, as log lengths and log-odds of ratios. All values are finite."""
    class_lookup = np.array(
        [
            _CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(1 << 16)
        ],
        np.uint8,
    )

    @arrow_batch_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = (
            _count_text_features(text.as_py().decode(errors="replace"), class_lookup)
            for text in texts
        )
        return pa.array(map(_transform_counts, counts), pa.list_(pa.float64()))

    return compute_statistics(utf8_bytes(text))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "spaces"
    if character in ".,;:'’、。，":
        return "stops"
    if category == "Lu":
        return "upper_case"
    return {"L": "letters", "M": "letters", "N": "digits"}.get(category[0], "symbols")


def _count_text_features(text: str, class_lookup: np.ndarray) -> Counter:
    line_hashes = [hash(line) for line in text.splitlines() if line]
    counts = Counter(
        characters=len(text),
        lines=len(line_hashes),
        repeated_lines=len(line_hashes) - len(set(line_hashes)),
    )
    for chunk in split_at_boundaries(text, _WHITE_SPACE, _CHUNK_CHARS):
        class_ids = class_lookup.take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), mode="clip"
        )
        counts.update(dict(zip(_CHARACTER_CLASSES, np.bincount(class_ids).tolist())))
        words = chunk.split()
        windows = (
            words[start : start + _WINDOW_WORDS]
            for start in range(0, len(words), _WINDOW_WORDS)
        )
        counts.update(
            words=len(words),
            short_words=sum([word.isalpha() for word in words if len(word) <= 3]),
            stuttered_words=sum(map(eq, words, words[1:])),
            reused_words=len(words) - sum(len(set(window)) for window in windows),
        )
    return counts


def _transform_counts(counts: Counter) -> list[float]:
    priors = {
        unit: pseudocount + _PRIOR_RATIO * counts[unit]
        for unit, pseudocount in _PRIOR_COUNTS.items()
    }
    totals = {unit: counts[unit] + prior for unit, prior in priors.items()}
    values = [
        log(totals["words"] / priors["words"]),
        log(totals["characters"] / totals["words"]),
    ]
    for feature, unit, typical_ratio in _RATIO_FEATURES:
        smoothed_ratio = (counts[feature] + typical_ratio * priors[unit]) / totals[unit]
        values.append(log(smoothed_ratio / (1 - smoothed_ratio)))
    return values
