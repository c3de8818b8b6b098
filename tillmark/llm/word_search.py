"""Search a suffix array over the words of one shard of documents, inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.batches import (
    to_list_array,
    to_binary_array,
    to_bytes_and_offsets,
    expand_ranges,
    merge_spans,
    split_by_weight,
)
from tillmark.llm.suffix_arrays import build_suffix_array

# How many places are listed at once.
_CHUNK_SIZE = 1 << 20
_SINGLE_STEPS = 16
# Rolling hashes are taken modulo two primes. Modulo 2**64, some regular patterns collide under every base.
_PRIMES = np.array([[2**31 - 1], [2**31 - 19]])
_BASE = 1_640_531_527
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Words are numbered from 1. These two stand after a document and after an item, or for a word that a shard lacks.
_DOCUMENT_END, _NO_MATCH = 0, -1


@dataclass(frozen=True)
class Words:
    """Texts as one sequence of word numbers, each text followed by an end mark."""

    symbols: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = to_bytes_and_offsets(texts)
        in_word = _IS_WORD_BYTE[data]
        follows_word = np.concatenate([[False], in_word])
        follows_word[offsets] = False
        begins = in_word & ~follows_word[:-1]
        letters = _LOWER_CASE[data[in_word]]
        words = pc.dictionary_encode(
            to_binary_array(
                letters, np.append(np.flatnonzero(begins[in_word]), len(letters))
            )
        )
        firsts = np.searchsorted(np.flatnonzero(begins), offsets)
        symbols = np.insert(words.indices.to_numpy() + 1, firsts[1:], _DOCUMENT_END)
        return cls(
            symbols,
            words.dictionary,
            firsts[:-1] + np.arange(len(texts)),
            np.diff(firsts),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text that each position lies in, and its offset there."""
        texts = np.searchsorted(self.starts, positions, side="right") - 1
        return texts, positions - self.starts[texts]


class ShardSearch:
    """The suffix array of a shard of documents, and the longest match in it of every suffix of the items."""

    def __init__(self, shard: pa.Array, item_ids: pa.Array, items: Words) -> None:
        self._corpus = Words.of(shard)
        self._item_ids = item_ids
        self._items = items
        self._suffixes = build_suffix_array(self._corpus.symbols)
        numbers = pc.add(
            pc.index_in(items.vocabulary, self._corpus.vocabulary), 1
        ).fill_null(_NO_MATCH)
        self._asked = np.concatenate([[_NO_MATCH], numbers.to_numpy()]).astype(
            np.int32
        )[items.symbols]
        self._powers = _powers(max(len(self._asked), len(self._suffixes)))
        self._asked_sums, self._corpus_sums = (
            np.cumulative_sum(
                symbols * self._powers[:, : len(symbols)] % _PRIMES,
                axis=1,
                include_initial=True,
            )
            for symbols in (self._asked, self._corpus.symbols)
        )
        self._starts = np.flatnonzero(self._asked != _NO_MATCH)
        _, self._lengths, self._rows = self._bisect(
            self._starts, np.full(len(self._starts), len(self._asked))
        )

    def longest_per_item(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """The longest match of each item that has any, and one of its places."""
        items, item_starts = self._items.locate(self._starts)
        order = np.lexsort((-self._lengths, items))
        best = order[np.unique(items[order], return_index=True)[1]]
        docs, doc_starts = self._corpus.locate(self._suffixes[self._rows[best]])
        columns = [
            self._item_ids.take(items[best]),
            self._lengths[best],
            item_starts[best],
            doc_ids.take(docs),
        ]
        return pa.record_batch(
            [*columns, doc_starts],
            ["item_id", "n_words", "item_start", "doc_id", "doc_start"],
        )

    def matches_per_document(self, window: int) -> pa.StructArray:
        """For each document, its number of words and the runs of them that windows of each item cover."""
        items, starts, lengths = self._covered_runs(window)
        order = np.argsort(starts, kind="stable")
        docs, offsets = self._corpus.locate(starts[order])
        fields = [offsets, offsets + lengths[order], self._item_ids.take(items[order])]
        matches = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
        per_document = to_list_array(
            matches, np.bincount(docs, minlength=len(self._corpus.counts))
        )
        return pa.StructArray.from_arrays(
            [self._corpus.counts, per_document], ["n_words", "matches"]
        )

    def _covered_runs(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The item, start and length of each maximal run of the shard's words that windows of that item cover."""
        items, _ = self._items.locate(self._starts)
        widths = np.minimum(self._items.counts[items], window)
        occurs = self._lengths >= widths
        asked, items, widths = self._starts[occurs], items[occurs], widths[occurs]
        ranges = [
            self._bisect(asked, widths, after_equal)[0] for after_equal in (False, True)
        ]
        items, widths, lows, highs = np.unique(
            np.stack([items, widths, *ranges]), axis=1
        )

        # Each item has its own stretch of the number line, so that only runs of one item are merged.
        stretch = len(self._suffixes) + 1
        starts = ends = np.zeros(0, np.int64)
        for part in split_by_weight(highs - lows, _CHUNK_SIZE):
            counts = highs[part] - lows[part]
            places = self._suffixes[expand_ranges(lows[part], counts)] + (
                items[part] * stretch
            ).repeat(counts)
            starts, ends = merge_spans(
                np.append(starts, places),
                np.append(ends, places + widths[part].repeat(counts)),
            )
        return *np.divmod(starts, stretch), ends - starts

    def _bisect(
        self, asked: np.ndarray, widths: np.ndarray, after_equal: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Binary-search many strings of item words at once.

        Returns the row where each belongs, the most words that it shares with any suffix, and that
        suffix's row. Words known to match at both bounds are not compared again.
        """
        low = np.zeros(len(asked), np.int64)
        high = np.full(len(asked), len(self._suffixes))
        shared_low = np.zeros_like(low)
        shared_high = np.zeros_like(low)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            ours = asked[open_]
            theirs = self._suffixes[middle]
            limits = widths[open_]
            shared = self._extend(
                ours, theirs, np.minimum(shared_low[open_], shared_high[open_]), limits
            )
            is_greater = (
                self._asked[ours + shared] > self._corpus.symbols[theirs + shared]
            )
            above = np.where(shared == limits, after_equal, is_greater)
            low[open_[above]], shared_low[open_[above]] = (
                middle[above] + 1,
                shared[above],
            )
            high[open_[~above]], shared_high[open_[~above]] = (
                middle[~above],
                shared[~above],
            )
        return (
            low,
            np.maximum(shared_low, shared_high),
            low - (shared_low > shared_high),
        )

    def _extend(
        self,
        ours: np.ndarray,
        theirs: np.ndarray,
        shared: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Lengthen matches until a word differs or the limit is reached.

        The first words are compared one by one. Beyond them whole stretches are compared by their rolling
        hashes, in strides that double and halve, so a long item that was copied whole is not quadratic.
        """
        going = np.arange(len(ours))
        strides = np.ones(len(ours), np.int64)
        while len(going):
            here = ours[going] + shared[going]
            there = theirs[going] + shared[going]
            strides = np.minimum(
                strides,
                np.minimum(len(self._asked) - here, len(self._suffixes) - there),
            )
            asked = _substring_hashes(
                self._asked_sums, here, strides
            ) * self._powers.take(there, axis=1)
            found = _substring_hashes(
                self._corpus_sums, there, strides
            ) * self._powers.take(here, axis=1)
            is_equal = ((asked - found) % _PRIMES == 0).all(axis=0)
            shared[going] += strides * is_equal
            strides = np.where(
                is_equal, strides << (shared[going] >= _SINGLE_STEPS), strides >> 1
            )
            goes_on = (strides > 0) & (shared[going] < limits[going])
            going, strides = going[goes_on], strides[goes_on]
        return np.minimum(shared, limits)


def _powers(count: int) -> np.ndarray:
    """The first powers of the base, in one row for each prime."""
    powers, factor = np.ones_like(_PRIMES), _BASE
    while (missing := count - powers.shape[1]) > 0:
        powers = np.hstack([powers, powers[:, :missing] * factor % _PRIMES])
        factor = factor * factor % _PRIMES
    return powers


def _substring_hashes(
    sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The hashes of some stretches, each still scaled by the power of its start."""
    return (sums.take(starts + lengths, axis=1) - sums.take(starts, axis=1)) % _PRIMES
