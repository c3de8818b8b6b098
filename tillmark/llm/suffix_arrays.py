"""Build suffix arrays and longest common prefix (LCP) arrays for one shard of text within a single task."""

import numpy as np

from tillmark.llm.batches import expand_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be non-negative.

    Uses prefix doubling: each pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    position_bits = size.bit_length()
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = max((63 - position_bits) // symbol_bits, 1)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = padded[:size].copy()
    for offset in range(1, prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        keys, tied_suffixes = _sort_by_key(keys, tied_suffixes, position_bits)
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1]) + 1
        suffixes[rows], ranks[tied_suffixes] = tied_suffixes, group_ranks
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (
            group_ranks[unresolved] << position_bits
            | ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffixes


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and their positions by key.

    When both fit in one integer they are packed and sorted together, which is several times faster than an argsort.
    """
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    ``bwt`` is the Burrows-Wheeler transform of a text that ends in a unique smallest sentinel.
    Suffixes with the same prefix form an interval. Extending all intervals backwards by one
    symbol, breadth first, visits prefixes in order of length, and the first interval to end
    between two suffixes determines their LCP (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    Only intervals that set a new LCP value are extended, and the search stops at ``max_lcp``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    is_same_symbol = np.diff(bwt[symbol_order]) == 0
    predecessors = symbol_order[:-1][is_same_symbol]
    successors = symbol_order[1:][is_same_symbol]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[successors], next_occurrence[predecessors] = (
        predecessors,
        successors,
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        # The first and last occurrences of a symbol in an interval map to the bounds of the extended interval.
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        first_occurrences = rows.compress(
            prev_occurrence.take(rows) < starts.repeat(widths)
        )
        last_occurrences = rows.compress(
            next_occurrence.take(rows) >= ends.repeat(widths)
        )
        starts = np.sort(lf_mapping.take(first_occurrences))
        ends = np.sort(lf_mapping.take(last_occurrences)) + 1
        is_new = lcp.take(ends) == max_lcp
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
