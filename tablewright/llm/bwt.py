"""Find duplicate substrings in a byte block using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in increasing order by
breadth-first backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing
the longest common prefix array based on the Burrows-Wheeler transform", JDA 2013). The search stops
at the target length, since all remaining prefixes are at least that long. Blocks are treated as
cyclic, so no sentinel byte needs to be reserved.
"""

import numpy as np

from tablewright.llm.batches import run_start_mask, concat_ranges

_INITIAL_PREFIX_BYTES = 5


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` bytes."""
    keys = np.zeros(len(block), np.int64)
    for shift in range(_INITIAL_PREFIX_BYTES):
        keys = keys << 8 | np.roll(block, -shift)
    prefix_length = _INITIAL_PREFIX_BYTES
    ranks = np.empty(len(block), np.int64)
    while True:
        keys, order = _sort_with_indices(keys)
        is_run_start = run_start_mask(keys)
        if prefix_length >= depth or is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start)
        keys = ranks << len(block).bit_length() | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_length`.

    `bwt` holds the byte preceding each suffix. Suffixes that share a prefix form an interval. If
    the interval of an (n + 1)-byte prefix ends where no shorter prefix's interval did, the LCP at
    that boundary is n. Only those intervals need to be extended further.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    stops, widths = np.array([size]), np.array([size])
    for length in range(max_length):
        rows = concat_ranges(stops - widths, widths)
        symbols = bwt[rows]
        order = np.argsort(symbols, kind="stable")
        interval_ids = np.repeat(np.arange(len(widths), dtype=np.int32), widths)
        run_starts = np.flatnonzero(run_start_mask(symbols[order], interval_ids[order]))
        widths = np.diff(run_starts, append=len(rows))
        stops = lf_mapping[rows[order[run_starts]]] + widths
        unvisited = np.flatnonzero(lcp[stops] == max_length)
        if not len(unvisited):
            break
        stops = stops[unvisited]
        widths = widths[unvisited]
        lcp[stops] = length
    return lcp[:size]


def substring_classes(block: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions whose next `length` bytes match."""
    order = suffix_array(block, length)
    class_ids = np.empty(len(block), np.int64)
    class_ids[order] = np.cumsum(lcp_array(block[order - 1], length) < length) - 1
    return class_ids
