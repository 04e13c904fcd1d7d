"""Find identical windows in a few megabytes of text using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward search
(Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the window length, so suffixes
only need to be sorted to that depth, and long repeats cost no more than short ones.
"""

import numpy as np

from rowsmith.llm.arrays import lengths_to_offsets, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS


def window_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Label each position of a cyclic text so that equal ``length``-byte windows share an id."""
    suffix_array = sort_suffixes(text, length)
    lcp = compute_lcp_array(text[suffix_array - 1], length)
    class_ids = np.empty(len(text), np.int64)
    class_ids[suffix_array] = np.cumsum(lcp < length)
    return class_ids


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted on at least the first ``depth`` bytes."""
    if len(text) > MAX_BYTES:
        raise ValueError(f"At most {MAX_BYTES} bytes can be sorted at once")
    positions = np.arange(len(text))
    keys = np.zeros(len(text), np.int64)
    prefix_length = 5
    for shift in range(prefix_length):
        keys <<= 8
        keys |= np.roll(text, -shift)
    ranks = np.empty(len(text), np.int32)
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & MAX_BYTES - 1
        if prefix_length >= depth:
            return suffix_array
        keys >>= _POSITION_BITS
        ranks[suffix_array] = np.cumsum(run_start_mask(keys), dtype=np.int32) - 1
        keys[:] = ranks
        keys <<= _POSITION_BITS
        keys |= np.roll(ranks, -prefix_length)
        prefix_length *= 2


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Pass ``n`` takes the intervals of suffixes with a common ``n``-byte prefix and extends them by
    each preceding byte. If a new interval ends at a boundary that no earlier pass visited, the LCP
    there is ``n``. Only those intervals can lead to further boundaries.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_run_start = run_start_mask(bwt[sort_order])
    # Per row: the LF mapping, and the previous and next rows with the same byte.
    links = np.empty((size, 3), np.int32)
    links[sort_order, 0] = np.arange(size)
    links[sort_order, 1] = np.where(is_run_start, -1, np.roll(sort_order, 1))
    links[sort_order, 2] = np.where(
        np.roll(is_run_start, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for prefix_length in range(max_lcp):
        widths = ends - starts
        offsets = lengths_to_offsets(widths)
        rows = np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(widths)
        lf_rows, prev_rows, next_rows = links.take(rows, axis=0).T
        # The intervals in a pass are disjoint, so their sorted starts and ends stay aligned.
        new_starts = np.sort(lf_rows[prev_rows < starts.repeat(widths)])
        new_ends = np.sort(lf_rows[next_rows >= ends.repeat(widths)]) + 1
        unvisited = np.flatnonzero(lcp[new_ends] == max_lcp)
        if not len(unvisited):
            break
        starts = new_starts[unvisited]
        ends = new_ends[unvisited]
        lcp[ends] = prefix_length
    return lcp[:size]
