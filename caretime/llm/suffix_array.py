"""Task-local suffix array construction using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are sorted by their first ``depth`` bytes, zero-padded past the end of the text. Ties are
adjacent, in unspecified order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from caretime.llm.batches import find_run_bounds

_ROWS_PER_BATCH = 1024


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of a non-empty byte array, in suffix order."""
    is_s_type = _s_type_mask(text)
    bucket_ends = np.cumsum(np.bincount(text, minlength=256))
    bucket_starts = np.append(0, bucket_ends[:-1])
    suffix_array = np.empty(len(text), np.int64)

    # Stage one: sort only the S-type suffixes. They fill the end of their first byte's bucket.
    prefixes = _prefix_windows(text, depth)
    s_type_starts = bucket_ends.copy()
    for byte, positions in _bucket_by_first_byte(text, np.flatnonzero(is_s_type)):
        s_type_starts[byte] -= len(positions)
        sort_order = np.argsort(
            prefixes[positions].view(f"V{depth}").ravel(), kind="stable"
        )
        suffix_array[s_type_starts[byte] : bucket_ends[byte]] = positions[sort_order]

    # Stage two: L-type suffixes sort after their successors, so one forward scan induces them all.
    bucket_heads = bucket_starts.copy()

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        for byte, positions in _bucket_by_first_byte(
            text, predecessors[~is_s_type[predecessors]]
        ):
            suffix_array[bucket_heads[byte] : bucket_heads[byte] + len(positions)] = (
                positions
            )
            bucket_heads[byte] += len(positions)

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_ends > bucket_starts):
        cursor = bucket_starts[byte]
        while cursor < bucket_heads[byte]:
            induced = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_predecessors(induced)
        induce_predecessors(suffix_array[s_type_starts[byte] : bucket_ends[byte]])
    return suffix_array


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _ROWS_PER_BATCH):
        batch = prefixes[suffix_array[start - 1 : start + _ROWS_PER_BATCH]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROWS_PER_BATCH] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(
        lcp[1:], len(text) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return lcp


def _prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those where the next byte that differs from the first is larger."""
    starts, stops = find_run_bounds(text).T
    return np.repeat(
        np.append(text[starts[:-1]] < text[starts[1:]], False), stops - starts
    )


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group suffixes by their first byte, preserving order within each bucket."""
    suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
    first_bytes = text[suffixes]
    return [
        (first_bytes[start], suffixes[start:stop])
        for start, stop in find_run_bounds(first_bytes).tolist()
    ]
