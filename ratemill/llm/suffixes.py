"""Task-local suffix operations: anchor selection for partitioning, and sorting by bucket-pointer refinement."""

import numpy as np

from ratemill.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    changes,
    pack_byte_windows,
    concat_ranges,
    sliding_minimum,
)

# Length in bytes of the q-grams that define the initial buckets: the most that fit in a 64-bit integer.
_Q = 8


def window_starts(texts: Lists, length: int) -> np.ndarray:
    """Return the start position of every window of ``length`` bytes that lies within a single text."""
    return concat_ranges(texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0))


def group_windows_by_anchor(
    texts: Lists, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all windows of ``length`` bytes into runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the leftmost substring of ``anchor_length`` bytes with the lowest prefix hash.
    It depends only on the window's bytes, so equal windows have equal anchors. Returns the position of each run's
    first window, its number of windows, and the position of its anchor.
    """
    ranks = pack_byte_windows(texts.values, min(_Q, anchor_length)) * GOLDEN_RATIO_64
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    windows = window_starts(texts, length)
    anchors = sliding_minimum(ranks, length - anchor_length + 1).astype(np.uint32)[
        windows
    ]
    run_starts = np.flatnonzero(changes(anchors))
    return (
        windows[run_starts],
        np.diff(run_starts, append=len(windows)),
        anchors[run_starts].astype(np.int64),
    )


def find_tied_suffixes(texts: Lists, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of suffixes with a duplicate ``depth``-byte prefix, and of each prefix's first occurrence.

    Uses bucket-pointer refinement (Schuermann and Stoye, 2007), stopping at ``depth``. Suffixes are first bucketed
    by their leading q-gram, and each holds a pointer to its bucket. Each bucket is then split by sorting on the
    pointers of the suffixes that start a fixed offset later. The updated pointers are the next iteration's sort
    keys, so the compared prefix length can double each time. A suffix is dropped once it is alone in its bucket or
    reaches the end of its text.
    """
    sorted_depth = min(_Q, depth)
    suffix_lengths = np.repeat(texts.offsets[1:], texts.lengths) - np.arange(
        len(texts.values)
    )
    pointers = np.arange(len(suffix_lengths))
    tied = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = pack_byte_windows(texts.values, sorted_depth)[tied]
    while True:
        sort_order = np.argsort(keys)
        tied = tied[sort_order]
        bucket_starts = np.flatnonzero(changes(keys[sort_order]))
        bucket_sizes = np.diff(bucket_starts, append=len(tied))
        pointers[tied] = np.repeat(
            np.minimum.reduceat(tied, bucket_starts), bucket_sizes
        )
        tied = tied[np.repeat(bucket_sizes > 1, bucket_sizes)]
        if sorted_depth == depth or not len(tied):
            return tied, pointers[tied]
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        tied = tied[suffix_lengths[tied] >= sorted_depth]
        keys = pointers[tied] * len(suffix_lengths) + pointers[tied + offset]
