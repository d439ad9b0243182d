"""Task-local set similarity join: prune candidates with a bitmap filter, then verify them by exact intersection."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from ratemill.llm.arrays import Lists

_BITS_PER_ELEMENT = 4


def assign_size_bands(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Assign sizes to bands so that only sets in the same or adjacent bands can reach the Jaccard ``threshold``."""
    edges = [1]
    while edges[-1] <= sizes.max(initial=0):
        edges.append(math.floor(edges[-1] / threshold) + 1)
    return np.searchsorted(edges, sizes, "right")


class Tile:
    """A block of non-empty sets of similar size, each stored as a sorted hash array with a bitmap signature.

    Each element flips one bit of its set's bitmap. The Hamming distance between two bitmaps is therefore at most the
    size of the sets' symmetric difference, which gives an upper bound on overlap (Sandes, Teodoro and Melo, 2020).
    """

    def __init__(self, sets: Lists, threshold: Fraction) -> None:
        self.sets = sets
        self.sizes = sets.lengths
        self.threshold = threshold
        n_words = math.ceil(_BITS_PER_ELEMENT * self.sizes.max() / 64)
        word_indices = sets.owners() * n_words + (
            (sets.values >> 6) % np.uint64(n_words)
        ).astype(np.int64)
        bitmaps = np.zeros(len(sets) * n_words, np.uint64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.values & 63))
        self.bitmaps = bitmaps.reshape(len(sets), n_words)

    def overlap_bounds(self, probe: int, targets: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self.bitmaps[targets] ^ self.bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        bitmap_bounds = (
            self.sizes[probe] + self.sizes[targets] - hamming_distances
        ) // 2
        return np.minimum(
            bitmap_bounds, np.minimum(self.sizes[probe], self.sizes[targets])
        )

    def pairs(
        self, is_probe: np.ndarray, is_target: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each probe-target pair that meets the threshold, with its Jaccard similarity."""
        for probe, targets in _iter_probe_targets(is_probe, is_target):
            for target in self._candidates(probe, targets):
                overlap = self._overlap(probe, target)
                if self._is_enough(overlap, probe, target):
                    yield probe, target, overlap / (
                        self.sizes[probe] + self.sizes[target] - overlap
                    )

    def roots(self, is_probe: np.ndarray, is_target: np.ndarray) -> np.ndarray:
        """Return the lowest index in each set's connected component of matches, skipping already connected pairs."""
        roots = np.arange(len(self.sets))
        for probe, targets in _iter_probe_targets(is_probe, is_target):
            candidates = self._candidates(
                probe, targets[roots[targets] != roots[probe]]
            )
            while len(candidates):
                target, candidates = candidates[0], candidates[1:]
                if self._is_enough(self._overlap(probe, target), probe, target):
                    min_root, max_root = sorted((roots[probe], roots[target]))
                    roots[roots == max_root] = min_root
                    candidates = candidates[roots[candidates] != min_root]
        return roots

    def _candidates(self, probe: int, targets: np.ndarray) -> np.ndarray:
        return targets[
            self._is_enough(self.overlap_bounds(probe, targets), probe, targets)
        ]

    def _is_enough(
        self, overlap: np.ndarray | int, probe: int, targets: np.ndarray | int
    ) -> np.ndarray:
        union_size = self.sizes[probe] + self.sizes[targets] - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _overlap(self, probe: int, target: int) -> int:
        left, right = self.sets[probe], self.sets[target]
        return np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )


def _iter_probe_targets(
    is_probe: np.ndarray, is_target: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with its targets, excluding itself and earlier probes so that no pair is compared twice."""
    is_pending = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        is_pending[probe] = False
        yield probe, np.flatnonzero(is_pending)
