"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays (lists of variable length) are stored as one flat array plus *offsets*: list ``i`` is
``values[offsets[i] : offsets[i + 1]]``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 256


@dataclass(frozen=True)
class Lists:
    """A ragged array of numbers, such as the bytes or word hashes of a batch of texts."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Lists":
        """View a string or binary column as lists of ``dtype``. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-list sums of ``terms``, which has one entry per value."""
        non_empty = self.lengths > 0
        totals = np.zeros(
            (len(self), *terms.shape[1:]), np.result_type(terms, np.int64)
        )
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def select(self, positions: np.ndarray) -> "Lists":
        """Filter the lists to the values at the flat ``positions``, which must be in ascending order."""
        return Lists(self.values[positions], np.searchsorted(positions, self.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def slices_by_size(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack the ``width`` bytes starting at each position into a little-endian integer, zero-padding at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows if width == 8 else windows & _BYTE_MASKS[width]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    windows = pack_byte_windows(data)
    hashes = (lengths + (seed << 32)).astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix(hashes ^ (windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]))
    pending = np.flatnonzero((lengths > 8) & (lengths <= _MAX_VECTORIZED_HASH_BYTES))
    offset = 8
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = mix(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    for index in np.flatnonzero(lengths > _MAX_VECTORIZED_HASH_BYTES):
        digest = hashlib.blake2b(
            data[starts[index] : starts[index] + lengths[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest)
    return hashes
