"""Vectorized tokenization and shingling of text batches into 64-bit hashes."""

from dataclasses import dataclass

import numpy as np

from ratemill.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    changes,
    hash_ranges,
    mix,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_START_OF_TEXT = np.uint64(1)


@dataclass(frozen=True)
class Words:
    """The word hashes of each text, with each word's start and end byte offsets within the batch."""

    hashes: Lists
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: Lists, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and split UTF-8 texts on the ASCII ``separators``."""
    lowercased = texts.values.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    hashes = hash_ranges(np.frombuffer(lowercased, np.uint8), starts, ends - starts)
    return Words(Lists(hashes, np.searchsorted(starts, texts.offsets)), starts, ends)


def lag_within_text(
    values: np.ndarray, texts: Lists, fill_value: np.ndarray | np.integer
) -> np.ndarray:
    """Return the previous word's value for each word, or ``fill_value`` for the first word of a text."""
    shifted = np.roll(values, 1)
    shifted[texts.offsets[:-1][texts.lengths > 0]] = fill_value
    return shifted


def ngram_hashes(words: Lists, order: int) -> np.ndarray:
    """Hash the n-gram of ``order`` words ending at each word. The start of each text is padded."""
    hashes = words.values
    for _ in range(order - 1):
        hashes = mix(
            lag_within_text(hashes, words, _START_OF_TEXT) * GOLDEN_RATIO_64
            + words.values
        )
    return hashes


def shingles(words: Lists, width: int) -> Lists:
    """Hash every sequence of ``width`` consecutive words. A shorter, non-empty text produces one shingle."""
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    return Lists(ngram_hashes(words, width), words.offsets).select(
        concat_ranges(words.offsets[1:] - counts, counts)
    )


def sorted_value_counts(lists: Lists) -> tuple[Lists, np.ndarray]:
    """Return each list's distinct values in ascending order, along with their counts in that list."""
    sorted_lists = Lists(lists.values.copy(), lists.offsets)
    for index in range(len(sorted_lists)):
        sorted_lists[index].sort()
    is_first = changes(sorted_lists.values)
    is_first[sorted_lists.offsets[:-1][sorted_lists.lengths > 0]] = True
    first_indices = np.flatnonzero(is_first)
    return sorted_lists.select(first_indices), np.diff(
        first_indices, append=len(is_first)
    )
