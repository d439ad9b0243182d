"""Unicode script detection and tokenization of text into words, defined as runs of letters in a single script."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratemill.llm.arrays import Lists, changes, lengths_to_offsets

# Unicode blocks of the most common scripts. Letters in any other block share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_NO_LETTER, _OTHER_SCRIPT = 0, N_SCRIPTS - 1


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, with 0 for non-letters."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class ScriptWords:
    """The dictionary-encoded words of a batch of texts.

    ``texts`` lists each text's words as indices into ``spellings`` (lowercase code points) and ``scripts``.
    ``starts`` and ``ends`` are each word's offsets within its text, in code points.
    """

    texts: Lists
    starts: np.ndarray
    ends: np.ndarray
    spellings: Lists
    scripts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, script_table: np.ndarray) -> "ScriptWords":
        decoded = [
            text.decode(errors="replace")
            for text in column.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        offsets = lengths_to_offsets([len(text) for text in decoded])
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        scripts = script_table.take(code_points)
        is_boundary = np.append(changes(scripts), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(scripts[boundaries[:-1]])
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]

        words = Lists(
            code_points[scripts != _NO_LETTER], lengths_to_offsets(ends - starts)
        )
        encoded = pc.dictionary_encode(words.to_binary())
        vocab = Lists.from_binary(encoded.dictionary, np.uint32)
        texts = Lists(encoded.indices.to_numpy(), np.searchsorted(starts, offsets))
        text_starts = np.repeat(offsets[:-1], texts.lengths)
        spellings = Lists(_lower_case(vocab.values), vocab.offsets)
        return cls(
            texts,
            starts - text_starts,
            ends - text_starts,
            spellings,
            script_table[vocab.values[vocab.offsets[:-1]]],
        )


def _lower_case(code_points: np.ndarray) -> np.ndarray:
    encoded = pc.dictionary_encode(pa.array(code_points))
    lowercased = [
        ord(chr(code_point).lower()[0]) for code_point in encoded.dictionary.to_pylist()
    ]
    return np.array(lowercased, np.uint64)[encoded.indices.to_numpy()]
