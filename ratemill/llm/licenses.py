"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum hash in each window of
word shingles is added to an inverted index. Looking up a document's shingles in the index yields candidates, each a
template and a diagonal (the word offset at which the template would start). Candidates are verified by banded local
alignment around those diagonals, which tolerates word substitutions, deletions and insertions.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from ratemill.llm.alignment import MATCH, Alignment, banded_local_alignment
from ratemill.llm.arrays import Lists, slices_by_size, sliding_minimum
from ratemill.llm.license_templates import COMMON_TEMPLATES, Template
from ratemill.llm.words import ASCII_NON_ALPHANUMERIC, Words, ngram_hashes, split_words
from ratemill.sizing import MEGABYTE

# Every span of SHINGLE_WORDS + WINNOW_WINDOW - 1 template words (or the whole template, if shorter) has a fingerprint.
SHINGLE_WORDS = 3
WINNOW_WINDOW = 3

# Allowed drift, in words, between an alignment and the diagonals of its fingerprints.
BAND_WORDS = 16

# Limit the total template size because the templates are serialized with every task.
MAX_TEMPLATE_BYTES = 16 * MEGABYTE

_PREFILTER_SIZE = 2**20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = COMMON_TEMPLATES
) -> DataFrame:
    """Scan each row's full ``text`` for licenses, adding or replacing these columns:

    ``license_matches``  matches ordered by position, each with its ``license``, template word ``coverage``, and span
                         from ``start`` to ``end`` (exclusive) in code points
    ``licenses``         the sorted, distinct licenses matched

    Matching ignores case, whitespace and ASCII punctuation. A template with a ``min_coverage`` of 1 also rejects
    inserted words. Overlapping matches are resolved by highest alignment score, then highest coverage, then template
    order. Null or empty text has no matches. Rows are scanned independently, so no shuffle is needed.
    """
    index = TemplateIndex(templates)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_licenses(texts: pa.Array) -> pa.Array:
        batches = (
            Lists.from_binary(texts[batch_slice])
            for batch_slice in slices_by_size(texts, MEGABYTE)
        )
        return pa.array(
            [matches for batch in batches for matches in index.scan(batch)],
            _MATCHES_TYPE,
        )

    scanned_df = documents.withColumn("license_matches", match_licenses("text"))
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct("license_matches.license"))
    )


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct sliding-window minimum hashes. Input shorter than a window is treated as one window."""
    return np.unique(sliding_minimum(hashes, min(WINNOW_WINDOW, len(hashes))))


class TemplateIndex:
    """Inverted index from each fingerprint to the templates containing it and its end positions in them.

    Short forms are indexed as separate templates, but their coverage is computed against the full template.
    """

    def __init__(self, templates: Sequence[Template]) -> None:
        short_forms = {
            i: full._replace(text=full.short_form)
            for i, full in enumerate(templates)
            if full.short_form
        }
        self._templates = [*templates, *short_forms.values()]
        self._wholes = [*range(len(templates)), *short_forms]
        texts = Lists.from_binary(
            pa.array([template.text for template in self._templates], pa.string())
        )
        self._words = split_words(texts, ASCII_NON_ALPHANUMERIC).hashes
        if len(texts.values) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates may have {MAX_TEMPLATE_BYTES} bytes in all"
            )
        if (self._words.lengths < SHINGLE_WORDS).any():
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
        self._postings = defaultdict(list)
        shingles = Lists(ngram_hashes(self._words, SHINGLE_WORDS), self._words.offsets)
        for template_id in range(len(shingles)):
            fingerprints = winnow(shingles[template_id][SHINGLE_WORDS - 1 :])
            for position in np.flatnonzero(
                np.isin(shingles[template_id], fingerprints)
            ).tolist():
                self._postings[int(shingles[template_id][position])].append(
                    (template_id, position)
                )
        self._fingerprints = np.fromiter(self._postings, np.uint64)

    def scan(self, texts: Lists) -> list[list[tuple[str, float, int, int]]]:
        """Return the license matches for each UTF-8 text."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        matches = [[] for _ in range(len(texts))]
        for text_id, candidates in self._proposals(words.hashes).items():
            alignments = [
                (alignment, template_id)
                for template_id, diagonals in sorted(candidates.items())
                for band in _build_alignment_bands(diagonals)
                for alignment in self._align(template_id, words.hashes[text_id], *band)
            ]
            matches[text_id] = self._describe(
                self._without_overlaps(alignments), texts, words, text_id
            )
        return matches

    def _proposals(self, words: Lists) -> dict[int, dict[int, set[int]]]:
        """Return the candidate diagonals that have a fingerprint hit, keyed by text and then by template."""
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self._fingerprints % _PREFILTER_SIZE] = True
        shingles = ngram_hashes(words, SHINGLE_WORDS)
        hits = np.flatnonzero(
            prefilter[shingles.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        ids = np.searchsorted(words.offsets, hits, "right") - 1
        candidates = defaultdict(lambda: defaultdict(set))
        for text_id, pos, shingle in zip(
            ids.tolist(), (hits - words.offsets[ids]).tolist(), shingles[hits].tolist()
        ):
            for template_id, template_pos in self._postings.get(shingle, ()):
                candidates[text_id][template_id].add(pos - template_pos)
        return candidates

    def _align(
        self, template_id: int, text_words: np.ndarray, low: int, high: int
    ) -> Iterator[Alignment]:
        """Yield the best match in a band, then repeat the search in the ranges before and after each match."""
        template_words = self._words[template_id].tolist()
        min_matched = max(
            math.ceil(
                round(
                    self._templates[template_id].min_coverage * len(template_words), 6
                )
            ),
            1,
        )
        pending_ranges = [(max(low, 0), high + len(template_words))]
        while pending_ranges:
            start, stop = pending_ranges.pop()
            window_words = text_words[start:stop].tolist()
            # The multiset intersection is an upper bound on the number of words an alignment can match.
            if (Counter(template_words) & Counter(window_words)).total() < min_matched:
                continue
            best = banded_local_alignment(
                template_words, window_words, low - start, high - start
            )
            if best.matched >= min_matched and (
                min_matched < len(template_words) or best.score == MATCH * min_matched
            ):
                yield best._replace(start=start + best.start, end=start + best.end)
                pending_ranges += [
                    (start, start + best.start),
                    (start + best.end, stop),
                ]

    def _without_overlaps(
        self, matches: list[tuple[Alignment, int]]
    ) -> list[tuple[Alignment, int]]:
        covered_positions, selected = set(), []
        for alignment, template_id in sorted(
            matches, key=lambda match: (-match[0].score, -self._coverage(*match))
        ):
            if covered_positions.isdisjoint(
                span := range(alignment.start, alignment.end)
            ):
                covered_positions.update(span)
                selected.append((alignment, template_id))
        return sorted(selected, key=lambda match: match[0].start)

    def _coverage(self, alignment: Alignment, template_id: int) -> float:
        return alignment.matched / len(self._words[self._wholes[template_id]])

    def _describe(
        self,
        selected: list[tuple[Alignment, int]],
        texts: Lists,
        words: Words,
        text_id: int,
    ) -> list[tuple]:
        code_point_offsets = texts.offsets[text_id] + np.flatnonzero(
            texts[text_id] & 0xC0 != 0x80
        )
        word_offset = words.hashes.offsets[text_id]
        matches = []
        for alignment, template_id in selected:
            byte_span = (
                words.starts[word_offset + alignment.start],
                words.ends[word_offset + alignment.end - 1],
            )
            start, end = np.searchsorted(code_point_offsets, byte_span).tolist()
            matches.append(
                (
                    self._templates[template_id].license,
                    self._coverage(alignment, template_id),
                    start,
                    end,
                )
            )
        return matches


def _build_alignment_bands(diagonals: set[int]) -> set[tuple[int, int]]:
    """Return fixed-width bands that extend at least ``BAND_WORDS`` on both sides of every diagonal."""
    rounded = {diagonal - diagonal % BAND_WORDS for diagonal in diagonals}
    return {(diagonal - BAND_WORDS, diagonal + 2 * BAND_WORDS) for diagonal in rounded}
