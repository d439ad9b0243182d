import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ratemill.llm.arrays import Lists, slices_by_size, sliding_minimum
from ratemill.llm.words import shingles, split_words
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = st.sampled_from([*"aAb \n\x00é", "long" * 5, "huge" * 70])
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    hashes = shingles(split_words(Lists.from_binary(column)).hashes, width)
    pairs = set()
    for index, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes[index].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_slices_respect_size_limit_except_for_oversized_text():
    column = pa.array(["aa", None, "bb", "c" * 9, "d", "e"])
    assert [(part.start, part.stop) for part in slices_by_size(column, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
