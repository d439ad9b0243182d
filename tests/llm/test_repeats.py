import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratemill.llm import queries, repeats
from ratemill.llm.arrays import Lists
from ratemill.llm.suffixes import find_tied_suffixes
from tests.llm.corpora import to_multiset, make_edge_case_documents, random_text, table


def brute_force_repeats(documents: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\x01" * length
        spans = tuple(run.span() for run in re.finditer(b"\x01+", removed_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, documents: list[tuple], length: int) -> None:
    rows = repeats.remove_duplicate_substrings(
        table(spark, documents), length
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_repeats(documents, length))


@given(st.lists(st.text("ab\x00", max_size=60), max_size=5), st.integers(1, 25))
def test_finds_exactly_the_suffixes_with_equal_prefixes(texts, depth):
    texts = [*texts, *(text[3:] for text in texts[:2])]
    packed = Lists.from_binary(pa.array(texts, pa.string()))
    prefixes = {
        packed.offsets[index] + offset: text[offset : offset + depth]
        for index, text in enumerate(texts)
        for offset in range(len(text) - depth + 1)
    }
    counts = Counter(prefixes.values())
    first_offsets = {prefix: offset for offset, prefix in reversed(prefixes.items())}
    expected = [
        (offset, first_offsets[prefix])
        for offset, prefix in prefixes.items()
        if counts[prefix] > 1
    ]
    assert sorted(zip(*find_tied_suffixes(packed, depth))) == expected


def test_boundary_cases_match_brute_force(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, self_repeated = (
        random_text(rng, 80)[:size] for size in (200, 199, 200, 230)
    )
    documents = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, split_text),
        (6, split_text[:100]),
        (7, split_text[100:]),
        (8, f"{self_repeated}|{self_repeated}"),
        (9, "a" * 200),
        (10, "b" * 201),
        (11, "é" * 50 + "ü" * 50 + "ä"),
        (12, "é" * 50 + "ü" * 50 + "ö"),
        (13, at_threshold + self_repeated),
        *make_edge_case_documents(20),
    ]
    assert_matches_brute_force(spark, documents, 200)


@pytest.mark.parametrize("length", [5, 24])
def test_splitting_long_texts_and_skewed_anchors_preserves_results(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 100)
    monkeypatch.setattr(repeats, "PILE_BYTES", 500)
    monkeypatch.setattr(repeats, "MAX_ANCHOR_STRETCHES", 16)
    rng = random.Random(length)
    passage = random_text(rng, 4)
    documents = [
        (n, f"{random_text(rng, 2, 15)} {passage} {random_text(rng, 2, 15)}")
        for n in range(150)
    ]
    duplicates = [(200 + n, documents[0][1]) for n in range(60)]
    assert_matches_brute_force(
        spark,
        [
            *documents,
            *duplicates,
            (300, random_text(rng, 2000, 6)),
            *make_edge_case_documents(400),
        ],
        length,
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_repeated_strings_query_matches_brute_force(spark, sample, sample_documents):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            sample_documents, 200
        )
    ]
    assert to_multiset(
        queries.repeated_strings(spark, sample).collect()
    ) == to_multiset(expected)
