import hashlib
import random
from collections import defaultdict

import pytest

from ratemill.llm import decontamination, queries
from ratemill.llm.decontamination import drop_contaminated, find_contamination
from ratemill.operators import merge
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    random_text,
    uses_python_udf,
    table,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlap(
    documents: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    results = []
    for doc_id, text in documents:
        words = words_of(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_ids)),
            )
        )
    return results


def report(spark, documents: list[tuple], items: list[tuple], **options) -> list[tuple]:
    rows = find_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA), **options
    ).collect()
    return [
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in rows
    ]


def test_edge_cases_match_brute_force(spark):
    twelve_words = "one two three four five six seven eight nine ten eleven twelve"
    items = [
        (1, twelve_words),
        (1, twelve_words),
        (2, "École"),
        (3, "two WORDS"),
        (6, twelve_words),
    ]
    items += [(4, "?!"), (5, None), (None, "same id")]
    documents = [
        (1, twelve_words.upper().replace(" ", "_-")),
        (2, "one two three four five six seven eight nine"),
        (3, "x three four five six seven eight nine ten eleven twelve"),
        (4, "école écoles ÉCOLE"),
        (5, f"{random_text(random.Random(1), 50_000)} {twelve_words}"),
        *make_edge_case_documents(10),
    ]
    actual = report(spark, documents, items)
    assert to_multiset(actual) == to_multiset(brute_force_overlap(documents, items, 10))
    assert {
        (2, 9, (), ()),
        (3, 11, tuple(range(1, 11)), (1, 6)),
        (4, 3, (2,), (2,)),
    } <= set(actual)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_handles_benchmark_too_large_to_broadcast(spark, monkeypatch, shingle_words):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(merge, "SIEVE_ROWS", 1)
    rng = random.Random(shingle_words)
    documents = [
        (n, random_text(rng, rng.randrange(40), vocabulary=4)) for n in range(80)
    ]
    items = [
        (n, random_text(rng, rng.randrange(2, 9), vocabulary=5)) for n in range(25)
    ]
    actual = report(
        spark, documents, items, window_words=4, shingle_words=shingle_words
    )
    assert to_multiset(actual) == to_multiset(brute_force_overlap(documents, items, 4))


def test_handles_empty_tables(spark):
    assert report(spark, [(1, "some words")], []) == [(1, 2, (), ())]
    assert report(spark, [], [(1, "some words")]) == []


def test_drop_contaminated_preserves_clean_rows(spark):
    documents = table(
        spark,
        [
            (1, "a leak here"),
            (1, "clean"),
            (None, "A LEAK"),
            (None, None),
            (2, "ok"),
            (2, "ok"),
        ],
    )
    clean_df = drop_contaminated(documents, table(spark, [(1, "a leak")], ITEMS_SCHEMA))
    assert clean_df.columns == documents.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        [(1, "clean"), (None, None), (2, "ok"), (2, "ok")]
    )


def test_benchmark_overlap_query_matches_brute_force(spark, sample, sample_documents):
    items = (
        queries.read_corpus_table(spark, sample, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n, hits, ids in brute_force_overlap(sample_documents, items, 10)
    ]
    overlap_df = queries.benchmark_overlap(spark, sample)
    assert to_multiset(overlap_df.collect()) == to_multiset(expected)
    assert any(row[-1] for row in expected) and not uses_python_udf(overlap_df)
