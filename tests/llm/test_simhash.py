import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from ratemill.llm import simhash
from ratemill.llm.arrays import Lists
from ratemill.llm.simhash import (
    find_near_duplicate_pairs,
    fingerprint,
    likeness,
    with_neighbours,
)
from ratemill.llm.words import shingles, split_words
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    table,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    term_counts = Counter(
        shingles(
            split_words(Lists.from_binary(pa.array([text], pa.string()))).hashes, 5
        )[0].tolist()
    )
    bit_sums = [
        sum(
            n.bit_length() * (1 if term >> bit & 1 else -1)
            for term, n in term_counts.items()
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    documents = [
        (1, random_text(rng, 300_000, 3)),
        (2, random_text(rng, 6)),
        (3, random_text(rng, 200)),
        *make_edge_case_documents(10),
    ]
    actual = table(spark, documents).select("doc_id", fingerprint("text")).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_simhash(text)) for doc_id, text in documents
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 500) for _ in range(10)]
    rows = [
        (n_edits, text, apply_random_edits(rng, text, n_edits))
        for text in texts
        for n_edits in (0, 2, 50, 5000)
    ]
    pairs = table(spark, rows, "edits int, before string, after string")
    similarity_df = pairs.withColumn(
        "likeness", likeness(fingerprint("before"), fingerprint("after"))
    )
    averages = similarity_df.groupBy("edits").avg("likeness")
    identical, lightly_edited, heavily_edited, unrelated = (
        average for _, average in sorted(averages.collect())
    )
    assert (
        identical == 1 and lightly_edited > 0.9 > heavily_edited > 0.6 > unrelated > 0.4
    )


@pytest.mark.parametrize(
    "radius, key_blocks, stripe", [(3, 3, 256), (6, 1, 5), (0, 1, 256)]
)
def test_hamming_radius_search_matches_brute_force(
    spark, monkeypatch, radius, key_blocks, stripe
):
    monkeypatch.setattr(simhash, "STRIPE_FINGERPRINTS", stripe)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(200)
    ]
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    rows += [rows[7], (None, rows[9][1])]
    fingerprints_df = table(spark, [*rows, (999, None)], FINGERPRINTS_SCHEMA)

    all_pairs = itertools.combinations(sorted({value for _, value in rows}), 2)
    expected = [
        (left, right, distance(left, right))
        for left, right in all_pairs
        if distance(left, right) <= radius
    ]
    assert to_multiset(
        find_near_duplicate_pairs(fingerprints_df, radius, key_blocks).collect()
    ) == to_multiset(expected)

    neighbour_ids = [
        [doc_id for doc_id, other in rows if distance(value, other) <= radius]
        for _, value in rows
    ]
    expected = [
        (doc_id, len(ids) - 1, min(set(ids) - {None}))
        for (doc_id, _), ids in zip(rows, neighbour_ids)
    ]
    result_df = with_neighbours(fingerprints_df, radius, key_blocks)
    assert result_df.columns == [
        *fingerprints_df.columns,
        "n_neighbours",
        "first_neighbour_id",
    ]
    assert to_multiset(
        result_df.select("doc_id", *result_df.columns[-2:]).collect()
    ) == to_multiset([*expected, (999, None, None)])


def test_empty_input(spark):
    assert (
        with_neighbours(
            table(spark, []).withColumn("fingerprint", fingerprint("text"))
        ).count()
        == 0
    )
