import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratemill.llm import counting, jaccard, queries
from ratemill.llm.arrays import Lists, mix, lengths_to_offsets
from ratemill.llm.components import find_connected_components
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.tiles import Tile, assign_size_bands
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    table,
    words_of,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def brute_force_groups(
    documents: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    sets = [shingle_set(text, width) for _, text in documents]
    groups = [{index} for index in range(len(sets))]
    for left, right in find_similar_pairs(sets, threshold_pct):
        merged = groups[left] | groups[right]
        for index in merged:
            groups[index] = merged
    min_ids = [
        min({documents[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(documents, sets, min_ids)
    ]


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return near-duplicates above and below the threshold, a chain of successive edits, and prefixes of one text."""
    rng = random.Random(2)
    original = random_text(rng, 90)
    chain = [random_text(rng, 60)]
    long_words = random_text(rng, 120).split()
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(50)]
    texts = [
        *variants,
        *(apply_random_edits(rng, variant, 1) for variant in variants[:25]),
        *chain,
        *(
            " ".join(long_words[:size])
            for size in (3, 4, 6, 7, 30, 36, 44, 60, 73, 90, 112, 120)
        ),
        *(random_text(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(60)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=2, max_size=6))
def test_bitmap_filter_never_underestimates_overlap(sets):
    arrays = [np.sort(mix(np.array(list(elements), np.uint64))) for elements in sets]
    tile = Tile(
        Lists(
            np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
        ),
        Fraction(1, 2),
    )
    assert (
        tile.overlap_bounds(0, np.arange(len(sets)))
        >= [len(sets[0] & other) for other in sets]
    ).all()


@given(
    st.integers(1, 10**6),
    st.fractions(Fraction(1, 10), Fraction(99, 100), max_denominator=100),
)
def test_similar_sets_are_at_most_one_size_band_apart(size, threshold):
    lower_band, upper_band = assign_size_bands(
        np.array([size, int(size / threshold)]), threshold
    )
    assert upper_band - lower_band <= 1


@pytest.mark.parametrize("stripe_sets", [256, 4], ids=["one_tile", "crowded"])
def test_groups_and_pairs_match_brute_force(spark, monkeypatch, families, stripe_sets):
    monkeypatch.setattr(jaccard, "STRIPE_SETS", stripe_sets)
    monkeypatch.setattr(jaccard, "WIDE_STRIPE_SETS", stripe_sets + 2)
    monkeypatch.setattr(counting, "BLOCK_BYTES", 5000)
    join = JaccardJoin(table(spark, families), shingle_words=3, threshold=0.8)
    assert to_multiset(join.groups().drop("set_id").collect()) == to_multiset(
        brute_force_groups(families, 3, 80)
    )

    sets = [shingle_set(text, 3) for _, text in families]
    set_ids = set(map(sets.index, sets))
    expected = [
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(sets, 80).items()
        if set_ids.issuperset(pair)
    ]
    assert to_multiset(join.pairs().collect()) == to_multiset(expected)


def test_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = random_text(random.Random(3), 60_000)
    boundary_documents = [
        (1, "a b c d e f g h i j k"),
        (2, "A B c d e f g h i j k l"),
        (3, "b c d e f g h i j k l m"),
    ]
    documents = [
        *boundary_documents,
        (4, long_text),
        (None, f"{long_text} and more"),
        *make_edge_case_documents(10),
    ]
    groups = (
        JaccardJoin(table(spark, documents), shingle_words=3, threshold=0.9)
        .groups()
        .drop("set_id")
        .collect()
    )
    assert to_multiset(groups) == to_multiset(brute_force_groups(documents, 3, 90))
    assert {(2, 10, 1), (3, 10, 3)} <= set(map(tuple, groups))


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = random_text(random.Random(4), 100)
    documents = table(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (None, text),
            (7, None),
            (8, None),
        ],
    )
    deduplicated_df = JaccardJoin(documents).representatives()
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8]


def test_empty_input(spark):
    assert JaccardJoin(table(spark, [])).groups().count() == 0


def test_connected_components_of_long_path_star_and_self_loops(spark):
    path = random.Random(5).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(path),
        *((9, leaf) for leaf in range(1, 20)),
        (50, 50),
        (2, 9),
    ]
    roots = find_connected_components(table(spark, edges, "left long, right long"))
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(range(2, 20), 1)
    assert to_multiset(roots.collect()) == to_multiset(expected.items())


def test_similar_documents_query_matches_brute_force(spark, sample, sample_documents):
    groups = queries.similar_documents(spark, sample).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert to_multiset(groups.collect()) == to_multiset(
        brute_force_groups(sample_documents, 3, 90)
    )
