import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import length

from ratemill.llm import mixing, queries
from ratemill.llm.mixing import (
    mix_sources,
    build_pfair_schedule,
    schedule_sources,
    temperature_weights,
)
from tests.llm.corpora import to_multiset, uses_python_udf, table

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_schedule(weights: dict, n_blocks: Counter) -> list:
    """Return sources in earliest-deadline-first order, stopping when the selected source has no blocks left."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
        if weight
    }
    n_scheduled, order = Counter(), []
    while True:
        eligible = [
            source
            for source in shares
            if math.floor(n_scheduled[source] / shares[source]) <= len(order)
        ]
        selected = min(
            eligible,
            key=lambda s: (math.ceil((n_scheduled[s] + 1) / shares[s]), s is None, s),
        )
        if n_scheduled[selected] == n_blocks[selected]:
            return order
        n_scheduled[selected] += 1
        order.append(selected)


def assert_within_one_block(order: list, weights: dict) -> None:
    n_scheduled = Counter()
    for n_slots, selected in enumerate(order, 1):
        n_scheduled[selected] += 1
        assert all(
            abs(n_scheduled[s] - Fraction(n_slots * w, sum(weights.values()))) < 1
            for s, w in weights.items()
        )


def get_slot_sources(rows: list) -> list:
    slots = dict(sorted({(row.mix_slot, row.source) for row in rows if row.in_mixture}))
    assert list(slots) == list(range(len(slots)))
    return list(slots.values())


@pytest.mark.parametrize(
    "weights",
    [{"a": 61, "b": 7, "c": 7, None: 4, "d": 0}, {"a": 1, "b": 1}, {"a": 9, "gone": 1}],
)
def test_schedule_matches_sequential_reference(spark, weights):
    sources = random.Random(1).choices(
        ["a", "b", "c", "d", None], [6, 1, 1, 1, 1], k=500
    )
    documents = [(n, source, None) for n, source in enumerate(sources)] + [
        (None, "a", "long " * 99_999)
    ] * 3
    rows = schedule_sources(
        table(spark, documents, DOCUMENTS_SCHEMA), weights
    ).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(documents)
    assert all((row.mix_slot is None) == (not weights.get(row.source)) for row in rows)
    assert get_slot_sources(rows) == reference_schedule(
        weights, Counter(source for _, source, _ in documents)
    )
    assert len(get_slot_sources(rows)) == sum(row.in_mixture for row in rows)
    assert_within_one_block(get_slot_sources(rows), weights)


def test_groups_rows_into_blocks_by_size(spark):
    rng = random.Random(2)
    documents = [
        (n, rng.choice("ab"), rng.choice([None, "", "x" * 9, "x" * 30]))
        for n in range(400)
    ]
    rows = schedule_sources(
        table(spark, documents, DOCUMENTS_SCHEMA),
        {"a": 0.75, "b": 0.25},
        length("text"),
        100,
    ).collect()
    assert_within_one_block(get_slot_sources(rows), {"a": 3, "b": 1})
    sizes = Counter()
    for row in rows:
        sizes[row.source, row.block] += max(len(row.text or ""), 1)
    assert all(
        abs(size - 100) < 30
        for (source, block), size in sizes.items()
        if (source, block + 1) in sizes
    )


def test_mixture_preserves_columns_and_is_independent_of_partitioning(spark):
    documents = [(n, "ab"[n % 2], "text") for n in range(200)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    weights = {"a": 4, "b": 1}
    first, second = (
        mix_sources(table(session, documents, DOCUMENTS_SCHEMA), weights)
        for session in (spark, other_session)
    )
    assert first.columns == table(spark, [], DOCUMENTS_SCHEMA).columns
    assert to_multiset(first.collect()) == to_multiset(second.collect())
    assert Counter(row.source for row in first.collect()) == {"a": 100, "b": 25}


def test_duplicate_rows_are_evenly_distributed_within_source(spark):
    documents = [(n, "a", "text") for n in range(600)] + [(None, "a", "copy")] * 300
    rows = schedule_sources(
        table(spark, documents, DOCUMENTS_SCHEMA), {"a": 1}
    ).collect()
    duplicates_by_tercile = Counter(
        row.mix_slot // 300 for row in rows if row.text == "copy"
    )
    assert all(75 < duplicates_by_tercile[tercile] < 125 for tercile in range(3))


def test_small_source_does_not_truncate_mixture(spark):
    sizes = {"large": 1600, "middle": 390, None: 9, "stray": 1}
    documents = table(
        spark,
        [(1, source, "") for source in Counter(sizes).elements()],
        DOCUMENTS_SCHEMA,
    )
    assert temperature_weights(documents) == {
        "large": 663,
        "middle": 328,
        None: 9,
        "stray": 1,
    }
    assert mix_sources(documents, temperature_weights(documents)).count() >= 1000


@pytest.mark.usefixtures("either_join")
def test_mixture_includes_all_rows_of_rare_sources(spark):
    sizes = {"large": 40_000, "middle": 9_993, "few": 4, None: 2, "single": 1}
    documents = table(
        spark,
        [(n, source, "") for n, source in enumerate(Counter(sizes).elements())],
        DOCUMENTS_SCHEMA,
    )
    weights = temperature_weights(documents)
    rows = schedule_sources(documents, weights).collect()
    assert len({row.mix_slot for row in rows} - {None}) == len(rows) == 50_000
    order = get_slot_sources(rows)
    assert [order.count(source) for source in ("few", None, "single")] == [4, 2, 1]
    assert len(order) >= 25_000 and order == reference_schedule(weights, Counter(sizes))
    assert_within_one_block(order, weights)


@pytest.mark.parametrize("stretch", [1, 7, 64])
def test_pfair_schedule_is_independent_of_chunk_size(spark, monkeypatch, stretch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", stretch)
    rng = random.Random(stretch)
    weights = {"single": 1} | {
        f"s{n}": rng.randint(1, rng.choice([3, 20, 300])) for n in range(15)
    }
    rows = build_pfair_schedule(spark, weights).orderBy("offset").collect()
    assert [(row.offset, row.source.name) for row in rows] == list(
        enumerate(reference_schedule(weights, Counter(weights)))
    )
    assert all(
        [row.turn for row in rows if row.source.name == s] == list(range(n))
        for s, n in weights.items()
    )


def test_empty_input_or_empty_weights(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert schedule_sources(empty_df, temperature_weights(empty_df)).count() == 0
    assert mix_sources(table(spark, [(1, "a", "")], DOCUMENTS_SCHEMA), {}).count() == 0


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 1, "b": math.pi}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(table(spark, [], DOCUMENTS_SCHEMA), weights)


def test_source_schedule_query_matches_reference(spark, sample):
    documents = queries.read_corpus_table(spark, sample, "documents")
    schedule = queries.source_schedule(spark, sample)
    rows = schedule.collect()
    assert len(rows) == documents.count() and not uses_python_udf(schedule)
    assert get_slot_sources(rows) == reference_schedule(
        temperature_weights(documents), Counter(row.source for row in rows)
    )
