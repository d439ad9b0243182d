"""Run every corpus query and pipeline stage on synthetic tables that combine many edge cases."""

import random

import pytest
from pyspark.sql.functions import create_map, lit, sha1, struct, to_json

import corpus_pipeline
from ratemill.llm import queries
from tests.llm.corpora import to_multiset, make_edge_case_documents, random_text, table

LONG_TEXT_WORDS = 20_000

# Output and intermediate column names, some with different casing, plus names that require quoting.
EXTRA_NAMES = [
    *"held_out verdict label score licenses license_matches removed kept payload document bucket before place".split(),
    *"mix_slot in_mixture sieve_row component_id Shard SLOT".split(),
    "meta.origin",
    "two words",
]

DOCUMENT_QUERIES = [
    queries.declared_licenses,
    queries.benchmark_overlap,
    queries.predicted_languages,
    queries.shuffled_shards,
    queries.repeated_strings,
    queries.similar_documents,
    queries.trigram_scores,
    queries.source_schedule,
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("awkward")
    passage = random_text(rng, 50)
    interleaved_text = " ".join(
        f"{random_text(rng, 50)} {passage}" for _ in range(LONG_TEXT_WORDS // 100)
    )
    texts = [
        (1, interleaved_text),
        (2, "to and fro " * (LONG_TEXT_WORDS // 3)),
        (-3, "-- ?!"),
        *make_edge_case_documents(10),
    ]
    tables = {
        "documents": (
            [
                (*row, [None, "xx"][n % 2], [None, "web", ""][n % 3], None)
                for n, row in enumerate(texts)
            ],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "pages": (
            [(page_id, None, html) for page_id, html in texts],
            "page_id long, url string, html string",
        ),
        "benchmark": (
            [(1, passage), (1, passage), (2, None), (None, "two words")],
            "item_id long, text string",
        ),
    }
    extra_columns = {name: lit("extra") for name in EXTRA_NAMES} | {
        "tags": create_map(lit("key"), lit(1))
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).withColumns(extra_columns).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_query_returns_one_row_per_document(spark, awkward, query):
    expected_ids = (
        queries.read_corpus_table(spark, awkward, "documents")
        .select("doc_id")
        .collect()
    )
    assert to_multiset(
        row[:1] for row in query(spark, awkward).collect()
    ) == to_multiset(expected_ids)


def test_archived_pages_returns_one_row_per_page(spark, awkward):
    expected_ids = (
        queries.read_corpus_table(spark, awkward, "pages").select("page_id").collect()
    )
    assert to_multiset(
        row[:1] for row in queries.archived_pages(spark, awkward).collect()
    ) == to_multiset(expected_ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_preserves_schema_and_row_contents(spark, awkward, stage):
    input_df = queries.read_corpus_table(spark, awkward, "documents")
    output_df = stage(spark, input_df, awkward)
    if stage is corpus_pipeline.deal_into_shards:
        input_df = input_df.drop("shard", "slot")
        output_df = output_df.drop("shard", "slot")
    assert output_df.dtypes == input_df.dtypes
    row_hash = sha1(to_json(struct("*")))
    assert (
        to_multiset([])
        < to_multiset(output_df.select(row_hash).collect())
        <= to_multiset(input_df.select(row_hash).collect())
    )
