import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def random_sentence(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnot", k=6)) for _ in range(n_words))


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(documents: list[tuple], benchmark_items: list[tuple]) -> list:
        input_df = table(spark, documents, DOCUMENTS_SCHEMA).withColumn(
            "n_chars", length("text")
        )
        input_df.write.parquet(str(tmp_path / "documents.parquet"))
        table(spark, benchmark_items, "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        result_df = corpus_pipeline.run(spark, str(tmp_path))
        assert result_df.columns == [*input_df.columns, "shard", "slot"]
        return result_df.collect()

    return run_pipeline


def test_pipeline_applies_every_stage(run_on):
    benchmark_text = random_sentence(999, 15)
    large_source = [(n, random_sentence(n), "xx", "large") for n in range(36)]
    small_source = [(n, random_sentence(n), None, None) for n in range(100, 108)] + [
        (None, random_sentence(108, 50_000), "xx", None)
    ]
    expected_dropped = [
        (200, None, "xx", None),
        (201, "12 34", "xx", None),
        (202, small_source[0][1], "xx", None),
        (203, apply_random_edits(random.Random(1), small_source[1][1], 1), "xx", None),
        small_source[2],
        (204, f"{random_sentence(204)} {benchmark_text}", "xx", None),
    ]
    rows = run_on(
        [*large_source, *small_source, *expected_dropped], [(1, benchmark_text)]
    )
    assert sorted(str(row.doc_id) for row in rows if row.source is None) == sorted(
        str(row[0]) for row in small_source
    )
    assert sum(row.source == "large" for row in rows) in (18, 19, 20)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 16) for n in range(len(rows))
    ]


def test_empty_input(run_on):
    assert run_on([], []) == []
