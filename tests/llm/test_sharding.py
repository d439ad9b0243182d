import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from ratemill.llm import queries
from ratemill.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import to_multiset, make_edge_case_documents, table


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (n % n_shards, n // n_shards) for n in range(len(rows))
    )


def test_communication_matrix_distribution_matches_uniform_permutation():
    row_sums = np.array([2, 0, 3, 1])
    column_sums = np.array([1, 3, 2])
    n_samples = 2000
    matrix_counts = Counter(
        tuple(
            tuple(CommunicationMatrix(row_sums, column_sums, seed).row(n))
            for n in range(4)
        )
        for seed in range(n_samples)
    )
    margin_factor = math.prod(
        map(math.factorial, [*row_sums, *column_sums])
    ) / math.factorial(6)
    for matrix, n in matrix_counts.items():
        assert (np.sum(matrix, axis=1) == row_sums).all() and (
            np.sum(matrix, axis=0) == column_sums
        ).all()
        expected = (
            n_samples * margin_factor / math.prod(map(math.factorial, np.ravel(matrix)))
        )
        assert abs(n - expected) < 4 * math.sqrt(expected)


def test_hypergeometric_sampling_scales_to_trillions_of_rows():
    counts = sample_multivariate_hypergeometric(
        np.random.default_rng(0), np.array([10**12, 3 * 10**12, 0]), 10**12
    )
    assert counts.sum() == 10**12 and counts.tolist() == pytest.approx(
        [0.25e12, 0.75e12, 0], rel=1e-4
    )


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_every_row_gets_one_slot(spark, n_shards):
    rows = [
        *((n, "copy") for n in range(150)),
        *[(1, "copy")] * 80,
        (2, "long " * 500_000),
        *make_edge_case_documents(200),
    ]
    documents = table(spark, rows).withColumn("tags", create_map(lit("id"), "doc_id"))
    sharded_df = shuffle_into_shards(
        documents.withColumns({"shard": lit("old"), "slot": lit("old")}), n_shards
    )
    assert sharded_df.columns == [*documents.columns, "shard", "slot"]
    actual = sharded_df.collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert_balanced_and_contiguous(actual, n_shards)


def test_shuffle_depends_only_on_rows_and_seed(spark):
    def collect_assignments(df, seed):
        return np.array(
            [
                (row.shard, row.slot)
                for row in sorted(shuffle_into_shards(df, 4, seed).collect())
            ]
        )

    ids = spark.range(4000)
    baseline = collect_assignments(ids, 1)
    assert (baseline == collect_assignments(ids.repartition(5), 1)).all()
    assert 0.2 < (baseline[:, 0] == collect_assignments(ids, 2)[:, 0]).mean() < 0.3
    assert 0.2 < (baseline[1:, 0] == baseline[:-1, 0]).mean() < 0.3
    assert abs(np.corrcoef(baseline[:, 1], np.arange(4000))[0, 1]) < 0.06


def test_duplicate_rows_are_sharded_independently(spark):
    duplicated_df = spark.range(2000).union(spark.range(2000))
    shards = np.array(
        [row.shard for row in sorted(shuffle_into_shards(duplicated_df, 4).collect())]
    )
    assert 0.2 < (shards[::2] == shards[1::2]).mean() < 0.3


def test_empty_input(spark):
    assert shuffle_into_shards(table(spark, []), 3).count() == 0


def test_part_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2),
        str(tmp_path / "shards"),
        rows_per_part=10,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


def test_shuffled_shards_query_preserves_rows_and_balances_shards(
    spark, sample, sample_documents
):
    rows = queries.shuffled_shards(spark, sample).collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in sample_documents]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_balanced_and_contiguous(rows, 16)
