from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from ratemill.llm.lots import assign_random_keys
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    uses_python_udf,
    table,
)

ROWS = [
    *((n, "single") for n in range(200)),
    *[(1, "copy")] * 100,
    *make_edge_case_documents(200),
]


def to_sized_rows(documents: DataFrame) -> DataFrame:
    return documents.select(
        struct("doc_id", "text").alias("row"), length("text").alias("size")
    )


def test_every_row_gets_a_unique_random_key(spark, either_join):
    keyed = assign_random_keys(to_sized_rows(table(spark, ROWS)), "test")
    rows = keyed.rows.collect()
    assert to_multiset(row.row for row in rows) == to_multiset(ROWS)
    assert len({row.lot for row in rows}) == len(ROWS)
    assert to_multiset(keyed.stubs.select("lot", "size").collect()) == to_multiset(
        (row.lot, row.size) for row in rows
    )
    assert not uses_python_udf(keyed.rows)


def test_random_keys_depend_on_salt_but_not_partitioning(spark):
    def collect_keys(n_partitions: int, salt: str) -> set:
        df = to_sized_rows(table(spark, ROWS).repartition(n_partitions))
        return set(assign_random_keys(df, salt).rows.select("row", "lot").collect())

    baseline = collect_keys(1, "test")
    assert baseline == collect_keys(7, "test")
    assert baseline.isdisjoint(collect_keys(1, "another"))


def test_empty_input(spark):
    assert all(
        df.isEmpty()
        for df in assign_random_keys(to_sized_rows(table(spark, [])), "test")
    )
