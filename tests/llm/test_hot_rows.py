"""Data skew tests: copies of one synthetic row make up a third of the table and must not all go to one task."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ratemill.llm.decontamination import find_contamination
from ratemill.llm.mixing import schedule_sources

N_ROWS = 30_000

# Make a small table behave like one too large to broadcast or to coalesce into a few partitions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@pytest.fixture
def documents(spark) -> DataFrame:
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    ids_df = session.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    return ids_df.selectExpr(
        "doc_id", "concat('text number ', doc_id) AS text", "'web' AS source"
    )


def assert_no_partition_skew(df: DataFrame) -> None:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 5


def test_decontamination_avoids_partition_skew(documents):
    benchmark_df = documents.sparkSession.sql(
        "SELECT 1 AS item_id, 'text number 0' AS text"
    )
    assert_no_partition_skew(
        find_contamination(documents, benchmark_df).filter(
            "size(hit_words) = if(doc_id = 0, 3, 0)"
        )
    )


def test_mixing_avoids_partition_skew(documents):
    assert_no_partition_skew(
        schedule_sources(documents, {"web": 1}).filter("in_mixture")
    )
