"""DataFrame helpers shared by the corpus operators: document keys, materialization and skew-tolerant joins."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ratemill import scratch, sizing

DOCUMENT_KEY = pa.struct(
    [("lacks_id", pa.bool_()), ("doc_id", pa.int64()), ("text_hash", pa.int64())]
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_N_SALTS = 64

# A single row can be several megabytes, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * sizing.MEGABYTE),
    "parquet.page.size.row.check.min": "1",
}


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so Spark deletes each action's shuffle files as soon as it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to shared scratch storage, so it survives executor loss."""
    with releasing_shuffles(rows.sparkSession):
        return scratch.materialize(rows, _PARQUET_OPTIONS)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but for a large intermediate result that is needed only inside the block."""
    with ExitStack() as stack:
        with releasing_shuffles(rows.sparkSession):
            staged = stack.enter_context(scratch.staged(rows, options=_PARQUET_OPTIONS))
        yield staged


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough, or a sort-merge join hint otherwise.

    Expects a materialized DataFrame with fixed-width rows.
    """
    return (
        broadcast(rows) if sizing.fits_broadcast(rows.count()) else rows.hint("merge")
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`document_key` is not in the ``doc`` column of ``keys``."""
    keyed = documents.select(struct("*").alias("row"), document_key().alias("doc"))
    return keyed.join(
        broadcast_if_small(materialize(keys.select("doc"))), "doc", "left_anti"
    ).select("row.*")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    having: Column | None = None
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not shuffle a whole group into one task. The aggregates are combined
    map-side, then joined back to the rows using a salt derived from ``spread_by``. A group's aggregates are
    replicated only for the salts that occur in that group. The keys must not be null.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), lit(_N_SALTS)))
    groups = salted.groupBy(*keys).agg(
        *aggregates, bit_or(expr("shiftleft(1L, salt)")).alias("salt")
    )
    if having is not None:
        groups = groups.filter(having)
    salts = F.filter(
        sequence(lit(0), lit(_N_SALTS - 1)), lambda salt: getbit("salt", salt) == 1
    )
    return salted.join(groups.withColumn("salt", explode(salts)), [*keys, "salt"]).drop(
        "salt"
    )
