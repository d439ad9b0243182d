"""Uniform random shuffle into equal-sized shards, using a hypergeometric communication matrix (Gustedt, 2003).

The input is split into partitions and each shard into segments. For n rows, each holds about sqrt(n) rows, which
bounds the number of rows or counts held by any process. The number of rows sent from each partition to each segment
is sampled from the exact distribution of a uniform permutation. Each partition is permuted and distributed according
to these counts, and each segment is permuted again after the exchange.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ratemill.llm.arrays import lengths_to_offsets
from ratemill.llm.lots import assign_random_keys


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random count matrix with row sums ``sent`` and column sums ``received``.

    The matrix is never materialized. Each task samples the rows it needs, and seeding keeps all tasks consistent.
    """

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, partition: int) -> np.ndarray:
        """Sample one row by repeatedly bisecting the partitions and drawing the column counts of the left half."""
        start = 0
        stop = len(self.sent)
        counts = self.received
        while stop - start > 1:
            middle = (start + stop) // 2
            rng = np.random.default_rng([self.seed, start, stop])
            left_counts = sample_multivariate_hypergeometric(
                rng, counts, self.sent[start:middle].sum()
            )
            if partition < middle:
                stop, counts = middle, left_counts
            else:
                start, counts = middle, counts - left_counts
        return counts


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of size ``n``, without NumPy's population limit of one billion.

    Each item is sampled with equal probability, then any surplus is removed or shortfall added in the same way.
    Every step treats all items equally, so all subsets of size ``n`` are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it, replacing columns of these names.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on row contents and
    the non-negative ``seed``, not on input order or partitioning. Nulls are treated as ordinary values, and duplicate
    rows are assigned independently. The input is read more than once and must be deterministic.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError(
            "There must be at least one shard, and the seed must not be negative"
        )
    keyed = assign_random_keys(
        df.drop("shard", "slot").select(struct("*").alias("row")), "shard", seed
    )
    n_partitions = math.isqrt(keyed.stubs.count()) + 1
    partition_col = pmod(xxhash64("lot"), lit(n_partitions)).alias("partition")
    partitioned = keyed.rows.select("*", partition_col)

    partition_counts = keyed.stubs.groupBy(partition_col).count().toArrow()
    partition_sizes = np.zeros(n_partitions, np.int64)
    partition_sizes[partition_counts["partition"].to_numpy()] = partition_counts[
        "count"
    ].to_numpy()
    segments_per_shard = math.ceil(n_partitions / n_shards)
    segment_sizes = _split_evenly(
        _split_evenly(np.array(partition_sizes.sum()), n_shards), segments_per_shard
    )
    first_slots = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel()
    matrix = CommunicationMatrix(partition_sizes, segment_sizes.ravel(), seed)

    @arrow_udf("segment long, first_slot long")
    def assign_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_partition, bounds = None, None
        for partitions, ranks in (
            (left.to_numpy(), right.to_numpy()) for left, right in batches
        ):
            segments = np.empty(len(ranks), np.int64)
            for partition in np.unique(partitions):
                if partition != cached_partition:
                    cached_partition = partition
                    bounds = lengths_to_offsets(matrix.row(partition))
                segments[partitions == partition] = (
                    np.searchsorted(bounds, ranks[partitions == partition]) - 1
                )
            yield pa.StructArray.from_arrays(
                [segments, first_slots[segments]], ["segment", "first_slot"]
            )

    ranked = partitioned.withColumn(
        "rank", row_number().over(Window.partitionBy("partition").orderBy("lot"))
    )
    assigned = ranked.select(
        "row",
        xxhash64("lot", "rank").alias("lot"),
        assign_segments("partition", "rank").alias("to"),
    )
    assigned = assigned.select("row", "lot", "to.*")
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("segment").orderBy("lot"))
        - 1
    )
    sharded = assigned.select(
        "row",
        floor(col("segment") / segments_per_shard).cast("int").alias("shard"),
        slot.alias("slot"),
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write :func:`shuffle_into_shards` output to a new directory, partitioned as ``shard=S/part=P`` in slot order."""
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_part)).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total into parts that differ by at most one, along a new last axis."""
    return (totals[..., None] + np.arange(n_parts)[::-1]) // n_parts
