"""Size-based heuristics for broadcasting and partitioning."""

import math

from pyspark.sql import DataFrame

MEGABYTE = 1024 * 1024

# Maximum number of keys to broadcast (about 50 MB). Larger key sets use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

# Well below the input size of a single task, to leave headroom for rows that are exploded.
ONE_TASK_BYTES = 8 * MEGABYTE

# Target number of rate rows per sort or aggregation task (about 100 to 200 MB).
TASK_ROWS = 1_000_000

# Rates compress so well that a default row group would hold millions of rows, all read by a single task.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}

_MIN_REPARTITION_BYTES = 2 * MEGABYTE
_DEFAULT_ROW_GROUP_BYTES = 128 * MEGABYTE


def size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the files backing ``rows``, without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(row_count: int) -> bool:
    """Return whether the row count is small enough to broadcast. Keys compress too well to rely on file size."""
    return row_count <= MAX_BROADCAST_ROWS


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is small enough that key skew does not matter."""
    return size_in_bytes(rows) < ONE_TASK_BYTES


def estimate_task_count(rows: DataFrame, fan_out: int = 1) -> int:
    """Count the rows and return the task count that gives about ``TASK_ROWS`` per task after ``fan_out`` expansion.

    Spark sizes partitions by compressed bytes and does not account for rows exploded after the shuffle.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() * fan_out / TASK_ROWS),
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input has too few Parquet row groups to use every core.

    Large tables already have enough row groups and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        not rows.isStreaming
        and _MIN_REPARTITION_BYTES
        < size_in_bytes(rows)
        < cores * _DEFAULT_ROW_GROUP_BYTES
    ):
        return rows.repartition(cores)
    return rows
