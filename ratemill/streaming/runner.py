"""Helpers for reading folders as streams and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratemill.functions.locations import is_document_name
from ratemill.schemas import FILE_KEY, TABLES
from ratemill.scratch import staged
from ratemill.sources.landing import LandingFolder
from ratemill.sources.warehouse import Warehouse

# By default, Spark skips files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = 8 * 1024**3
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of table ``name``.

    A backlog is processed in micro-batches of about ``max_batch_bytes``.
    """
    reader = spark.readStream.schema(TABLES[name]).options(
        **_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet(folder)


def read_document_stream(landing: LandingFolder) -> DataFrame:
    """Stream the ``filename``, ``last_modified`` and ``content`` of each new or redelivered document.

    Spark's file source reads each path only once, and skips empty files and some valid filenames. Instead, the
    executors list the folder on every trigger, as the batch load does, and stateful deduplication finds the new files.
    """
    ticks_df = landing.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    files_df = landing.list_files(recursive=False, ticks=ticks_df).filter(
        is_document_name("filename")
    )
    return landing.with_content(files_df.select(*FILE_KEY).dropDuplicates())


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its ID, checkpointing under ``name``.

    Each micro-batch is computed once and staged, so ``batch_fn`` can read it repeatedly without recomputation.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, warehouse.spark) as staged_df:
            batch_fn(staged_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.checkpoint_path(name)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
