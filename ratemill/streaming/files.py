"""Streaming ingestion of documents from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ratemill.operators.quotes import validate_json_files
from ratemill.plans import load
from ratemill.session import run_concurrently
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.runner import for_each_batch


def ingest_raw(warehouse: Warehouse, documents: DataFrame) -> DataStreamWriter:
    """Append each landed document to the raw table exactly once, and quarantine malformed files."""
    return for_each_batch(
        warehouse,
        "raw_ingest",
        validate_json_files(documents),
        lambda df, _: load.store_documents(warehouse, df),
    )


def load_rates(warehouse: Warehouse, documents: DataFrame) -> DataStreamWriter:
    """Merge each landed document's quotes into the rates table, along with the source filename."""

    def process_batch(files_df: DataFrame, _: int) -> None:
        if files_df.isEmpty():
            return
        run_concurrently(
            warehouse.spark,
            lambda: load.store_quotes(warehouse, files_df.filter("is_json")),
            lambda: load.quarantine_malformed_files(warehouse, files_df),
        )

    return for_each_batch(
        warehouse, "load_rates", validate_json_files(documents), process_batch
    )
