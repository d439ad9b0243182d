"""Load landed files into the raw and rates tables, and archive them afterwards."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, unix_millis, when

from ratemill.functions.locations import is_document_name
from ratemill.operators.merge import find_rows_to_insert, intersect_keys
from ratemill.operators.quotes import (
    get_accepted_quotes,
    validate_json_files,
    get_rejected_quotes,
    explode_quotes,
)
from ratemill.plans.rates import merge_versions
from ratemill.plans.refresh import propagate_to_weekly
from ratemill.schemas import FILE_KEY
from ratemill.scratch import materialize, staged
from ratemill.session import run_concurrently
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse

RateMerge = Callable[[StoredTable, DataFrame], None]


def load_raw(warehouse: Warehouse) -> None:
    """Append newly landed JSON files to the raw table, with their names and modification times."""
    with staged(_read_new_files(warehouse)) as files:
        if not files.isEmpty():
            store_documents(warehouse, files)


def run_load(
    warehouse: Warehouse,
    merge: RateMerge = merge_versions,
    run_time: datetime | None = None,
) -> None:
    """Load newly landed files into the raw and rates tables. The default merge retains all earlier versions.

    The raw table marks a file as loaded, so it is written last and an interrupted load can simply be rerun.
    """
    with staged(_read_new_files(warehouse)) as files:
        if not files.isEmpty():
            store_quotes(warehouse, files.filter("is_json"), merge, run_time)
            store_documents(warehouse, files)


def store_documents(warehouse: Warehouse, files: DataFrame) -> None:
    """Insert valid JSON files into the raw table and quarantine malformed ones. Both writes are idempotent."""
    documents = files.filter("is_json").drop("is_json")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("raw_rates").insert_missing(documents, FILE_KEY),
        lambda: quarantine_malformed_files(warehouse, files),
    )


def quarantine_malformed_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Quarantine the contents of files that are not valid JSON, with the reason. The files are not moved."""
    reason = when(col("data") == "", "empty").otherwise("bad_json")
    malformed = files.filter("NOT is_json").select(
        *FILE_KEY, reason.alias("reason"), "data"
    )
    warehouse.quarantine("files").insert_missing(malformed, FILE_KEY)


def store_quotes(
    warehouse: Warehouse,
    documents: DataFrame,
    merge: RateMerge = merge_versions,
    run_time: datetime | None = None,
) -> None:
    """Merge valid quotes into the rates table and any existing weekly table, and quarantine the rejected ones."""
    with staged(explode_quotes(documents)) as quotes:
        run_concurrently(
            warehouse.spark,
            lambda: merge(warehouse.table("rates"), get_accepted_quotes(quotes)),
            lambda: quarantine_quotes(warehouse, quotes),
        )
        propagate_to_weekly(
            warehouse, get_accepted_quotes(quotes), run_time or datetime.now(UTC)
        )


def quarantine_quotes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Quarantine rejected quotes with their document's text, skipping files whose quotes are already quarantined."""
    warehouse.quarantine("quotes").insert_missing(get_rejected_quotes(quotes), FILE_KEY)


def archive_loaded(warehouse: Warehouse) -> None:
    """Move loaded files from the landing folder to the backup folder.

    Only files that match the raw table on name and modification time are moved. The modification time is appended
    to the filename, so versions never overwrite each other.
    """
    with staged(_list_landed_documents(warehouse)) as landed:
        loaded = intersect_keys(warehouse.read("raw_rates"), landed, FILE_KEY)
        archive_name = concat_ws(
            "@", "filename", unix_millis("last_modified").cast("string")
        )
        warehouse.landing.move_to(
            warehouse.backup, loaded.withColumn("new_name", archive_name)
        )


def build_file_inventory(warehouse: Warehouse) -> DataFrame:
    """List every file by its original name, with its outcome after a load and an archive run.

    A file is either ``archived`` or still in the landing folder as ``ignored`` (unrecognized name) or ``unreadable``.
    """
    archived = warehouse.backup.list_files().withColumns(
        {
            "filename": regexp_replace("filename", r"@-?[0-9]+\z", ""),
            "outcome": lit("archived"),
        }
    )
    unarchived = warehouse.landing.list_files().withColumn(
        "outcome", when(is_document_name("filename"), "unreadable").otherwise("ignored")
    )
    return materialize(
        archived.unionByName(unarchived).select("filename", "outcome", "size_bytes")
    )


def read_landed_documents(warehouse: Warehouse) -> DataFrame:
    """Read and validate every document in the landing folder, including those already loaded."""
    return validate_json_files(
        warehouse.landing.with_content(_list_landed_documents(warehouse))
    )


def _list_landed_documents(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.landing.list_files(recursive=False)
        .filter(is_document_name("filename"))
        .select(*FILE_KEY)
    )


def _read_new_files(warehouse: Warehouse) -> DataFrame:
    """Read only the files not yet loaded or quarantined with their current modification time."""
    files = materialize(_list_landed_documents(warehouse))
    for table in (warehouse.table("raw_rates"), warehouse.quarantine("files")):
        if table.exists():
            files = find_rows_to_insert(files, table.read(), FILE_KEY)
    return validate_json_files(warehouse.landing.with_content(files))
