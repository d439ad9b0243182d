"""Retention job that keeps the rates table small by archiving old superseded versions."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from ratemill.operators.versions import find_superseded_versions
from ratemill.schemas import RATES
from ratemill.scratch import staged
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse

DEFAULT_RETENTION = timedelta(days=14)


def archive_old_versions(
    warehouse: Warehouse,
    run_time: datetime,
    retention: timedelta = DEFAULT_RETENTION,
    target: str | None = None,
) -> StoredTable:
    """Move versions superseded before the ``retention`` window to an archive table, and return that table.

    The archive is stored at ``target`` (default: ``rates_archive`` in the warehouse) and must not be shared
    between warehouses. Rows are archived before they are deleted from the rates table. Both writes are tagged
    with the move ID, so an interrupted move is detected and completed first, even if data has been loaded since.
    """
    rates = warehouse.table("rates")
    archive = StoredTable(
        warehouse.spark, target or f"{warehouse.root}/rates_archive", schema=RATES
    )
    _finish_move(rates, archive)
    with staged(
        find_superseded_versions(rates.read(), run_time - retention)
    ) as superseded:
        if not superseded.isEmpty():
            move_id = _next_move_id(rates)
            archive.append(superseded.withColumn("move_id", lit(move_id)), move_id)
    _finish_move(rates, archive)
    rates.free_own_superseded()
    return archive


def _next_move_id(rates: StoredTable) -> str:
    return str(int(rates.last_tag() or 0) + 1)


def _finish_move(rates: StoredTable, archive: StoredTable) -> None:
    move_id = _next_move_id(rates)
    if archive.last_tag() == move_id:
        stored = rates.read()
        moved = stored.limit(0).unionByName(
            archive.read().filter(col("move_id") == move_id), allowMissingColumns=True
        )
        rates.replace(
            stored.exceptAll(moved.select(*stored.columns)).sortWithinPartitions(
                "updated_at"
            ),
            move_id,
        )
