"""Idempotent strategies for merging a batch of rate versions into a stored rates table.

=====================  ==========================================  ===========================
function               when the key already exists                 earlier versions of the key
=====================  ==========================================  ===========================
``merge_versions``     the latest version becomes current          retained
``merge_newest``       the latest version becomes current          dropped
``replace_rates``      overwritten, even if the batch is older     dropped
``insert_new_rates``   unchanged, even if the batch is newer       retained
=====================  ==========================================  ===========================
"""

from pyspark.sql import DataFrame

from ratemill.operators import versions as version_ops
from ratemill.operators.merge import has_null, find_rows_to_insert
from ratemill.schemas import RATE_KEY
from ratemill.scratch import materialize
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse


def quarantine_null_keys(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Quarantine updates with a null in any key column, and return the remaining rows."""
    rejected = updates.filter(has_null(RATE_KEY)).selectExpr(
        "*",
        "'null_key' AS reason",
        "sha2(to_json(struct(*, unix_micros(updated_at))), 256) AS row_digest",
    )
    warehouse.quarantine("rate_updates").insert_missing(rejected, ["row_digest"])
    return updates.dropna(subset=RATE_KEY)


def merge_versions(table: StoredTable, batch: DataFrame) -> None:
    """Merge a batch into a table that retains full version history. Only new versions are appended."""
    table.append(version_ops.filter_new_versions(batch, table.read()))


def merge_newest(table: StoredTable, batch: DataFrame) -> None:
    """Upsert one row per key in the batch: the latest of the stored and incoming versions."""
    table.upsert(version_ops.get_latest_for_batch_keys(table.read(), batch), RATE_KEY)


def replace_rates(table: StoredTable, batch: DataFrame) -> None:
    """Upsert the batch's latest version of each key, overwriting stored rows regardless of timestamp."""
    table.upsert(version_ops.get_latest_versions(batch), RATE_KEY)


def insert_new_rates(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Append the latest version of each key that is not stored yet, and return the appended rows."""
    new_rates = materialize(
        version_ops.get_latest_versions(
            find_rows_to_insert(batch, table.read(), RATE_KEY)
        )
    )
    if not new_rates.isEmpty():
        table.append(new_rates)
    return new_rates


def consolidate_and_upsert(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Rewrite the whole table, deduplicating to one row per key and upserting the batch.

    Returns the new table, which records the ``action`` taken on each key: ``updated``, ``inserted`` or ``kept``.
    """
    table.replace(version_ops.upsert_rates(table.read(), batch))
    return table.read()
