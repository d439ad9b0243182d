"""Incremental refresh of the weekly tables.

Rows are upserted by series and week and are never deleted. Unaffected rows keep their ``run_timestamp``,
and new model columns are appended to the table schema.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ratemill.operators.incremental import (
    recompute_weekly_rows,
    recompute_weekly_stats,
    filter_changed_since,
    get_changed_weeks,
    get_high_watermark,
    filter_known_before,
)
from ratemill.operators.periods import weekly_comparison, weekly_stats, with_run_time
from ratemill.operators.versions import pack_weeks
from ratemill.plans.rates import merge_versions, quarantine_null_keys
from ratemill.schemas import SERIES_KEY, WEEKLY_KEY
from ratemill.scratch import staged
from ratemill.sources.warehouse import Warehouse

_STATS_KEY = [*SERIES_KEY, "first_week_day"]


def rebuild_weekly(
    warehouse: Warehouse, run_time: datetime, until: datetime | None = None
) -> None:
    """Fully rebuild the weekly comparison, using only versions before ``until`` if it is given."""
    comparison = weekly_comparison(filter_known_before(warehouse.read("rates"), until))
    warehouse.table("weekly_comparison").replace(with_run_time(comparison, run_time))


def refresh_weekly(
    warehouse: Warehouse, run_time: datetime, until: datetime | None = None
) -> None:
    """Incrementally refresh the weekly comparison from its high watermark, or build it if it does not exist.

    Late-arriving versions timestamped before the watermark are not detected; pass those to :func:`apply_changes`.
    """
    weekly_table = warehouse.table("weekly_comparison")
    if not weekly_table.exists():
        rebuild_weekly(warehouse, run_time, until)
        return
    watermark = get_high_watermark(weekly_table.read())
    changes = filter_changed_since(
        filter_known_before(warehouse.read("rates"), until), watermark
    )
    refresh_affected_weeks(warehouse, changes, run_time, until)


def apply_changes(warehouse: Warehouse, updates: DataFrame, run_time: datetime) -> None:
    """Merge a batch of versions, including late ones, into the rates table and refresh the weekly comparison."""
    changes = quarantine_null_keys(warehouse, updates)
    merge_versions(warehouse.table("rates"), changes)
    if warehouse.table("weekly_comparison").exists():
        refresh_affected_weeks(warehouse, changes, run_time)
    else:
        rebuild_weekly(warehouse, run_time)


def refresh_weekly_stats(
    warehouse: Warehouse,
    measures: Sequence[str],
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Build or refresh the ``weekly_stats`` table with the given measures.

    With ``since``, only weeks with a version at or after that time are recomputed. Newly added measures
    are then null in all other rows.
    """
    versions = filter_known_before(warehouse.read("rates"), until)
    table = warehouse.table("weekly_stats")
    if since is None or not table.exists():
        table.replace(weekly_stats(pack_weeks(versions)).select(*_STATS_KEY, *measures))
        return
    with staged(
        get_changed_weeks(filter_changed_since(versions, since))
    ) as changed_weeks:
        table.upsert(
            recompute_weekly_stats(versions, changed_weeks).select(
                *_STATS_KEY, *measures
            ),
            _STATS_KEY,
        )


def propagate_to_weekly(
    warehouse: Warehouse, new_versions: DataFrame, run_time: datetime
) -> None:
    """Apply newly written versions to the weekly table, if it exists, since they may predate its watermark."""
    if warehouse.has("weekly_comparison"):
        refresh_affected_weeks(warehouse, new_versions, run_time)


def refresh_affected_weeks(
    warehouse: Warehouse,
    changes: DataFrame,
    run_time: datetime,
    until: datetime | None = None,
) -> None:
    """Recompute and upsert the weekly rows affected by ``changes``, which must already be in the rates table."""
    with staged(get_changed_weeks(changes)) as changed_weeks:
        recomputed = recompute_weekly_rows(
            filter_known_before(warehouse.read("rates"), until), changed_weeks
        )
        warehouse.table("weekly_comparison").upsert(
            with_run_time(recomputed, run_time), WEEKLY_KEY
        )
