"""Models built on the wide source::

    rates_wide -> staged_rates_wide -+-> wide_daily_change
                                     +-> wide_weekly_comparison -> wide_weekly_report

The staging model and the report are views. Daily tables are rebuilt on every run. Weekly tables can instead be
refreshed incrementally from their high watermark, in which case rows with a null ``updated_at`` always count as
changed. Deleted or backdated rows are only picked up by a full refresh.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ratemill.currencies import wide_column
from ratemill.functions.changes import register_sql_functions
from ratemill.operators import periods, quality, wide
from ratemill.operators.incremental import (
    filter_changed_since,
    get_changed_weeks,
    get_high_watermark,
    filter_known_before,
    recompute_week_comparisons,
)
from ratemill.operators.merge import upsert
from ratemill.plans.checks import (
    SOURCE_RULES,
    WIDE_SOURCE_FRESHNESS,
    CheckReport,
    run_checks,
    build_weekly_uniqueness_rule,
)
from ratemill.plans.load import run_load
from ratemill.schemas import SERIES_KEY, TABLES, WEEKLY_KEY
from ratemill.scratch import materialize, staged
from ratemill.session import run_concurrently
from ratemill.sources.tables import empty_table
from ratemill.sources.warehouse import Warehouse

_PROCESS_KEY = ["process_name"]


@dataclass(frozen=True)
class ModelRun:
    """The weekly report, with the data quality and freshness results for the source and models."""

    report: DataFrame
    checks: CheckReport
    freshness: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed and no feed is stale."""
        return self.checks.passed and quality.all_fresh(self.freshness)


def run_models(
    warehouse: Warehouse, run_time: datetime, incremental: bool = False
) -> ModelRun:
    """Build every model for all currencies in dependency order, then run the checks."""
    register_sql_functions(warehouse.spark)
    source_df = create_staging_view(warehouse)
    weekly_table = warehouse.table("wide_weekly_comparison")

    with staged(wide.get_latest_daily_rows(source_df)) as daily_rates:
        # Each process has one row per day here, so one repartition by process is balanced and serves a whole model.
        num_partitions = wide.estimate_partition_count(daily_rates)

        def build_comparison(df: DataFrame) -> DataFrame:
            return periods.with_run_time(
                wide.weekly_comparison(df.repartition(num_partitions, *_PROCESS_KEY)),
                run_time,
            )

        def write_weekly() -> None:
            if incremental and weekly_table.exists():
                weekly_table.upsert(
                    _recompute_affected_weeks(
                        weekly_table.read(), daily_rates, build_comparison
                    ),
                    WEEKLY_KEY,
                )
            else:
                weekly_table.replace(build_comparison(daily_rates))

        daily_changes = wide.day_over_day(
            daily_rates.repartition(num_partitions, *_PROCESS_KEY)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("wide_daily_change").replace(daily_changes),
            write_weekly,
            lambda: warehouse.table("freshness").replace(
                quality.freshness(source_df, run_time, WIDE_SOURCE_FRESHNESS)
            ),
        )

    # The uniqueness check holds all of a task's keys in memory, so use the same partition count as the build.
    tables = {
        "rates_wide": source_df,
        "weekly": weekly_table.read().repartition(num_partitions, *SERIES_KEY),
    }
    return ModelRun(
        report=_register_view(
            periods.weekly_report(weekly_table.read()), "wide_weekly_report"
        ),
        checks=run_checks(
            warehouse, tables, [*SOURCE_RULES, build_weekly_uniqueness_rule(SERIES_KEY)]
        ),
        freshness=warehouse.read("freshness"),
    )


def load_to_models(warehouse: Warehouse, run_time: datetime) -> ModelRun:
    """Load the landed files, merge all USD rates into the wide source, and run the models on it."""
    run_load(warehouse, run_time=run_time)
    merge_into_wide_source(warehouse)
    return run_models(warehouse, run_time)


def merge_into_wide_source(warehouse: Warehouse) -> None:
    """Overwrite ``rates_wide`` with the wide input merged with the stored USD rates, keeping the latest of each rate.

    A merged row has a single ``updated_at`` for all its rates, so every merge starts from the original input.
    """
    input_df = warehouse.read_input("rates_wide")
    source_df = (
        empty_table(warehouse.spark, TABLES["rates_wide"])
        if input_df is None
        else input_df
    )
    warehouse.table("rates_wide").replace(
        wide.merge_long_rates(source_df, warehouse.read("rates"))
    )


def create_staging_view(warehouse: Warehouse) -> DataFrame:
    """Register a view of the wide source's declared columns, with values unchanged. A missing column is an error."""
    return _register_view(warehouse.read("rates_wide"), "staged_rates_wide")


def build_currency_daily(warehouse: Warehouse, code: str) -> DataFrame:
    """Rebuild and return one currency's day-over-day table."""
    table = warehouse.table(f"daily_change_{wide_column(code)}")
    table.replace(
        wide.compute_currency_daily_change(create_staging_view(warehouse), code)
    )
    return table.read()


def build_currency_weekly(
    warehouse: Warehouse,
    code: str,
    run_time: datetime,
    full_refresh: bool = False,
    until: datetime | None = None,
) -> DataFrame:
    """Build or incrementally refresh one currency's weekly comparison, sorted by week, and return it.

    If ``until`` is given, source rows updated at or after that time are left for a later run.
    """

    def build_comparison(df: DataFrame) -> DataFrame:
        stats = periods.aggregate_weekly_stats(df, _PROCESS_KEY, repeated_dates=True)
        return periods.with_run_time(
            periods.compare_weeks(stats, _PROCESS_KEY), run_time
        )

    table = warehouse.table(f"weekly_comparison_{wide_column(code)}")
    rates = filter_known_before(
        wide.select_currency_rates(create_staging_view(warehouse), code), until
    )
    if full_refresh or not table.exists():
        comparisons = build_comparison(rates)
    else:
        updates = materialize(
            _recompute_affected_weeks(table.read(), rates, build_comparison)
        )
        comparisons = upsert(
            table.read(), updates, [*_PROCESS_KEY, "curr_first_week_day"]
        )
    table.replace(comparisons.orderBy("prev_first_week_day", "process_name"))
    return table.read()


def check_currency_models(
    warehouse: Warehouse, code: str, run_time: datetime
) -> CheckReport:
    """Build one currency's weekly comparison, then run the checks on the stored table and the source."""
    tables = {
        "rates_wide": warehouse.read("rates_wide"),
        "weekly": build_currency_weekly(warehouse, code, run_time),
    }
    return run_checks(
        warehouse, tables, [*SOURCE_RULES, build_weekly_uniqueness_rule(_PROCESS_KEY)]
    )


def _recompute_affected_weeks(
    weekly_df: DataFrame,
    daily_rates: DataFrame,
    compare_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the weekly rows affected by rates changed since the high watermark or with a null ``updated_at``."""
    changes = filter_changed_since(daily_rates, get_high_watermark(weekly_df)).union(
        daily_rates.filter("updated_at IS NULL")
    )
    return recompute_week_comparisons(
        daily_rates, materialize(get_changed_weeks(changes, _PROCESS_KEY)), compare_fn
    )


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
