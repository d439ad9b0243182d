"""Data quality rules for the wide source and its models, and the jobs that run them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains

from ratemill.operators import quality
from ratemill.operators.quality import ColumnRule, FreshnessThresholds
from ratemill.scratch import staged
from ratemill.session import run_concurrently
from ratemill.sources.warehouse import Warehouse

SOURCE_RULES = (
    ColumnRule("rates_wide", "id"),
    ColumnRule("rates_wide", "date_val", within=("process_name",), label="date"),
)

DEFAULT_FRESHNESS = FreshnessThresholds(
    warn_after=timedelta(days=7), error_after=timedelta(days=30)
)
WIDE_SOURCE_FRESHNESS = FreshnessThresholds(
    warn_after=timedelta(days=3), error_after=timedelta(days=7)
)


def build_weekly_uniqueness_rule(series_key: Sequence[str]) -> ColumnRule:
    """Build the rule that each pair of compared weeks is unique within a series."""
    return ColumnRule("weekly", "week_comparison_text", within=tuple(series_key))


@dataclass(frozen=True)
class CheckReport:
    """The persisted results of all data quality checks."""

    results: DataFrame

    @property
    def passed(self) -> bool:
        return self.results.filter("NOT passed").isEmpty()


def run_checks(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], rules: Sequence[ColumnRule]
) -> CheckReport:
    """Evaluate all rules without failing fast, and write the results to ``check_results``."""
    table = warehouse.table("check_results")
    table.replace(quality.check_results(tables, rules))
    return CheckReport(table.read())


def source_freshness(
    rates: DataFrame, wide_df: DataFrame, feeds: DataFrame, now: datetime
) -> DataFrame:
    """Check each feed's freshness, using the default thresholds for rates and stricter ones for the wide source."""
    return quality.union_check_results(
        {
            "rates": quality.freshness(rates, now, DEFAULT_FRESHNESS, expected=feeds),
            "rates_wide": quality.freshness(wide_df, now, WIDE_SOURCE_FRESHNESS),
        }
    )


def quarantine_source_rows(
    warehouse: Warehouse, rules: Sequence[ColumnRule] = SOURCE_RULES
) -> None:
    """Quarantine the full wide source rows that violate a rule, and write the rest to ``clean_rates_wide``."""
    flagged, flag_cols = quality.with_violation_flags(
        warehouse.read("rates_wide"), rules
    )
    has_violation = array_contains(array(*flag_cols), True)
    with staged(flagged) as staged_df:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine("rates_wide").replace(
                staged_df.filter(has_violation)
            ),
            lambda: warehouse.table("clean_rates_wide").replace(
                staged_df.filter(~has_violation).drop(*flag_cols)
            ),
        )
