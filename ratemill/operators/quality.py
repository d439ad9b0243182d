"""Declarative data quality checks: uniqueness, nulls and freshness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    when,
)

from ratemill.functions.dates import timestamp_literal, seconds_between
from ratemill.operators.skew import look_up

UNIQUE = "unique"
NOT_NULL = "not_null"

# The freshness status that fails a run.
STALE = "error"


@dataclass(frozen=True)
class ColumnRule:
    """The data quality checks for one column of a table.

    Uniqueness is checked per group of the ``within`` columns, or over the whole table if there are none.
    ``label`` overrides the column name in the names of the violation flag columns.
    """

    table: str
    column: str
    checks: tuple[str, ...] = (UNIQUE, NOT_NULL)
    within: tuple[str, ...] = ()
    label: str = ""

    def __post_init__(self) -> None:
        if not self.checks or set(self.checks) - {UNIQUE, NOT_NULL}:
            raise ValueError(
                f"checks must be among {UNIQUE!r} and {NOT_NULL!r}, not {self.checks!r}"
            )

    @property
    def key(self) -> list[str]:
        return [*self.within, self.column]

    def flag(self, check: str) -> str:
        return (
            f"{'repeated' if check == UNIQUE else 'null'}_{self.label or self.column}"
        )


@dataclass(frozen=True)
class FreshnessThresholds:
    """The data ages above which a freshness check reports a warning or an error."""

    warn_after: timedelta
    error_after: timedelta


def find_duplicate_values(df: DataFrame, rule: ColumnRule) -> DataFrame:
    """Return one row per duplicated non-null value, with its count in ``n_rows``."""
    counts = (
        df.filter(col(rule.column).isNotNull())
        .groupBy(*rule.key)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter("n_rows > 1")


def find_uniqueness_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the duplicate values for all of a table's uniqueness rules, cast to string and labeled by column name."""
    violations = [
        find_duplicate_values(df, rule).select(
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("value"),
            "n_rows",
            *rule.within,
        )
        for rule in rules
        if UNIQUE in rule.checks
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violations,
    )


def count_null_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the rows that violate a not-null rule, per process and column, omitting zero counts."""
    columns = [rule.column for rule in rules if NOT_NULL in rule.checks]
    counts = df.groupBy("process_name").agg(
        *[count_if(isnull(name)).alias(name) for name in columns]
    )
    return counts.unpivot("process_name", columns, "column_name", "n_rows").filter(
        "n_rows > 0"
    )


def check_results(
    tables: Mapping[str, DataFrame], rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return one result row per check. ``failures`` counts null rows or distinct duplicated values."""
    return reduce(
        DataFrame.unionByName,
        [_check_column(tables[rule.table], rule) for rule in rules],
    )


def with_violation_flags(
    df: DataFrame, rules: Sequence[ColumnRule]
) -> tuple[DataFrame, list[str]]:
    """Add a boolean column per check, true for rows that violate it. Return the DataFrame and the new column names."""
    null_flags = {
        rule.flag(NOT_NULL): col(rule.column).isNull()
        for rule in rules
        if NOT_NULL in rule.checks
    }
    flagged = df.withColumns(null_flags)
    flags = list(null_flags)
    for rule in rules:
        if UNIQUE in rule.checks:
            flags.append(rule.flag(UNIQUE))
            duplicates = find_duplicate_values(df, rule).select(
                *rule.key, lit(True).alias(flags[-1])
            )
            flagged = look_up(flagged, duplicates, rule.key)
    return (
        flagged.select(
            *df.columns, *[coalesce(flag, lit(False)).alias(flag) for flag in flags]
        ),
        flags,
    )


def freshness(
    df: DataFrame,
    now: datetime,
    thresholds: FreshnessThresholds,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Assign each process a status of ``pass``, ``warn`` or ``error`` based on the age of its latest ``updated_at``.

    A process with no timestamp gets ``error``, including any ``expected`` process that has no rows.
    """
    updates = df.select("process_name", "updated_at")
    if expected is not None:
        updates = updates.unionByName(
            expected.select("process_name"), allowMissingColumns=True
        )
    age = col("age_seconds")
    status = (
        when(age.isNull() | (age > thresholds.error_after.total_seconds()), STALE)
        .when(age > thresholds.warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        updates.groupBy("process_name")
        .agg(F.max("updated_at").alias("latest_update"))
        .withColumn(
            "age_seconds",
            floor(seconds_between("latest_update", timestamp_literal(now))),
        )
        .withColumn("status", status)
    )


def all_fresh(freshness_results: DataFrame) -> bool:
    """Return whether the output of :func:`freshness` has no errors. Warnings are allowed."""
    return freshness_results.filter(col("status") == STALE).isEmpty()


def find_unknown_currency_codes(
    df: DataFrame, columns: Sequence[str], currencies: DataFrame
) -> DataFrame:
    """Return the non-null codes in ``columns`` with no exact match in ``currencies``, with row and process counts."""
    counts = df.groupBy("process_name", *columns).count()
    return (
        counts.unpivot(["process_name", "count"], list(columns), "column_name", "code")
        .filter("code IS NOT NULL")
        .join(currencies, "code", "left_anti")
        .groupBy("column_name", "code")
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("process_name").alias("n_processes"),
        )
    )


def union_check_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of one check across several tables, prepending a ``table_name`` column."""
    labeled_results = [
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labeled_results)


def _check_column(df: DataFrame, rule: ColumnRule) -> DataFrame:
    """Evaluate the rule's uniqueness and not-null checks from a single count per value."""

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    is_null = col(rule.column).isNull()
    count = col("count")
    totals = (
        df.groupBy(*rule.key)
        .count()
        .agg(
            sum_or_zero(count).alias("rows_checked"),
            count_if(~is_null & (count > 1)).alias(UNIQUE),
            sum_or_zero(when(is_null, count)).alias(NOT_NULL),
        )
    )
    return totals.unpivot(
        "rows_checked", list(rule.checks), "check_name", "failures"
    ).select(
        lit(rule.table).alias("table_name"),
        lit(rule.column).alias("column_name"),
        "check_name",
        "rows_checked",
        "failures",
        (col("failures") == 0).alias("passed"),
    )
