"""Differences between two values, as column expressions and as SQL functions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, try_divide, when

from ratemill.functions import ColumnOrName, as_column


def diff_values(first: ColumnOrName, second: ColumnOrName | float = 0) -> Column:
    """Return ``first - second``."""
    return as_column(first) - as_column(second)


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def percent_diff_values(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return ``first - second`` as a percentage of ``first``."""
    return percent_of(diff_values(first, second), first)


def percent_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return ``current - previous`` as a percentage of ``previous``."""
    return percent_of(diff_values(current, previous), previous)


def slope_label(difference: Column) -> Column:
    """Label a difference as ``INCREASE``, ``DECREASE`` or ``SAME``. Null maps to ``SAME``."""
    return (
        when(difference > 0, "INCREASE")
        .when(difference < 0, "DECREASE")
        .otherwise("SAME")
    )


def round_measure(column: str) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    The result matches Spark's ``round``, which is slow because it converts through a decimal string. It is
    therefore only called near ties and for very large values, where floating-point arithmetic could differ.
    """
    scaled = f"(`{column}` * 100)"
    use_fast_path = f"abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499"
    return expr(
        f"if({use_fast_path}, bigint(rint({scaled})) / 100, round(`{column}`, 2))"
    )


_SQL_FUNCTIONS = {
    "diff_values(a DOUBLE, b DOUBLE DEFAULT 0)": "a - b",
    "percent_diff_values(a DOUBLE, b DOUBLE)": "try_divide(a - b, a) * 100",
    "percent_change(a DOUBLE, b DOUBLE)": "try_divide(b - a, a) * 100",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``diff_values``, ``percent_diff_values`` and ``percent_change`` as temporary SQL functions."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS DOUBLE RETURN {body}"
        )
