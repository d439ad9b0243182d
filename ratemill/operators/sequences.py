"""Previous-period lookups and run detection for tables with at most one row per series and day, week or month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_previous_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    prev_period_sql: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the previous period's ``columns`` with a ``prev_`` prefix, dropping rows that have no previous period.

    ``prev_period_sql`` is a SQL expression for the immediately preceding period. Uses a window to avoid a self-join.
    """
    window_sql = _series_window_sql(keys, period_col)
    lag_exprs = [
        f"lag({name}) {window_sql} AS prev_{name}" for name in (period_col, *columns)
    ]
    return df.selectExpr("*", *lag_exprs).filter(
        f"prev_{period_col} = {prev_period_sql}"
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step_days: int,
    value_col: str,
    start_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the last row of each maximal run of rows ``step_days`` apart with the same ``value_col``.

    Adds ``run_length`` and the struct ``run_start``, which holds the first row's ``date_col`` and ``start_cols``.
    Nulls never compare equal, so each null value forms a run of length one.
    """
    window_sql = _series_window_sql(keys, date_col)

    def build_boundary_sql(window_fn: str, offset_days: int) -> str:
        is_adjacent = f"{window_fn}({date_col}) {window_sql} = date_add({date_col}, {offset_days})"
        return f"({is_adjacent} AND {window_fn}({value_col}) {window_sql} = {value_col}) IS NOT TRUE"

    start_struct = f"struct({', '.join([date_col, *start_cols])})"
    return (
        df.selectExpr(
            "*",
            f"{build_boundary_sql('lag', -step_days)} AS opens",
            f"{build_boundary_sql('lead', step_days)} AS closes",
        )
        .filter("opens OR closes")
        .withColumn(
            "run_start",
            expr(f"if(opens, {start_struct}, lag({start_struct}) {window_sql})"),
        )
        .filter("closes")
        .withColumn(
            "run_length",
            expr(f"datediff({date_col}, run_start.{date_col}) DIV {step_days} + 1"),
        )
        .drop("opens", "closes")
    )


def _series_window_sql(keys: Sequence[str], period_col: str) -> str:
    """Build a SQL window clause partitioned by series and ordered by period."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {period_col})"
