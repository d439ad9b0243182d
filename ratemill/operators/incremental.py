"""Incrementally recompute the rows of a daily or weekly table that are affected by changed rates.

A comparison row depends on its own period and the previous one. A change therefore affects its own period
and the next, and recomputing those requires three full periods. The results match a full rebuild.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, unix_micros

from ratemill.functions.dates import DAYS_PER_WEEK, timestamp_literal, week_start
from ratemill.operators.daily import compute_daily_changes, with_previous_day
from ratemill.operators.merge import semi_join_batch
from ratemill.operators.periods import compare_weeks, weekly_stats
from ratemill.operators.versions import pack_weeks, unpack_weeks
from ratemill.schemas import RATES, SERIES_KEY
from ratemill.sizing import estimate_task_count

# Default watermark for an empty table.
INITIAL_WATERMARK = datetime(1990, 1, 1, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ADJACENT_WEEK_OFFSETS = (-DAYS_PER_WEEK, 0, DAYS_PER_WEEK)
_CURRENT_AND_NEXT_WEEK_OFFSETS = (0, DAYS_PER_WEEK)


def get_high_watermark(table: DataFrame, column: str = "last_updated_run") -> datetime:
    """Return the timestamp of the latest source row reflected in a stored table."""
    micros = table.agg(unix_micros(F.max(column))).first()[0]
    return (
        INITIAL_WATERMARK if micros is None else _EPOCH + timedelta(microseconds=micros)
    )


def filter_changed_since(versions: DataFrame, watermark: datetime) -> DataFrame:
    """Keep versions updated at or after the watermark. The inclusive bound catches late rows with that timestamp."""
    return versions.filter(col("updated_at") >= timestamp_literal(watermark))


def filter_known_before(versions: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep versions updated before ``cutoff``, or all if it is None. Rows with a null timestamp are always kept."""
    if cutoff is None:
        return versions
    return versions.filter(
        isnull("updated_at") | (col("updated_at") < timestamp_literal(cutoff))
    )


def get_changed_weeks(
    changes: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the distinct combinations of series and week that contain a change."""
    return changes.select(
        *keys, week_start("rate_date").alias("first_week_day")
    ).distinct()


def recompute_weekly_stats(versions: DataFrame, changed_weeks: DataFrame) -> DataFrame:
    """Recompute the stats of each changed week from all of its versions."""
    return weekly_stats(
        pack_weeks(_filter_dates_near_changes(versions, changed_weeks, [0]))
    )


def recompute_weekly_rows(versions: DataFrame, changed_weeks: DataFrame) -> DataFrame:
    """Recompute the weekly comparison rows whose current or previous week is in ``changed_weeks``."""
    packed_weeks = pack_weeks(
        _filter_dates_near_changes(versions, changed_weeks, _ADJACENT_WEEK_OFFSETS)
    )
    return _filter_weeks_near_changes(
        compare_weeks(weekly_stats(packed_weeks)),
        "curr_first_week_day",
        changed_weeks,
        _CURRENT_AND_NEXT_WEEK_OFFSETS,
    )


def recompute_week_comparisons(
    daily_df: DataFrame,
    changed_weeks: DataFrame,
    compare_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Generalize :func:`recompute_weekly_rows` to any rows with a ``rate_date`` and a custom comparison function."""
    return _filter_weeks_near_changes(
        compare_fn(
            _filter_dates_near_changes(daily_df, changed_weeks, _ADJACENT_WEEK_OFFSETS)
        ),
        "curr_first_week_day",
        changed_weeks,
        _CURRENT_AND_NEXT_WEEK_OFFSETS,
    )


def recompute_daily_rows(
    stored_versions: DataFrame, changes: DataFrame, changed_weeks: DataFrame
) -> DataFrame:
    """Recompute the day-over-day rows whose current or previous rate comes from ``changes`` in ``changed_weeks``.

    The result is the same whether or not ``stored_versions`` already includes the changes. Unaffected weeks produce
    no rows, so an approximate filter is sufficient and no version is shuffled before it is packed.
    """
    existing = stored_versions.selectExpr(*RATES.names, "false AS changed")
    all_versions = existing.unionByName(
        changes.selectExpr(*RATES.names, "true AS changed")
    )
    packed_weeks = pack_weeks(
        _filter_dates_near_changes(
            all_versions, changed_weeks, _ADJACENT_WEEK_OFFSETS, exact=False
        ),
        carried=["changed"],
    )
    repartitioned = packed_weeks.repartition(
        estimate_task_count(changed_weeks, len(_ADJACENT_WEEK_OFFSETS) * DAYS_PER_WEEK),
        *SERIES_KEY,
    )
    rates_with_prev = with_previous_day(
        unpack_weeks(repartitioned), SERIES_KEY, ["rate", "updated_at", "changed"]
    )
    return compute_daily_changes(rates_with_prev.filter("changed OR prev_changed"))


def _filter_dates_near_changes(
    df: DataFrame,
    changed_weeks: DataFrame,
    day_offsets: Sequence[int],
    *,
    exact: bool = True,
) -> DataFrame:
    """Apply :func:`_filter_weeks_near_changes` by ``rate_date``, to prune rows before an aggregation.

    The date range predicate is pushed down to the Parquet scan, which uses it to skip row groups.
    """
    min_date = changed_weeks.agg(
        date_add(F.min("first_week_day"), min(day_offsets))
    ).scalar()
    max_date = changed_weeks.agg(
        date_add(F.max("first_week_day"), max(day_offsets) + DAYS_PER_WEEK - 1)
    ).scalar()
    in_range_df = df.filter(col("rate_date").between(min_date, max_date)).withColumn(
        "first_week_day", week_start("rate_date")
    )
    return _filter_weeks_near_changes(
        in_range_df, "first_week_day", changed_weeks, day_offsets, exact=exact
    ).drop("first_week_day")


def _filter_weeks_near_changes(
    df: DataFrame,
    week_col: str,
    changed_weeks: DataFrame,
    day_offsets: Sequence[int],
    *,
    exact: bool = True,
) -> DataFrame:
    """Keep rows whose ``week_col`` matches a changed week of their series, shifted by one of ``day_offsets``.

    If ``exact`` is false, the result may include extra rows.
    """
    target_weeks = _shift_weeks(changed_weeks, day_offsets, week_col)
    return semi_join_batch(df, target_weeks, target_weeks.columns, exact=exact)


def _shift_weeks(
    weeks: DataFrame, day_offsets: Sequence[int], output_col: str
) -> DataFrame:
    """Explode each series and week into one row per offset, with the shifted week start in ``output_col``."""
    date_exprs = ", ".join(
        f"date_add(first_week_day, {offset})" for offset in day_offsets
    )
    key_cols = [column for column in weeks.columns if column != "first_week_day"]
    return weeks.selectExpr(*key_cols, f"explode(array({date_exprs})) AS {output_col}")
