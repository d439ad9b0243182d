"""Conversions and models for the wide table (one USD rate column per currency) and long-format rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    expr,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from ratemill.currencies import USD, WIDE_CURRENCIES, wide_column
from ratemill.functions.changes import percent_change, round_measure
from ratemill.operators.daily import compute_daily_changes, with_previous_day
from ratemill.operators.periods import compare_weeks, aggregate_weekly_stats
from ratemill.operators.skew import find_skewed_groups, first_per_group, look_up
from ratemill.operators.versions import get_latest_versions
from ratemill.schemas import SERIES_KEY
from ratemill.sizing import fits_one_task, estimate_task_count

_DAY_KEY = ["process_name", "date_val"]


def unpivot(
    wide_df: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Unpivot to one row per input row and currency, including null rates. Nothing is filtered or deduplicated."""
    exploded = _explode_currencies(
        _pack_rate_columns(wide_df, currencies, "id", *_DAY_KEY, "updated_at"),
        currencies,
    )
    return exploded.selectExpr(
        "id",
        *SERIES_KEY,
        "date_val AS rate_date",
        "cells[position] AS rate",
        "updated_at",
    )


def pivot(rates: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES) -> DataFrame:
    """Pivot current USD rates to wide format, with an ``id`` hashed from the process and date."""
    usd_rates = rates.filter(_wide_pair_predicate(currencies))
    daily_rates = usd_rates.groupBy(
        "process_name", col("rate_date").alias("date_val")
    ).agg(
        map_from_entries(collect_list(struct("quote", "rate"))).alias("cells"),
        F.max("updated_at").alias("updated_at"),
    )
    rate_exprs = [
        f"try_element_at(cells, '{code}') AS {wide_column(code)}" for code in currencies
    ]
    return daily_rates.selectExpr(
        "xxhash64(process_name, date_val) AS id", *_DAY_KEY, *rate_exprs, "updated_at"
    )


def merge_long_rates(
    wide_df: DataFrame, versions: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Merge long-format rates into the wide table, keeping the latest rate per process, date and currency.

    A null rate in a wide row counts as a version. ``id`` is derived as in :func:`pivot`, and rows with a null
    date are dropped.
    """
    map_entry = struct("quote", struct("updated_at", "rate"))
    versions_by_day = (
        get_latest_versions(versions.filter(_wide_pair_predicate(currencies)))
        .groupBy("process_name", "rate_date")
        .agg(
            map_from_entries(collect_list(map_entry)).alias("versions"),
            F.max("updated_at").alias("loaded_at"),
        )
    )

    def select_latest_rate(code: Column, position: Column) -> Column:
        wide_version = struct("updated_at", get("cells", position).alias("rate"))
        return greatest(wide_version, try_element_at("versions", code))["rate"]

    merged = get_latest_daily_rows(wide_df, currencies).join(
        versions_by_day, ["process_name", "rate_date"], "full"
    )
    return merged.withColumn(
        "cells", transform(_string_array(currencies), select_latest_rate)
    ).selectExpr(
        "xxhash64(process_name, rate_date) AS id",
        "process_name",
        "rate_date AS date_val",
        *[
            f"cells[{position}] AS {wide_column(code)}"
            for position, code in enumerate(currencies)
        ],
        "greatest(updated_at, loaded_at) AS updated_at",
    )


def get_latest_daily_rows(
    wide_df: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Deduplicate to the latest row per process and ``rate_date``, with the rates packed into the ``cells`` array.

    The models keep this packed format as long as possible, so they shuffle and sort one row per day instead of
    one per day and currency. Rows with a null date are dropped.
    """
    max_rates_sql = ", ".join(f"max({wide_column(code)})" for code in currencies)
    dated_rows = wide_df.filter("date_val IS NOT NULL")
    # Skewed day keys must be pre-aggregated before the shuffle. Without skew, one repartition serves both steps.
    if not fits_one_task(wide_df) and not find_skewed_groups(dated_rows, _DAY_KEY):
        dated_rows = dated_rows.repartition(
            estimate_partition_count(dated_rows, currencies), *_DAY_KEY
        )
    versions = dated_rows.groupBy(*_DAY_KEY, "updated_at").agg(
        expr(f"array({max_rates_sql}) AS cells")
    )
    latest = first_per_group(versions, _DAY_KEY, "updated_at DESC NULLS LAST")
    return latest.withColumnRenamed("date_val", "rate_date")


def estimate_partition_count(
    daily_rates: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> int:
    """Estimate the partition count, scaled by the number of currencies.

    Null rates take no space on disk, but use as much task memory as non-null ones.
    """
    return estimate_task_count(daily_rates, len(currencies))


def day_over_day(
    daily_rates: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Compute day-over-day changes for all currencies from the output of :func:`get_latest_daily_rows`."""
    paired = _explode_currencies(
        with_previous_day(daily_rates, ["process_name"], ["cells", "updated_at"]),
        currencies,
    )
    return compute_daily_changes(
        paired.selectExpr(
            "*", "cells[position] AS rate", "prev_cells[position] AS prev_rate"
        )
    )


def weekly_comparison(
    daily_rates: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Compute the weekly comparison for all currencies from the output of :func:`get_latest_daily_rows`.

    Null elements of ``cells`` are treated as null rates.
    """
    rates = _explode_currencies(daily_rates, currencies).withColumn(
        "rate", get("cells", "position")
    )
    return compare_weeks(aggregate_weekly_stats(rates, SERIES_KEY))


def compute_currency_daily_change(wide_df: DataFrame, code: str) -> DataFrame:
    """Compute one currency's day-over-day change. Dates are not deduplicated, so duplicates fan out in the join."""
    rate_col = wide_column(code)
    prev_rate_col = f"prev_{wide_column(code)}"
    current = wide_df.select(
        *_DAY_KEY, rate_col, date_sub("date_val", 1).alias("prev_date")
    )
    previous = wide_df.select(
        "process_name",
        col("date_val").alias("prev_date"),
        col(rate_col).alias(prev_rate_col),
    )
    paired = current.join(previous, ["process_name", "prev_date"]).withColumn(
        "change", percent_change(prev_rate_col, rate_col)
    )
    change = round_measure("change").alias("prc_change")
    return paired.select(
        "process_name", "prev_date", "date_val", prev_rate_col, rate_col, change
    )


def select_currency_rates(wide_df: DataFrame, code: str) -> DataFrame:
    """Select one currency's column as ``rate`` by ``rate_date``, dropping rows with a null date."""
    dated_rows = wide_df.filter("date_val IS NOT NULL")
    return dated_rows.selectExpr(
        "process_name",
        "date_val AS rate_date",
        f"{wide_column(code)} AS rate",
        "updated_at",
    )


def profile_columns(
    wide_df: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Profile each rate column: null, non-null and non-positive counts, min and max, and populated date range."""
    populated_date = when(col("rate").isNotNull(), col("date_val"))
    profiles = (
        _pack_rate_columns(wide_df, currencies, "date_val")
        .selectExpr("date_val", "posexplode_outer(cells) AS (position, rate)")
        .groupBy("position")
        .agg(
            count_if(col("rate").isNull()).alias("n_null"),
            count("rate").alias("n_filled"),
            count_if(col("rate") <= 0).alias("n_not_positive"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.min(populated_date).alias("first_date"),
            F.max(populated_date).alias("last_date"),
        )
    )
    column_names = _string_array([wide_column(code) for code in currencies])
    columns_df = wide_df.sparkSession.tvf.posexplode(column_names).toDF(
        "position", "column_name"
    )
    count_cols = ["n_null", "n_filled", "n_not_positive"]
    return (
        columns_df.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, count_cols)
    )


def find_rate_mismatches(
    wide_df: DataFrame, versions: DataFrame, currencies: Sequence[str] = WIDE_CURRENCIES
) -> DataFrame:
    """Return the rates whose latest value differs between the wide table and the long-format USD rates.

    Each long-format rate is joined to its day's row and indexes into ``cells``, which avoids unpivoting.
    """
    daily_rates = (
        get_latest_daily_rows(wide_df, currencies).drop("updated_at").hint("merge")
    )
    usd_versions = versions.filter(_wide_pair_predicate(currencies))
    comparable = look_up(
        usd_versions,
        wide_df.select("process_name").distinct(),
        ["process_name"],
        "left_semi",
    )
    position = array_position(_string_array(currencies), col("quote")).cast("int") - 1
    mismatch_type = (
        when(col("wide_rate").isNull(), "wide_null")
        .when(col("long_rate").isNull(), "long_null")
        .otherwise("differs")
    )
    return (
        get_latest_versions(comparable)
        .join(daily_rates, ["process_name", "rate_date"])
        .withColumns({"wide_rate": get("cells", position), "long_rate": col("rate")})
        .filter("NOT wide_rate <=> long_rate")
        .select(
            "process_name",
            "quote",
            "rate_date",
            "wide_rate",
            "long_rate",
            mismatch_type.alias("finding"),
        )
    )


def _wide_pair_predicate(currencies: Sequence[str]) -> str:
    return f"base = '{USD}' AND quote IN ({', '.join(map(repr, currencies))})"


def _string_array(values: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(repr, values))})")


def _pack_rate_columns(
    wide_df: DataFrame, currencies: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and pack the rate columns into the ``cells`` array."""
    return wide_df.selectExpr(
        *passthrough_cols, f"array({', '.join(map(wide_column, currencies))}) AS cells"
    )


def _explode_currencies(df: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Explode each row by currency, adding ``base``, ``quote`` and the currency's ``position`` in ``cells``."""
    quotes = posexplode(_string_array(currencies)).alias("position", "quote")
    return df.select("*", lit(USD).alias("base"), quotes)
