"""Skew-tolerant joins and exact aggregations for groups that are too large for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    median,
    percentile_approx,
    when,
)

from ratemill.sizing import fits_broadcast, fits_one_task

# Groups with more rows than this are treated as skewed and never processed by a single task.
MAX_GROUP_ROWS = 200_000


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group, by a SQL sort order such as ``"updated_at DESC, rate"``.

    Spark pushes the limit below the shuffle, so a hot key shuffles only one row per input partition.
    """
    rank = expr(f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})")
    return rows.withColumn("rank", rank).filter("rank = 1").drop("rank")


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a moderately sized aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for an aggregate on the join keys. Wrapping a join key in a no-op expression
    hides the aggregate's partitioning and forces a new shuffle.
    """
    return rows.join(
        per_key.withColumn(keys[-1], greatest(keys[-1], keys[-1])), list(keys), how
    )


def look_up_in_large(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a large aggregate, paying for the extra shuffle in :func:`look_up` only if a key is skewed."""
    if not fits_one_task(rows) and find_skewed_groups(rows, keys):
        return look_up(rows, per_key.hint("merge"), keys)
    return rows.join(per_key.hint("merge"), list(keys), "left")


@dataclass(frozen=True)
class SkewedGroups:
    """The keys of a table's skewed groups, the number of such groups, and the row count of the largest."""

    keys: DataFrame
    count: int
    largest: int

    def for_join(self, per_group: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per skewed group, if it is small enough."""
        return broadcast(per_group) if fits_broadcast(self.count) else per_group

    def rows_of(self, rows: DataFrame) -> DataFrame:
        return look_up(rows, self.for_join(self.keys), self.keys.columns, "left_semi")

    def other_rows_of(self, rows: DataFrame) -> DataFrame:
        return look_up(rows, self.for_join(self.keys), self.keys.columns, "left_anti")


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> SkewedGroups | None:
    """Eagerly find the groups larger than ``max_rows`` (default ``MAX_GROUP_ROWS``); return None if there are none."""
    skewed = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > (MAX_GROUP_ROWS if max_rows is None else max_rows))
    )
    n_groups, max_size = skewed.agg(F.count("*"), F.max("count")).first()
    return SkewedGroups(skewed.drop("count"), n_groups, max_size) if n_groups else None


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    extra_aggs: Sequence[Column],
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Compute ``extra_aggs`` and ``median``, the exact median of the non-null values, for each group.

    Without skew, each group's values are collected and sorted. For a skewed group of n values, a quantile
    sketch first finds two bounds guaranteed to enclose the median, and the values are clamped to them. This
    preserves the median and leaves only about 6 * sqrt(n) distinct values for Spark's median to count.
    """
    if not skewed_groups:
        sorted_sql = f"sort_array(collect_list({value}))"
        median_sql = f"({sorted_sql}[(count({value}) - 1) DIV 2] + {sorted_sql}[count({value}) DIV 2]) / 2"
        return rows.groupBy(*keys).agg(
            expr(f"if(count({value}) > 0, {median_sql}, NULL) AS median"), *extra_aggs
        )

    accuracy = max(100, math.isqrt(skewed_groups.largest))
    margin = 3 / accuracy
    bounds = (
        skewed_groups.rows_of(rows)
        .groupBy(*keys)
        .agg(
            percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
                "limits"
            )
        )
    )
    raw_value = col(value)
    lower = col("limits")[0]
    upper = col("limits")[1]
    clamped = (
        when(raw_value < lower, lower)
        .when(raw_value > upper, upper)
        .otherwise(raw_value)
    )
    with_bounds = look_up(rows, skewed_groups.for_join(bounds), keys)
    return with_bounds.groupBy(*keys).agg(median(clamped).alias("median"), *extra_aggs)
