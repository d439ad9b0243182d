"""Point-in-time (as-of) rate lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, struct

from ratemill.functions.dates import time_slot
from ratemill.schemas import SERIES_KEY


def with_as_of_rate(
    df: DataFrame, versions: DataFrame, timestamp_col: str, slot_seconds: int = 60
) -> DataFrame:
    """Add the ``rate_date``, ``updated_at`` and ``rate`` of each row's series as of ``timestamp_col``.

    Among the versions with a positive rate that had arrived by then, select the one with the latest date,
    breaking ties by latest update time and then highest rate. Later corrections never change the result.

    All rows may belong to one series, so the timeline is bucketed into time slots to avoid skew. The running
    maximum is computed over the distinct timestamps in each slot and carried forward using one summary row per slot.
    """
    slot_key = ["slot", *SERIES_KEY]
    max_timestamp = df.agg(F.max(timestamp_col)).scalar()
    rate_updates = versions.filter(
        (col("rate") > 0) & (col("updated_at") <= max_timestamp)
    ).select(
        *SERIES_KEY,
        col("updated_at").alias(timestamp_col),
        struct("rate_date", "updated_at", "rate").alias("known")
    )
    lookups = df.select(*SERIES_KEY, timestamp_col, lit(True).alias("asked")).filter(
        col(timestamp_col).isNotNull()
    )
    timeline = rate_updates.unionByName(lookups, allowMissingColumns=True).withColumn(
        "slot", time_slot(timestamp_col, slot_seconds)
    )
    agg_exprs = [F.max("known").alias("known"), bool_or("asked").alias("asked")]

    prior_slots_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_start_rates = (
        timeline.groupBy(*slot_key)
        .agg(*agg_exprs)
        .withColumn("carried", F.max("known").over(prior_slots_window))
        .filter("asked")
        .select(*slot_key, "carried")
    )
    running_window = (
        Window.partitionBy(*slot_key)
        .orderBy(timestamp_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_rates = (
        timeline.groupBy(*slot_key, timestamp_col)
        .agg(*agg_exprs)
        .join(slot_start_rates, slot_key)
        .withColumn("known", greatest("carried", F.max("known").over(running_window)))
        .filter("asked")
        .select(*SERIES_KEY, timestamp_col, "known.*")
    )
    return df.join(as_of_rates, [*SERIES_KEY, timestamp_col], "left")
