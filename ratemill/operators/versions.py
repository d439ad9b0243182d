"""Deduplicate and upsert rate versions, and build their revision history.

The latest version per series and date has the greatest ``updated_at``, then the highest rate; nulls rank lowest.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ratemill.functions.dates import (
    DAYS_PER_WEEK,
    timestamp_literal,
    time_slot,
    week_start,
)
from ratemill.operators.merge import find_rows_to_insert, semi_join_batch
from ratemill.operators.skew import find_skewed_groups, first_per_group
from ratemill.schemas import RATE_KEY, SERIES_KEY
from ratemill.sizing import fits_one_task, estimate_task_count

NEWEST_FIRST = "updated_at DESC NULLS LAST, rate DESC NULLS LAST"

# The columns of a packed week, from Monday to Sunday.
WEEKDAY_COLUMNS = [f"day_{offset}" for offset in range(DAYS_PER_WEEK)]

_REVISION_COLUMNS = [*RATE_KEY, "revision", "rate", "valid_from", "valid_to"]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each series and date, with all its columns."""
    return first_per_group(versions, RATE_KEY, NEWEST_FIRST)


def pack_weeks(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Pivot the latest rates into one row per series and week.

    Each of the ``WEEKDAY_COLUMNS`` holds the latest version's ``updated_at``, ``rate`` and ``carried`` columns,
    or is null for a missing day. Partial aggregation packs the versions before the shuffle, so a series key is
    shuffled once per week rather than per day, and a hot series shuffles no more data than any other.
    """
    version_struct = f"struct({', '.join(['updated_at', 'rate', *carried])})"
    latest_per_day = [
        expr(
            f"max({version_struct}) FILTER (WHERE rate_date = first_week_day + {offset}) AS {name}"
        )
        for offset, name in enumerate(WEEKDAY_COLUMNS)
    ]
    with_week = versions.withColumn("first_week_day", week_start("rate_date"))
    return with_week.groupBy(*SERIES_KEY, "first_week_day").agg(*latest_per_day)


def explode_weekdays(weeks: DataFrame) -> DataFrame:
    """Explode each packed week into seven rows, each with a ``rate_date`` and a nullable ``winner`` struct."""
    other_cols = [name for name in weeks.columns if name not in WEEKDAY_COLUMNS]
    days = weeks.selectExpr(
        *other_cols,
        f"posexplode(array({', '.join(WEEKDAY_COLUMNS)})) AS (weekday, winner)",
    )
    return days.selectExpr(
        *other_cols, "first_week_day + weekday AS rate_date", "winner"
    )


def unpack_weeks(weeks: DataFrame) -> DataFrame:
    """Unpivot packed weeks into one row per non-null day, with its ``rate_date`` and flattened version fields."""
    days = explode_weekdays(weeks).filter("winner IS NOT NULL")
    return days.selectExpr("*", "winner.*").drop("winner")


def partition_rates_by_series(versions: DataFrame) -> DataFrame:
    """Return the latest rates partitioned by series, so per-series operations need no further shuffle.

    A large table is counted first, so that the partition count scales with it and partition size stays bounded.
    """
    weeks = pack_weeks(versions)
    partitioned = (
        weeks.repartition(*SERIES_KEY)
        if fits_one_task(versions)
        else weeks.repartition(estimate_task_count(versions), *SERIES_KEY)
    )
    return unpack_weeks(partitioned).drop("first_week_day")


def get_latest_with_counts(versions: DataFrame) -> DataFrame:
    """Return the latest rate for each series and date, with its version count as ``n_versions``."""
    return (
        versions.groupBy(*RATE_KEY)
        .agg(
            F.max(struct("updated_at", "rate")).alias("winner"),
            count("*").alias("n_versions"),
        )
        .select(*RATE_KEY, "winner.rate", "winner.updated_at", "n_versions")
    )


def filter_new_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch's versions that have no stored row with the same key, ``updated_at`` and rate.

    Versions are stored roughly in arrival order, so the scan skips most data older than the batch.
    """
    min_updated_at = batch.agg(F.min("updated_at")).scalar()
    version = struct("updated_at", "rate")
    candidates = stored.filter(col("updated_at") >= min_updated_at).withColumn(
        "version", version
    )
    return find_rows_to_insert(
        batch.withColumn("version", version), candidates, [*RATE_KEY, "version"]
    ).drop("version")


def get_latest_for_batch_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest version, stored or incoming, for each key in the batch."""
    return get_latest_versions(
        semi_join_batch(stored, batch, RATE_KEY).unionByName(
            batch, allowMissingColumns=True
        )
    )


def upsert_rates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the batch's latest version of each key into the stored rates, using a single shuffle.

    Returns one row per key, with ``action`` set to ``updated``, ``inserted`` or ``kept``.
    """
    combined = stored.drop("action").withColumn("is_incoming", lit(False))
    combined = combined.unionByName(
        batch.withColumn("is_incoming", lit(True)), allowMissingColumns=True
    )
    value_cols = [
        name for name in combined.columns if name not in (*RATE_KEY, "is_incoming")
    ]
    sort_struct = struct(
        *dict.fromkeys(["is_incoming", "updated_at", "rate", *value_cols])
    )
    action = (
        when(col("is_new"), "inserted")
        .when(col("winner.is_incoming"), "updated")
        .otherwise("kept")
    )
    return (
        combined.groupBy(*RATE_KEY)
        .agg(
            F.max(sort_struct).alias("winner"), bool_and("is_incoming").alias("is_new")
        )
        .select(
            *RATE_KEY,
            *[f"winner.{name}" for name in value_cols],
            action.alias("action"),
        )
    )


def build_override_versions(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the versions to append so that ``quotes``, which has one row per key, overrides the stored rates.

    Each is timestamped at least a microsecond after the version it supersedes, so no history has to be deleted.
    """
    current = get_latest_versions(
        semi_join_batch(stored, quotes, RATE_KEY, exact=False)
    )
    current = current.select(
        *RATE_KEY,
        col("rate").alias("current_rate"),
        col("updated_at").alias("current_since"),
    )
    changed = quotes.join(current, RATE_KEY, "left").filter(
        "current_since IS NULL OR NOT rate <=> current_rate"
    )
    override_ts = greatest(
        "updated_at", timestamp_micros(unix_micros("current_since") + 1)
    )
    return changed.withColumn("updated_at", override_ts).select(*quotes.columns)


def find_superseded_versions(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows older than ``cutoff``, except the latest one per key. Duplicates of that row are included."""
    before_cutoff = versions.filter(col("updated_at") < timestamp_literal(cutoff))
    return before_cutoff.exceptAll(get_latest_versions(before_cutoff))


def build_revision_history(
    versions: DataFrame, max_group_rows: int | None = None, slot_seconds: int = 60
) -> DataFrame:
    """Build the numbered SCD Type 2 history of each daily rate, from ``valid_from`` to ``valid_to`` (exclusive).

    A version that repeats the previous value does not create a revision. A key with more than ``max_group_rows``
    versions is split into time slots, so that no single task has to sort all of them.
    """
    skewed_keys = None
    if skewed_series := find_skewed_groups(versions, SERIES_KEY, max_group_rows):
        skewed_keys = find_skewed_groups(
            skewed_series.rows_of(versions), RATE_KEY, max_group_rows
        )
    if not skewed_keys:
        return _compute_revisions(versions, RATE_KEY).select(*_REVISION_COLUMNS)
    regular_revisions = _compute_revisions(
        skewed_keys.other_rows_of(versions), RATE_KEY
    )
    skewed_revisions = _compute_revisions_by_slot(
        skewed_keys.rows_of(versions), slot_seconds
    )
    return regular_revisions.select(*_REVISION_COLUMNS).unionByName(
        skewed_revisions.select(*_REVISION_COLUMNS)
    )


def _compute_revisions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("updated_at", "rate")
    is_highest_at_timestamp = (
        ~lead("updated_at").over(window).eqNullSafe(col("updated_at"))
    )
    is_rate_change = (row_number().over(window) == 1) | ~lag("rate").over(
        window
    ).eqNullSafe(col("rate"))
    return (
        versions.withColumn("kept", is_highest_at_timestamp)
        .filter("kept")
        .withColumn("kept", is_rate_change)
        .filter("kept")
        .select(
            *keys,
            row_number().over(window).cast("long").alias("revision"),
            "rate",
            col("updated_at").alias("valid_from"),
            lead("updated_at").over(window).alias("valid_to"),
        )
    )


def _compute_revisions_by_slot(versions: DataFrame, slot_seconds: int) -> DataFrame:
    """Compute revisions within each time slot, then merge across slot boundaries using one summary row per slot."""
    slot_key = [*RATE_KEY, "slot"]
    deduped = versions.groupBy(*RATE_KEY, "updated_at").agg(F.max("rate").alias("rate"))
    slot_revisions = _compute_revisions(
        deduped.withColumn("slot", time_slot("updated_at", slot_seconds)), slot_key
    )

    window = Window.partitionBy(*RATE_KEY).orderBy("slot")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("slot"))
    is_carried_over = lag("slot").over(window).isNotNull() & (
        lag("closing_rate").over(window).eqNullSafe(col("opening.rate"))
    )
    n_skipped = col("carried_over").cast("long")
    first_change = when(col("carried_over"), col("opening.valid_to")).otherwise(
        col("opening.valid_from")
    )
    slot_summaries = (
        slot_revisions.groupBy(*slot_key)
        .agg(
            count("*").alias("n_values"),
            min_by(struct("rate", "valid_from", "valid_to"), "revision").alias(
                "opening"
            ),
            max_by("rate", "revision").alias("closing_rate"),
        )
        .withColumn("carried_over", is_carried_over)
        .select(
            *slot_key,
            n_skipped.alias("skipped"),
            coalesce(
                F.sum(col("n_values") - n_skipped).over(preceding_window), lit(0)
            ).alias("n_earlier"),
            F.min(first_change).over(following_window).alias("next_change"),
        )
    )
    return (
        slot_revisions.join(slot_summaries, slot_key)
        .filter(col("revision") > col("skipped"))
        .withColumn("revision", col("n_earlier") + col("revision") - col("skipped"))
        .withColumn("valid_to", coalesce("valid_to", "next_change"))
    )
