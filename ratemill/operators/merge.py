"""Key-based joins and upserts between a batch and a table. As in any join, null keys never match.

Unless both sides fit in one task, the batch is counted to choose a join strategy, so it should be cheap to read.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DateType, TimestampType

from ratemill.operators.skew import look_up
from ratemill.sizing import fits_broadcast, fits_one_task

# Number of 64-bit words (one per row) in the Bloom filter used when there are too many keys to broadcast.
SIEVE_ROWS = 500_000

# More bits per key lower the false positive rate, as long as at most half of the filter's bits are set.
_MAX_BITS_PER_KEY = 3

# Time-zone-independent conversions of dates and timestamps to integers and back.
_NUMERIC_CONVERTERS = {
    DateType(): (unix_date, date_from_unix_date),
    TimestampType(): (unix_micros, timestamp_micros),
}


def has_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def sift(
    rows: DataFrame,
    keys_df: DataFrame,
    key_hash: Column,
    n_bits: int = 1,
    how: str = "left_semi",
) -> DataFrame:
    """Filter ``rows``, without shuffling them, with a Bloom filter on the 64-bit ``key_hash`` of ``keys_df``.

    All matching rows are kept, along with some false positives. The filter has at most ``SIEVE_ROWS`` rows, so it
    can be broadcast regardless of the number of keys. Each hash sets ``n_bits`` bits in one 64-bit word.
    With ``how="left_anti"``, return only the rows that the filter rejects.
    """
    word_index = pmod(shiftright(key_hash, 6 * n_bits), lit(SIEVE_ROWS))
    positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(n_bits)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_row")).agg(
        bit_or(reduce(_bitwise_or, masks)).alias("sieve_bits")
    )
    conditions = [
        word_index == col("sieve_row"),
        *[col("sieve_bits").bitwiseAND(mask) != 0 for mask in masks],
    ]
    return rows.join(broadcast(bloom_filter), conditions, how)


def semi_join_batch(
    rows: DataFrame, batch: DataFrame, key: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Return the rows whose key occurs in the batch.

    The scan is pruned to the batch's date or timestamp range. A small key set is broadcast. For a large one, a Bloom
    filter is applied first, so little more than the matching rows is shuffled, and Spark splits the join on skewed keys.
    With ``exact=False``, that join is left to the caller, and the result may include all rows of false-positive keys.
    """
    if fits_one_task(rows) and fits_one_task(batch):
        return rows.join(batch, list(key), "left_semi").to(rows.schema)
    key_stats = _compute_key_stats(batch, key)
    candidates = key_stats.narrow(rows)
    if key_stats.are_few or not exact:
        return candidates.to(rows.schema)
    return look_up(candidates, key_stats.rows.hint("merge"), key, "inner").to(
        rows.schema
    )


def anti_join_batch(
    rows: DataFrame, batch: DataFrame, key: Sequence[str], *, reread: bool = False
) -> DataFrame:
    """Return the rows whose key does not occur in the batch. A small key set is broadcast to avoid a shuffle.

    Set ``reread`` if ``rows`` is cheap to scan twice: for a large key set, a Bloom filter then limits the shuffle
    to the rows that may match.
    """
    if fits_one_task(rows) and fits_one_task(batch):
        return rows.join(batch, list(key), "left_anti").to(rows.schema)
    key_stats = _compute_key_stats(batch, key)
    if key_stats.are_few:
        return rows.join(broadcast(key_stats.rows), list(key), "left_anti").to(
            rows.schema
        )
    candidates = key_stats.sift(rows) if reread else rows
    unmatched = look_up(candidates, key_stats.rows.hint("merge"), key, "left_anti").to(
        rows.schema
    )
    return (
        key_stats.sift(rows, "left_anti").unionByName(unmatched)
        if reread
        else unmatched
    )


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the batch into the target, replacing rows with a matching key and inserting the rest.

    No other rows are deleted. Columns that exist only in the batch are appended and are null in unchanged rows.
    The batch should have one row per key.
    """
    return anti_join_batch(target, batch, key).unionByName(
        batch, allowMissingColumns=True
    )


def intersect_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present in both the target and the batch."""
    return semi_join_batch(target.select(*key), batch, key).distinct()


def find_rows_to_insert(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target. Either side may contain duplicate keys.

    A large batch is not shuffled if few of the target's keys can match it.
    """
    if fits_one_task(target) and fits_one_task(batch):
        return look_up(batch, intersect_keys(target, batch, key), key, "left_anti").to(
            batch.schema
        )
    key_stats = _compute_key_stats(batch, key)
    candidates = key_stats.narrow(target.select(*key))
    if key_stats.are_few:
        return look_up(batch, candidates.distinct(), key, "left_anti").to(batch.schema)
    return anti_join_batch(batch, candidates, key)


class _BatchKeyStats(NamedTuple):
    """A batch's keys, their approximate count, and a range predicate on their date and timestamp columns.

    The keys are deduplicated only if the batch has too many rows to broadcast.
    """

    rows: DataFrame
    number: int
    in_span: Column

    @property
    def are_few(self) -> bool:
        return fits_broadcast(self.number)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these keys without a shuffle. Large key sets may yield false positives."""
        in_range = rows.filter(self.in_span)
        return (
            in_range.join(broadcast(self.rows), self.rows.columns, "left_semi")
            if self.are_few
            else self.sift(in_range)
        )

    def sift(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        cast_keys = [
            col(name).cast(rows.schema[name].dataType.simpleString())
            for name in self.rows.columns
        ]
        n_bits = max(1, min(_MAX_BITS_PER_KEY, 32 * SIEVE_ROWS // self.number))
        return sift(rows, self.rows, xxhash64(*cast_keys), n_bits, how)


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)


def _compute_key_stats(batch: DataFrame, key: Sequence[str]) -> _BatchKeyStats:
    """Compute the batch's key count and date and timestamp bounds.

    Large key sets are counted approximately, as an exact distinct count would shuffle them just to choose a join.
    """
    keys = batch.select(*key)
    converters = {
        field.name: _NUMERIC_CONVERTERS[field.dataType]
        for field in keys.schema
        if field.dataType in _NUMERIC_CONVERTERS
    }
    min_max_exprs = [
        array(to_number(F.min(name)), to_number(F.max(name)))
        for name, (to_number, _) in converters.items()
    ]
    n_rows, *bounds = keys.agg(count("*"), *min_max_exprs).first()
    range_filter = lit(n_rows > 0)
    for (name, (_, from_number)), min_max in zip(
        converters.items(), bounds, strict=True
    ):
        range_filter &= col(name).between(
            *[from_number(lit(bound)) for bound in min_max]
        )
    if fits_broadcast(n_rows):
        return _BatchKeyStats(keys, n_rows, range_filter)
    return _BatchKeyStats(
        keys.distinct(),
        keys.agg(approx_count_distinct(xxhash64(*key))).first()[0],
        range_filter,
    )
