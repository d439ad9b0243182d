"""Pairwise correlations between the currencies of a feed."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from ratemill.schemas import SERIES_KEY

_GROUP_KEY = ["process_name", "base"]
_PAIRS_PER_BATCH = 128
_RESULT_SCHEMA = "process_name string, base string, quote_a string, quote_b string, n_days long, correlation double"


def correlate_series(
    changes: DataFrame, min_days: int = 20, block_size: int = 64
) -> DataFrame:
    """Compute the Pearson correlation of daily changes for every pair of series with the same feed and base.

    A pair needs at least ``min_days`` overlapping days. Its correlation is null if either series is constant on them.

    To avoid producing a row per pair and day, each series is collected into one row and a feed's series are
    grouped into blocks. A task computes one tile of the correlation matrix from each pair of blocks.
    """
    series = (
        changes.groupBy(*SERIES_KEY)
        .agg(
            collect_list(
                struct(unix_date("rate_date").alias("day"), "change_pct")
            ).alias("points")
        )
        .filter(size("points") >= min_days)
    )
    quote_window = Window.partitionBy(*_GROUP_KEY).orderBy("quote")
    group_window = quote_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = series.withColumns(
        {
            "block": ceil(row_number().over(quote_window) / block_size),
            "n_blocks": ceil(F.count("*").over(group_window) / block_size),
        }
    ).withColumn("partner", explode(sequence(lit(1), "n_blocks")))
    tile_key = {"a": least("block", "partner"), "b": greatest("block", "partner")}
    agg_exprs = [
        collect_list(when(col("block") == col(side), struct("quote", "points"))).alias(
            f"members_{side}"
        )
        for side in tile_key
    ]
    tiles = (
        blocks.withColumns(tile_key)
        .repartition(*_GROUP_KEY, *tile_key)
        .groupBy(*_GROUP_KEY, *tile_key)
        .agg(*agg_exprs)
    )

    def correlate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.concat_batches(
                    [
                        _correlate_tile(tile, min_days)
                        for tile in batch.to_struct_array()
                    ]
                )

    return tiles.mapInArrow(correlate_partition, _RESULT_SCHEMA)


def _correlate_tile(tile: pa.StructScalar, min_days: int) -> pa.RecordBatch:
    block_a = tile["members_a"].values
    block_b = tile["members_b"].values
    series = pa.concat_arrays([block_a, block_b])
    quotes = series.field("quote").to_numpy(zero_copy_only=False)
    matrix = _pivot_to_matrix(series.field("points"))

    indices_a, indices_b = np.nonzero(
        quotes[: len(block_a), None] < quotes[None, len(block_a) :]
    )
    indices_b += len(block_a)
    n_days = np.zeros(len(indices_a), np.int64)
    correlation = np.zeros(len(indices_a))
    for start in range(0, len(indices_a), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        n_days[chunk], correlation[chunk] = _pearson(
            matrix[indices_a[chunk]], matrix[indices_b[chunk]]
        )

    pairs = pa.record_batch(
        {
            **{name: pa.repeat(tile[name], len(indices_a)) for name in _GROUP_KEY},
            "quote_a": series.field("quote").take(indices_a),
            "quote_b": series.field("quote").take(indices_b),
            "n_days": n_days,
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )
    return pairs.filter(n_days >= min_days)


def _pivot_to_matrix(points: pa.ListArray) -> np.ndarray:
    """Pivot to one row per series and one column per distinct day, with NaN for missing values."""
    flat_points = points.flatten()
    days, column_indices = np.unique(
        flat_points.field("day").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(points), len(days)), np.nan)
    matrix[points.value_parent_indices().to_numpy(), column_indices] = (
        flat_points.field("change_pct").to_numpy()
    )
    return matrix


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the number of columns where both inputs are non-NaN and the correlation over those columns."""
    valid_mask = ~np.isnan(x + y)
    count = valid_mask.sum(axis=1)
    first_valid_index = valid_mask.argmax(axis=1, keepdims=True)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtracting the first valid value makes a constant series exactly zero, so its correlation is NaN.
        offsets = np.where(
            valid_mask,
            values - np.take_along_axis(values, first_valid_index, axis=1),
            0.0,
        )
        return (offsets - (offsets.sum(axis=1) / count)[:, None]) * valid_mask

    with np.errstate(invalid="ignore", divide="ignore"):
        dx, dy = mean_center(x), mean_center(y)
        correlation = np.vecdot(dx, dy) / (
            np.sqrt(np.vecdot(dx, dx)) * np.sqrt(np.vecdot(dy, dy))
        )
    return count, np.clip(correlation, -1.0, 1.0)
