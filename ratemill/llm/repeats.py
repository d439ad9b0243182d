"""Exact substring deduplication: remove every byte string of a given length that occurs more than once in a corpus.

Duplicate substrings are common prefixes of adjacent entries in the corpus's suffix array. Shuffling every suffix
would move many times the corpus size, so the array is built only for candidate duplicates, in independent buckets:

1. Each suffix is keyed by an *anchor*, a substring determined by its first ``length`` bytes. Consecutive suffixes
   usually share an anchor and are shuffled together as one *segment* of text.
2. A segment with a unique anchor cannot contain duplicates, so its bytes are never shuffled.
3. The remaining segments are hash-partitioned by anchor into small buckets. A task sorts each bucket's suffixes by
   bucket-pointer refinement, and those still tied at depth ``length`` are duplicates.
4. A skewed anchor is salted across several buckets. One representative of each group of equal suffixes goes through
   the same steps again, with progressively longer anchors, to find duplicates across these buckets.

Hashes are used only to partition the suffixes; equality is always checked on the bytes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ratemill.llm.arrays import (
    Lists,
    changes,
    hash_ranges,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)
from ratemill.llm.frames import (
    get_shuffle_partitions,
    materialize,
    stored_briefly,
    to_utf8_bytes,
    with_group_aggregates,
)
from ratemill.llm.suffixes import (
    group_windows_by_anchor,
    find_tied_suffixes,
    window_starts,
)

PIECE_BYTES = 256 * 1024
PILE_BYTES = 128 * 1024
MAX_ANCHOR_STRETCHES = 1024

# Anchors start at half the window length. At each subsequent level, the remaining slack shrinks by this factor.
_SLACK_SHRINK_FACTOR = 8

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Substrings never cross
    document boundaries. Returns one row per input row:

    ``doc_id``, ``n_bytes``  the document ID and its size in bytes
    ``removed``              the maximal removed spans in order, as byte offsets ``start`` to ``end`` (exclusive)
    ``kept``                 the remaining bytes, as binary because a span can end inside a character

    Null text is treated as empty. Rows with identical text are duplicates regardless of their IDs. Other columns
    are ignored.
    """
    if length < 1:
        raise ValueError("The length must be at least 1")
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("bytes"))
    texts = texts.withColumn("text_key", unhex(substring(sha2("bytes", 256), 1, 32)))
    removed_spans = materialize(
        _merge_spans(_find_duplicate_spans(_split_into_chunks(texts, length), length))
    )

    # Both sides are read directly from tables, so Spark can split the skewed join for a heavily duplicated text.
    joined = texts.join(removed_spans, "text_key", "left")
    joined = joined.withColumn(
        "removed", coalesce("removed", array().cast(_SPANS_TYPE))
    )
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        _text_without_spans().alias("kept"),
    )


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window of ``length`` bytes lies in exactly one chunk."""
    last_window_start = F.length("bytes") - length
    offsets = when(
        last_window_start >= 0, sequence(lit(0), last_window_start, lit(PIECE_BYTES))
    )
    exploded = texts.select("text_key", "bytes", explode(offsets).alias("offset"))
    return exploded.withColumn(
        "bytes", substring("bytes", col("offset") + 1, lit(PIECE_BYTES + length - 1))
    )


def _find_duplicate_spans(chunks: DataFrame, length: int) -> DataFrame:
    span_dfs = []
    for level in itertools.count():
        anchor_length = length - length // 2 // _SLACK_SHRINK_FACTOR**level
        with stored_briefly(
            _find_anchored_segments(chunks, length, anchor_length, seed=level)
        ) as segments:
            shared_segments = materialize(_filter_shared_segments(segments))
        results = materialize(
            _find_duplicates_in_buckets(
                _bucket_segments(chunks, shared_segments), length
            )
        )
        span_dfs.append(results.filter(col("bytes").isNull()).drop("bytes"))
        chunks = results.filter(col("bytes").isNotNull()).select(
            "text_key", col("start").alias("offset"), "bytes"
        )
        if chunks.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)


def _find_anchored_segments(
    chunks: DataFrame, length: int, anchor_length: int, seed: int
) -> DataFrame:
    """Return each segment's position within its chunk and the hash of its anchor."""
    batch_bytes = PIECE_BYTES

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["bytes"], batch_bytes)
        ):
            texts = Lists.from_binary(rows["bytes"])
            starts, n_windows, anchors = group_windows_by_anchor(
                texts, length, anchor_length
            )
            chunk_indices = np.searchsorted(texts.offsets, starts, "right") - 1
            hashes = hash_ranges(
                texts.values, anchors, np.full(len(anchors), anchor_length), seed
            )
            yield pa.record_batch(
                {
                    "text_key": rows["text_key"].take(chunk_indices),
                    "offset": rows["offset"].take(chunk_indices),
                    "skip": (starts - texts.offsets[chunk_indices]).astype(np.int32),
                    "size": (n_windows + length - 1).astype(np.int32),
                    "anchor": hashes.view(np.int64),
                }
            )

    return chunks.mapInArrow(
        find_segments, "text_key binary, offset int, skip int, size int, anchor long"
    )


def _filter_shared_segments(segments: DataFrame) -> DataFrame:
    """Collect each chunk's segments with a non-unique anchor, along with the salted key that selects their bucket."""
    key_cols = ["text_key", "offset", "skip"]
    shared = with_group_aggregates(
        segments,
        ["anchor"],
        count("*").alias("n"),
        spread_by=key_cols,
        having=col("n") > 1,
    )
    n_salts = ceil(col("n") / MAX_ANCHOR_STRETCHES)
    salted_key = xxhash64("anchor", pmod(xxhash64(*key_cols), n_salts))
    segment = struct(
        "skip", "size", salted_key.alias("route"), (n_salts > 1).alias("is_split")
    )
    return shared.groupBy("text_key", "offset").agg(
        collect_set(segment).alias("stretches")
    )


def _bucket_segments(chunks: DataFrame, shared_segments: DataFrame) -> DataFrame:
    """Extract the shared segments and assign them to buckets. Identical texts are deduplicated before the shuffle."""
    n_bytes = (
        shared_segments.select(explode("stretches.size").alias("size"))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    n_buckets = max(
        math.ceil(n_bytes / PILE_BYTES), 2 * get_shuffle_partitions(chunks.sparkSession)
    )
    distinct = chunks.groupBy("text_key", "offset").agg(
        first("bytes").alias("bytes"), (count("*") > 1).alias("has_copy")
    )
    segments = distinct.join(shared_segments, ["text_key", "offset"]).select(
        "*", inline("stretches")
    )
    return segments.select(
        pmod("route", lit(n_buckets)).alias("pile"),
        "text_key",
        (col("offset") + col("skip")).alias("start"),
        substring("bytes", col("skip") + 1, col("size")).alias("bytes"),
        "has_copy",
        "is_split",
    )


def _find_duplicates_in_buckets(bucketed: DataFrame, length: int) -> DataFrame:
    """Return each bucket's duplicate spans (null ``bytes``) and the segments still to be compared across buckets."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        encoded = pc.dictionary_encode(bucket["bytes"].combine_chunks())
        codes = encoded.indices.to_numpy()
        segments = Lists.from_binary(encoded.dictionary)
        distinct = bucket.take(np.unique(codes, return_index=True)[1])
        tied, first_occurrences = find_tied_suffixes(segments, length)

        windows = window_starts(segments, length)
        n_windows = segments.lengths - length + 1
        is_duplicate, needs_recheck = np.zeros((2, len(segments.values)), bool)
        is_duplicate[windows] = np.repeat(
            np.bincount(codes, 1 + bucket["has_copy"].to_numpy()) > 1, n_windows
        )
        is_duplicate[tied] = True
        needs_recheck[windows] = np.repeat(distinct["is_split"].to_numpy(), n_windows)
        needs_recheck[tied[tied != first_occurrences]] = False
        tables = [
            _runs_to_spans(bucket, codes, segments, is_duplicate, length),
            _runs_to_segments(distinct, segments, needs_recheck, length),
        ]
        return pa.concat_tables(tables, promote_options="default")

    return bucketed.groupBy("pile").applyInArrow(
        process_bucket, "text_key binary, start int, end int, bytes binary"
    )


def _find_selected_runs(
    segments: Lists, is_selected: np.ndarray, length: int
) -> tuple[Lists, np.ndarray]:
    """Return the start of each run of selected windows, grouped by segment, and each run's size in bytes."""
    is_boundary = changes(is_selected)
    is_boundary[segments.offsets[:-1]] = True
    bounds = np.flatnonzero(is_boundary)
    run_starts = bounds[is_selected[bounds]]
    n_windows = np.diff(bounds, append=len(is_selected))[is_selected[bounds]]
    return (
        Lists(run_starts, np.searchsorted(run_starts, segments.offsets)),
        n_windows + length - 1,
    )


def _runs_to_spans(
    bucket: pa.Table,
    codes: np.ndarray,
    segments: Lists,
    is_selected: np.ndarray,
    length: int,
) -> pa.Table:
    """Map the selected runs of each distinct segment to text spans for every row that contains that segment."""
    run_starts, sizes = _find_selected_runs(segments, is_selected, length)
    n_runs = run_starts.lengths[codes]
    rows = np.repeat(np.arange(len(bucket)), n_runs)
    runs = concat_ranges(run_starts.offsets[codes], n_runs)
    starts = (
        run_starts.values[runs]
        + (bucket["start"].to_numpy() - segments.offsets[codes])[rows]
    ).astype(np.int32)
    return pa.table(
        {
            "text_key": bucket["text_key"].take(rows),
            "start": starts,
            "end": starts + np.int32(sizes[runs]),
        }
    )


def _runs_to_segments(
    distinct: pa.Table, segments: Lists, is_selected: np.ndarray, length: int
) -> pa.Table:
    """Extract the selected runs of the distinct segments as new segments."""
    run_starts, sizes = _find_selected_runs(segments, is_selected, length)
    rows = run_starts.owners()
    starts = (
        run_starts.values + (distinct["start"].to_numpy() - segments.offsets[:-1])[rows]
    ).astype(np.int32)
    run_bytes = Lists(
        segments.values[concat_ranges(run_starts.values, sizes)],
        lengths_to_offsets(sizes),
    )
    return pa.table(
        {
            "text_key": distinct["text_key"].take(rows),
            "start": starts,
            "bytes": run_bytes.to_binary(),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each distinct text."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens_run", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens_run").over(window_spec)).groupBy(
        "text_key", "run"
    )
    merged = runs.agg(struct(F.min("start"), F.max("end")).alias("span"))
    return merged.groupBy("text_key").agg(
        sort_array(collect_list("span")).cast(_SPANS_TYPE).alias("removed")
    )


def _text_without_spans() -> Column:
    starts = array_prepend(col("removed.end"), 0).cast("array<int>")
    ends = array_append(col("removed.start").cast("array<int>"), F.length("bytes"))

    def concat_gaps(text: Column) -> Column:
        # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return concat_ws("", gaps).cast("binary")

    # Reading a binary column copies it. Wrapping it in a single-element array reads it once instead of once per gap.
    return transform(array("bytes"), concat_gaps)[0]
