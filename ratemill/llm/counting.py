"""Distributed lookup of the corpus-wide count of every n-gram in a corpus.

One row per occurrence would shuffle many times the corpus size. Instead, documents are stored once as *blocks* of
hashed words. Each block sends its distinct keys and local counts, packed into one request row per *slice* (range
partition) of the hash space. Each slice sums the counts and responds with only the totals, in request key order.

The numbers of blocks and slices both grow with the corpus. With an all-to-all exchange, a hot key's slice would get
a request from every block, and rows would shrink to single keys. Requests therefore go through an aggregation tree
with bounded fan-out: a *relay* (intermediate aggregator) merges the requests from a group of blocks to a wide slice,
queries the narrower slices as if it were a single block, and returns the totals to those blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ratemill.llm.arrays import Lists, changes, lengths_to_offsets, slices_by_size
from ratemill.llm.frames import get_shuffle_partitions, materialize
from ratemill.llm.words import split_words
from ratemill.sizing import MEGABYTE

BLOCK_BYTES = 3 * MEGABYTE
KEYS_PER_SLICE = 250_000

# Maximum number of slices that one block or relay queries. One level handles 2 billion words, two levels 16 trillion.
MAX_FAN_OUT = 8192

_REQUEST_SCHEMA = "block long, slice long, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "block long, slice long, small binary, large binary, n_counted long"

# Most counts fit in one byte. This sentinel marks a larger count, which is stored separately in the "large" column.
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class Block:
    """A batch of documents, with a label and a list of word hashes for each."""

    labels: pa.StructArray
    words: Lists

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int) -> "Block":
        offsets = lengths_to_offsets(rows["lengths"][index].values.to_numpy())
        codes = pa.decompress(
            rows["codes"][index].as_buffer(), 4 * int(offsets[-1]), "zstd"
        )
        vocabulary = np.frombuffer(rows["vocabulary"][index].as_py(), np.uint64)
        return cls(
            rows["labels"][index].values,
            Lists(vocabulary[np.frombuffer(codes, np.int32)], offsets),
        )


def tokenize_into_blocks(documents: DataFrame, label: Column) -> DataFrame:
    """Tokenize the texts on whitespace and pack them into blocks, with the struct ``label`` for each document.

    Materialize the result before using it: the assignment of documents to blocks depends on how they were read.
    """
    labelled_df = documents.select(label.alias("label"), "text")
    block_bytes = BLOCK_BYTES

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["text"], block_bytes)
        )
        for block_id, rows in enumerate(chunks, TaskContext.get().partitionId() << 32):
            words = split_words(Lists.from_binary(rows["text"])).hashes
            encoded = pc.dictionary_encode(pa.array(words.values))
            yield pa.record_batch(
                {
                    "block": pa.array([block_id], pa.int64()),
                    "labels": pa.ListArray.from_arrays([0, len(rows)], rows["label"]),
                    "lengths": pa.ListArray.from_arrays([0, len(rows)], words.lengths),
                    "n_words": pa.array([len(words.values)], pa.int64()),
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "codes": [
                        pa.compress(
                            encoded.indices.to_numpy().tobytes(), "zstd", asbytes=True
                        )
                    ],
                }
            )

    labels_type = f"array<{labelled_df.schema['label'].dataType.simpleString()}>"
    return labelled_df.mapInArrow(
        encode_blocks,
        f"block long, labels {labels_type}, lengths array<long>, n_words long, vocabulary binary, codes binary",
    )


def aggregate_corpus_counts(
    blocks: DataFrame, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Sum key counts across all blocks and return the responses for :func:`map_with_totals`.

    ``count_fn`` returns a block's distinct 64-bit hashes in ascending order, and a count for each, which may be 0.
    The ``n_counted`` column of the responses sums to the number of keys with a positive total.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_slices = max(
        math.ceil(n_words / KEYS_PER_SLICE),
        2 * get_shuffle_partitions(blocks.sparkSession),
    )
    n_levels = math.ceil(math.log(n_slices, MAX_FAN_OUT))
    fan_out = math.ceil(n_slices ** (1 / n_levels))
    leaf_width = 2**64 // fan_out**n_levels + 1
    slice_widths = [leaf_width * fan_out**level for level in reversed(range(n_levels))]

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for index, block in enumerate(rows["block"].to_pylist()):
                yield _build_requests(
                    block, *count_fn(Block.read(rows, index)), slice_widths[0]
                )

    return _resolve_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), slice_widths
    )


def map_with_totals(
    blocks: DataFrame,
    response_dfs: Sequence[DataFrame],
    map_fn: Callable[[Block, list[np.ndarray]], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its key totals from each of ``response_dfs``, returning rows of ``schema``."""
    n_response_dfs = len(response_dfs)
    tagged_dfs = [
        df.drop("n_counted").withColumn("answer", lit(n))
        for n, df in enumerate(response_dfs)
    ]

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("slice")
        totals = [
            _unpack_counts(responses.filter(pc.equal(responses["answer"], n)))
            for n in range(n_response_dfs)
        ]
        return pa.table(map_fn(Block.read(block, 0), totals), schema=schema)

    by_block = reduce(DataFrame.unionByName, tagged_dfs).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(by_block)
        .applyInArrow(map_block, from_arrow_schema(schema))
    )


def _build_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, slice_width: int
) -> pa.RecordBatch:
    """Range-partition the sorted ``keys`` and build one request row per non-empty slice."""
    slice_ids = (keys // np.uint64(slice_width)).astype(np.int64)
    slice_starts = np.flatnonzero(changes(slice_ids))
    offsets = np.append(slice_starts, len(keys))
    routing_columns = {
        "block": np.full(len(slice_starts), block),
        "slice": slice_ids[slice_starts],
    }
    return pa.record_batch(
        {
            **routing_columns,
            "keys": Lists(keys, offsets).to_binary(),
            **_pack_counts(counts, offsets),
        }
    )


def _resolve_requests(requests_df: DataFrame, slice_widths: list[int]) -> DataFrame:
    """Resolve requests to slices of the first width, recursing through one relay level per additional width."""
    width, *child_widths = slice_widths
    if not child_widths:
        return requests_df.groupBy("slice").applyInArrow(
            _aggregate_slice, _RESPONSE_SCHEMA
        )

    def merge_requests(asked: pa.Table) -> pa.Table:
        keys, codes = np.unique(_decode_keys(asked).values, return_inverse=True)
        return pa.table(
            _build_requests(
                asked["relay"][0].as_py(),
                keys,
                _sum_counts_by_key(asked, codes),
                child_widths[0],
            )
        )

    def scatter_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
        codes = np.unique(_decode_keys(asked).values, return_inverse=True)[1]
        return _build_responses(
            asked,
            _unpack_counts(responses.sort_by("slice"))[codes],
            pc.sum(responses["n_counted"]).as_py(),
        )

    relays_per_slice = lit(width // child_widths[-1])
    relay_id = col("slice") * relays_per_slice + pmod(
        xxhash64("block"), relays_per_slice
    )
    by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
    responses_df = materialize(
        _resolve_requests(
            by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA), child_widths
        )
    )
    return by_relay.cogroup(responses_df.groupBy("block")).applyInArrow(
        scatter_responses, _RESPONSE_SCHEMA
    )


def _aggregate_slice(asked: pa.Table) -> pa.Table:
    codes = pc.dictionary_encode(
        pa.array(_decode_keys(asked).values)
    ).indices.to_numpy()
    totals = _sum_counts_by_key(asked, codes)
    return _build_responses(asked, totals[codes], np.count_nonzero(totals))


def _decode_keys(asked: pa.Table) -> Lists:
    return Lists.from_binary(asked["keys"], np.uint64)


def _sum_counts_by_key(asked: pa.Table, codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes, _unpack_counts(asked)).astype(np.int64)


def _build_responses(asked: pa.Table, totals: np.ndarray, n_counted: int) -> pa.Table:
    """Split the requested keys' ``totals`` into one response per request row. Only the first holds ``n_counted``."""
    n_counted_column = np.zeros(len(asked), np.int64)
    n_counted_column[0] = n_counted
    routing_columns = {"block": asked["block"], "slice": asked["slice"]}
    return pa.table(
        {
            **routing_columns,
            **_pack_counts(totals, _decode_keys(asked).offsets),
            "n_counted": n_counted_column,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    small = Lists(np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets)
    large = Lists(counts.astype(np.int64, copy=False), offsets).select(
        np.flatnonzero(counts >= _OVERFLOW_MARKER)
    )
    return {"small": small.to_binary(), "large": large.to_binary()}


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = Lists.from_binary(rows["small"]).values.astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = Lists.from_binary(
        rows["large"], np.int64
    ).values
    return counts
