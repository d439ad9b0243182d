"""SimHash fingerprints (Charikar, 2002) and near-duplicate search using permuted tables (Manku et al., 2007)."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from ratemill.llm.arrays import Lists, slices_by_size
from ratemill.llm.frames import materialize, with_group_aggregates
from ratemill.llm.words import sorted_value_counts, shingles, split_words
from ratemill.sizing import MEGABYTE

FINGERPRINT_BITS = 64
STRIPE_FINGERPRINTS = 256

# Maps each byte value to +1 for set bits and -1 for unset bits, least significant bit first.
_BIT_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def fingerprint(text: Column | str, shingle_words: int = 5) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Terms are shingles of whitespace-separated words, with A-Z lowercased; a text shorter than a shingle is one term.
    Each term's hash votes on every bit with weight 1 + floor(log2(occurrences)), so that a frequently repeated line
    does not dominate. A bit is set if its vote total is positive. Returns 0 for null text or text with no words.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        word_hashes = (
            split_words(Lists.from_binary(texts[row_slice])).hashes
            for row_slice in slices_by_size(texts, MEGABYTE)
        )
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(shingles(hashes, shingle_words))
                    for hashes in word_hashes
                ]
            )
        )

    return simhash(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits between two fingerprints. Unrelated texts score about 0.5."""
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    fingerprinted: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return all pairs of distinct fingerprints ``left`` < ``right`` with a Hamming ``distance`` up to ``radius``."""
    matches = _find_neighbours(
        _distinct_fingerprints(fingerprinted), radius, key_blocks
    )
    pairs = matches.select(
        col("fingerprint").alias("left"),
        explode("neighbours.fingerprint").alias("right"),
    )
    return pairs.filter("left < right").withColumn(
        "distance", bit_count(col("left").bitwiseXOR(col("right")))
    )


def with_neighbours(
    fingerprinted: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Add near-duplicate statistics to rows with a ``doc_id`` and a ``fingerprint``.

    ``n_neighbours`` counts the other rows within Hamming distance ``radius``, including equal fingerprints and
    duplicate rows. ``first_neighbour_id`` is the minimum ID among those rows and the row itself. Existing columns
    with these names are replaced, and both are null for a null fingerprint. The input is read twice, so materialize
    it first.
    """
    distinct = _distinct_fingerprints(fingerprinted)
    matches = _find_neighbours(distinct, radius, key_blocks).select(
        "fingerprint",
        aggregate(
            "neighbours.n_rows", lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_rows"),
        array_min("neighbours.first_id").alias("first_id"),
    )
    aggregates = [
        (F.sum("n_rows") - 1).alias("n_neighbours"),
        F.min("first_id").alias("first_neighbour_id"),
    ]
    # Materialize so that Spark can split the skewed join for a heavily duplicated fingerprint.
    neighbour_stats = materialize(
        matches.unionByName(distinct).groupBy("fingerprint").agg(*aggregates)
    )
    rows = fingerprinted.drop("n_neighbours", "first_neighbour_id")
    return rows.join(neighbour_stats, "fingerprint", "left").select(
        rows["*"], "n_neighbours", "first_neighbour_id"
    )


def _compute_fingerprints(terms: Lists) -> np.ndarray:
    distinct, counts = sorted_value_counts(terms)
    weights = np.frexp(counts)[1].astype(np.float64)
    bin_offsets = distinct.owners() * 256
    hash_bytes = distinct.values.view(np.uint8).reshape(-1, 8).T
    votes = [
        np.bincount(bin_offsets + byte, weights, 256 * len(terms)).reshape(-1, 256)
        @ _BIT_SIGNS
        for byte in hash_bytes
    ]
    return np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8")


def _distinct_fingerprints(fingerprinted: DataFrame) -> DataFrame:
    grouped = fingerprinted.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    return materialize(
        grouped.agg(count("*").alias("n_rows"), F.min("doc_id").alias("first_id"))
    )


def _build_block_masks(radius: int, key_blocks: int) -> tuple[Column, Column]:
    """Return each table's key bitmask and the bitmasks of the blocks it skips before its last key block.

    The bits are split into ``radius + key_blocks`` blocks, so near-duplicates match on at least ``key_blocks`` of
    them. There is one table per combination of that many blocks, permuted to the front. More key blocks mean more
    tables and smaller buckets.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"The radius and at least one key block must fit into {FINGERPRINT_BITS} bits"
        )
    bit_to_block = np.arange(FINGERPRINT_BITS) * n_blocks // FINGERPRINT_BITS

    def build_mask(*blocks: int) -> Column:
        return lit(
            np.packbits(np.isin(bit_to_block, blocks), bitorder="little")
            .view("<i8")
            .item()
        ).cast("long")

    table_keys = list(itertools.combinations(range(n_blocks), key_blocks))
    skipped_masks = [
        array(*[build_mask(block) for block in range(keys[-1]) if block not in keys])
        for keys in table_keys
    ]
    return array(*[build_mask(*keys) for keys in table_keys]), array(
        *skipped_masks
    ).cast("array<array<long>>")


def _find_neighbours(distinct: DataFrame, radius: int, key_blocks: int) -> DataFrame:
    """Return partial ``neighbours`` lists per ``fingerprint``, which together contain each neighbour exactly once."""
    key_masks, skipped_masks = _build_block_masks(radius, key_blocks)
    bucket_cols = ["table", "key"]
    entries = distinct.select("*", posexplode(key_masks).alias("table", "key"))
    entries = entries.withColumn("key", col("key").bitwiseAND(col("fingerprint")))
    bucket_size = count("*").alias("n")
    candidates = materialize(
        with_group_aggregates(
            entries,
            bucket_cols,
            bucket_size,
            spread_by=["fingerprint"],
            having=col("n") > 1,
        )
    )

    # Salt large buckets into stripes, each collected into one array. Every fingerprint probes all of its bucket's stripes.
    n_stripes = ceil(col("n") / STRIPE_FINGERPRINTS)
    stripes = candidates.groupBy(
        *bucket_cols, pmod(xxhash64("fingerprint"), n_stripes).alias("stripe")
    )
    stripes = stripes.agg(collect_list(struct(*distinct.columns)).alias("members"))
    probes = candidates.select(
        *bucket_cols,
        "fingerprint",
        explode(sequence(lit(0), n_stripes - 1)).alias("stripe"),
    )

    def is_neighbour(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(col("fingerprint"))
        # A pair that also matches on a skipped block is already emitted by an earlier table.
        is_first_table = forall(
            skipped_masks[col("table")], lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        return bit_count(diff_bits).between(1, radius) & is_first_table

    joined = probes.join(stripes, [*bucket_cols, "stripe"])
    return joined.select(
        "fingerprint", F.filter("members", is_neighbour).alias("neighbours")
    )
