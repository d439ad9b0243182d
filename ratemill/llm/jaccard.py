"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles, where bitmap signatures prune most pairs before their sorted arrays are
intersected. Tiling whole bands would be quadratic, so each band is first split into *cells*, with no loss of recall:

1. Two similar sets must share one of their rarest shingles, their *prefix*. A set whose prefix occurs nowhere else
   cannot match and is pruned. Identical sets are deduplicated into one *node*.
2. Each prefix shingle selects one of its nodes as leader. A cell holds the nodes that share a leader and a size
   band, plus copies of those from the band below. Near-duplicates are therefore compared once or twice rather
   than once per shingle.
3. A small cell is a single tile. A large cell is split into *stripes*, each with a copy of the *pivot*: the node
   with the highest typicality (mean log shingle frequency). Nodes connected to the pivot need not be compared
   with each other, so only the remaining nodes are compared against all stripes.

Shingles are identified by 64-bit hashes.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratemill.llm.arrays import Lists
from ratemill.llm.components import find_connected_components
from ratemill.llm.counting import (
    Block,
    aggregate_corpus_counts,
    map_with_totals,
    tokenize_into_blocks,
)
from ratemill.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    materialize,
    stored_briefly,
    with_group_aggregates,
    exclude_documents,
)
from ratemill.llm.tiles import Tile, assign_size_bands
from ratemill.llm.words import sorted_value_counts, shingles

# The first pass uses small stripes. The cross-stripe pass copies nodes to every stripe, so it uses wider ones
# to reduce replication.
STRIPE_SETS = 48
WIDE_STRIPE_SETS = 2048
SHINGLES_PER_STRIPE = 1_000_000

_CELL_KEY = ["leader", "band"]
_SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("doc", DOCUMENT_KEY),
        ("n_shingles", pa.int64()),
        ("band", pa.int64()),
        ("largest_partner", pa.int64()),
        ("digest", pa.binary()),
        ("typicality", pa.float64()),
        ("prefix", pa.list_(pa.int64())),
        ("shingles", pa.binary()),
    ]
)
_LINK_SCHEMA = pa.schema(
    [
        ("leader", pa.int64()),
        ("band", pa.int64()),
        ("left", DOCUMENT_KEY),
        ("right", DOCUMENT_KEY),
        ("similarity", pa.float64()),
    ]
)


class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace, with only A-Z lowercased. A document's set holds its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter. A text that is null or has no words
    yields the empty set and matches nothing. Repeated rows are treated as duplicates. Other columns are ignored.

    The constructor eagerly reads the documents and materializes their shingle sets. Get the result from
    :meth:`groups`, :meth:`pairs` or :meth:`representatives`.
    """

    def __init__(
        self, documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets = _build_shingle_sets(documents, shingle_words, self._threshold)
        set_cols = [
            first(name).alias(name)
            for name in _SHINGLE_SET_SCHEMA.names
            if name not in ("doc", "digest")
        ]
        candidates = self._sets.where(col("typicality").isNotNull())
        self._nodes = materialize(
            candidates.groupBy("digest").agg(F.min("doc").alias("node"), *set_cols)
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``set_id`` is the smallest id among
        documents with the same non-empty set. Either is null only if all of those documents have null ids.
        """
        return self._grouped().select(
            "doc.doc_id",
            "n_shingles",
            col("root.doc_id").alias("component_id"),
            col("node.doc_id").alias("set_id"),
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets as ``left_set_id``, ``right_set_id`` and ``similarity``."""
        endpoints = [
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        ]
        links = self._links(every_pair=True).select(*endpoints, "similarity").distinct()
        return links.select(
            col("left.doc_id").alias("left_set_id"),
            col("right.doc_id").alias("right_set_id"),
            "similarity",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each group and preserving all columns.

        Ties are broken by a hash of the row contents.
        """
        grouped = (
            self._grouped()
            .groupBy("doc", "root")
            .agg((count("*") > 1).alias("is_repeated"))
        )
        is_root = col("doc") == col("root")
        duplicate_keys = materialize(
            grouped.where(~is_root | col("is_repeated")).select(
                "doc", is_root.alias("is_root")
            )
        )
        unique_docs = exclude_documents(self._documents, duplicate_keys)
        duplicate_roots = duplicate_keys.where("is_root")
        if duplicate_roots.isEmpty():
            return unique_docs
        keyed = self._documents.select(
            struct("*").alias("row"), document_key().alias("doc")
        )
        duplicates = keyed.join(broadcast_if_small(duplicate_roots), "doc", "left_semi")
        # Spark applies the top-1 limit per group within each task before the shuffle, so hot keys are safe here.
        row_number = F.row_number().over(
            Window.partitionBy("doc").orderBy(xxhash64(col("row").cast("string")))
        )
        return unique_docs.union(
            duplicates.withColumn("place", row_number)
            .where("place = 1")
            .select("row.*")
        )

    def _grouped(self) -> DataFrame:
        roots = find_connected_components(self._links(every_pair=False))
        # Materialize so that Spark can apply skew handling to the next join when a set has many duplicates.
        nodes = materialize(
            self._nodes.select("digest", "node").join(roots, "node", "left")
        )
        members = self._sets.select("doc", "n_shingles", "digest").join(
            nodes, "digest", "left"
        )
        return members.withColumns(
            {"root": coalesce("root", "node", "doc"), "node": coalesce("node", "doc")}
        )

    def _links(self, every_pair: bool) -> DataFrame:
        """Return all links between nodes if ``every_pair`` is set, or just enough to preserve connectivity."""
        members = materialize(_assign_nodes_to_cells(self._nodes))
        links = materialize(
            self._compare(_build_intra_stripe_tiles(members), every_pair)
        )
        unresolved = links.where(col("right").isNull()).select(
            *_CELL_KEY, col("left").alias("node")
        )
        if not unresolved.isEmpty():
            links = links.union(
                self._compare(
                    _build_cross_stripe_tiles(members, unresolved), every_pair
                )
            )
        return links.where(col("left") != col("right"))

    def _compare(self, tiles: DataFrame, every_pair: bool) -> DataFrame:
        threshold = self._threshold
        grouped_tiles = tiles.join(
            self._nodes.select("node", "shingles"), "node"
        ).groupBy(*_CELL_KEY, "row", "stripe")
        return grouped_tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, threshold, every_pair),
            from_arrow_schema(_LINK_SCHEMA),
        )


def _build_shingle_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document. ``typicality``, ``prefix`` and ``shingles`` are null if it cannot have a match."""

    def get_shingle_sets(block: Block) -> Lists:
        return sorted_value_counts(shingles(block.words, shingle_words))[0]

    def build_set_columns(block: Block, totals: list[np.ndarray]) -> dict:
        sets = get_shingle_sets(block)
        frequencies = Lists(
            totals[0][np.unique(sets.values, return_inverse=True)[1]], sets.offsets
        )
        n_unique = sets.sums(frequencies.values == 1)
        max_unmatched = (
            sets.lengths
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        # Size filter: the union contains the whole matching set plus the shingles unique to this document,
        # and those unique shingles can never be in the intersection.
        max_match_size = (
            sets.lengths - n_unique
        ) * threshold.denominator // threshold.numerator - n_unique
        typicality, prefix, serialized_sets = ([None] * len(sets) for _ in range(3))
        for doc in np.flatnonzero((n_unique <= max_unmatched) & (sets.lengths > 0)):
            prefix_indices = np.argsort(frequencies[doc], kind="stable")[
                n_unique[doc] : max_unmatched[doc] + 1
            ]
            typicality[doc] = np.log(frequencies[doc]).mean()
            prefix[doc] = sets[doc][prefix_indices].view(np.int64)
            serialized_sets[doc] = sets[doc].tobytes()
        return {
            "doc": block.labels,
            "n_shingles": sets.lengths,
            "band": assign_size_bands(sets.lengths, threshold),
            "largest_partner": max_match_size,
            "digest": [
                hashlib.sha256(sets[doc]).digest()[:16] for doc in range(len(sets))
            ],
            "typicality": typicality,
            "prefix": prefix,
            "shingles": serialized_sets,
        }

    with stored_briefly(tokenize_into_blocks(documents, document_key())) as blocks:
        shingle_counts = aggregate_corpus_counts(
            blocks,
            lambda block: np.unique(get_shingle_sets(block).values, return_counts=True),
        )
        with stored_briefly(shingle_counts) as frequencies:
            return materialize(
                map_with_totals(
                    blocks, [frequencies], build_set_columns, _SHINGLE_SET_SCHEMA
                )
            )


def _n_stripes(max_sets: int) -> Column:
    stripes = greatest(count("*") / max_sets, F.sum("n_shingles") / SHINGLES_PER_STRIPE)
    return least(ceil(stripes), count("*"))


def _stripe_of_node(n_stripes_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_stripes_col))


def _all_stripe_ids(n_stripes_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(n_stripes_col) - 1)


def _assign_nodes_to_cells(nodes: DataFrame) -> DataFrame:
    """Return the members of each cell that has a candidate pair, with a pivot flag and the cell's stripe counts."""
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    leader_aggs = [F.min(xxhash64("node")).alias("leader"), count("*").alias("n")]
    with_leader = with_group_aggregates(
        postings, ["shingle"], *leader_aggs, spread_by=["node"], having=col("n") > 1
    )
    node_stats = nodes.select(
        "node", "n_shingles", "largest_partner", "typicality", col("band").alias("home")
    )
    assignments = (
        with_leader.select("leader", "node").distinct().join(node_stats, "node")
    )
    assignments = assignments.withColumn(
        "band", explode(array("home", col("home") + 1))
    )
    members = with_group_aggregates(
        materialize(assignments.withColumn("is_home", col("band") == col("home"))),
        _CELL_KEY,
        _n_stripes(STRIPE_SETS).alias("n_stripes"),
        _n_stripes(WIDE_STRIPE_SETS).alias("n_wide_stripes"),
        F.max(struct("typicality", "node"))["node"].alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        (bool_or("is_home") & (count("*") > 1)).alias("has_pairs"),
        spread_by=["node"],
        having=col("has_pairs"),
    ).withColumn("is_pivot", col("node") == col("pivot"))
    candidates = members.where("is_pivot OR largest_partner >= smallest")
    return candidates.select(
        *_CELL_KEY,
        "node",
        "n_shingles",
        "is_home",
        "is_pivot",
        "n_stripes",
        "n_wide_stripes",
    )


def _build_tile_rows(
    rows: DataFrame,
    is_probe: Column | bool,
    is_target: bool,
    is_pivot: Column | bool = False,
) -> DataFrame:
    role_cols = {
        "is_probe": lit(is_probe),
        "is_target": lit(is_target),
        "is_pivot": lit(is_pivot),
    }
    return rows.withColumns(role_cols).select(
        *_CELL_KEY, "row", "stripe", "node", *role_cols
    )


def _build_intra_stripe_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles that compare each stripe of a cell with itself."""
    stripes = when(col("is_pivot"), _all_stripe_ids("n_stripes")).otherwise(
        array(_stripe_of_node("n_stripes"))
    )
    assignments = members.withColumn("stripe", explode(stripes)).withColumn(
        "row", col("stripe")
    )
    return _build_tile_rows(
        assignments,
        col("is_home"),
        True,
        is_pivot=col("is_pivot") & (col("n_stripes") > 1),
    )


def _build_cross_stripe_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Build the tiles that compare the unresolved nodes of multi-stripe cells with every wide stripe.

    The unresolved nodes are hash-partitioned into tile rows, each about the size of a wide stripe.
    """
    unresolved = materialize(
        members.join(unresolved, [*_CELL_KEY, "node"], "left_semi")
    )
    row_counts = broadcast_if_small(
        materialize(
            unresolved.groupBy(*_CELL_KEY).agg(
                _n_stripes(WIDE_STRIPE_SETS).alias("n_rows")
            )
        )
    )
    probes = unresolved.join(row_counts, _CELL_KEY).withColumn(
        "row", _stripe_of_node("n_rows")
    )
    probes = probes.withColumn("stripe", explode(_all_stripe_ids("n_wide_stripes")))
    targets = members.join(row_counts, _CELL_KEY).withColumn(
        "stripe", _stripe_of_node("n_wide_stripes")
    )
    targets = targets.withColumn("row", explode(_all_stripe_ids("n_rows")))
    return _build_tile_rows(probes, is_probe=True, is_target=False).union(
        _build_tile_rows(targets, is_probe=False, is_target=True)
    )


def _find_tile_links(rows: pa.Table, threshold: Fraction, every_pair: bool) -> pa.Table:
    """Find the links within one tile.

    If the tile has a pivot, also emit a row with a null ``right`` for each unresolved node, meaning one that
    still needs the cross-stripe pass.
    """
    rows = rows.sort_by([(("node", field.name), "ascending") for field in DOCUMENT_KEY])
    tile = Tile(Lists.from_binary(rows["shingles"], np.uint64), threshold)
    is_probe, is_target, is_pivot = (
        rows[role].to_numpy() for role in ("is_probe", "is_target", "is_pivot")
    )
    if every_pair:
        links = list(tile.pairs(is_probe, is_target))
        is_unresolved = ~is_pivot
    else:
        roots = tile.roots(is_probe, is_target)
        links = [
            (node, root, math.nan) for node, root in enumerate(roots) if node != root
        ]
        is_unresolved = roots != roots[is_pivot.argmax()]
    if is_pivot.any():
        links += [(node, None, math.nan) for node in np.flatnonzero(is_unresolved)]
    left, right, similarity = ([link[i] for link in links] for i in range(3))
    left_rows = rows.select([*_CELL_KEY, "node"]).take(pa.array(left, pa.int64()))
    return pa.table(
        [
            *left_rows.columns,
            rows["node"].take(pa.array(right, pa.int64())),
            similarity,
        ],
        schema=_LINK_SCHEMA,
    )
