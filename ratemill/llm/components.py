"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from ratemill.llm.frames import materialize, with_group_aggregates


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given ``left``/``right`` edges.

    Nodes can be of any orderable type. The number of iterations is logarithmic in the component size, and no step
    collects all of a node's edges in one place. Duplicate edges and self-loops are ignored.
    """
    edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("centre", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    has_smaller = bool_or(col("other") < col("centre"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg((has_smaller & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges),
        ["centre"],
        F.min("other").alias("least"),
        spread_by=["other"],
    )
    larger_neighbours = neighbours.filter(col("other") > col("centre"))
    return larger_neighbours.select(
        col("other").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["node"], F.min("root").alias("least"), spread_by=["root"]
    )
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return neighbours.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()
