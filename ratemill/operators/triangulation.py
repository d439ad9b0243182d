"""Derive cross rates for unquoted currency pairs by chaining quoted pairs."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, greatest, least, struct

from ratemill.currencies import USD
from ratemill.operators.versions import WEEKDAY_COLUMNS, pack_weeks, unpack_weeks

_RESULT_SCHEMA = "provider string, rate_date date, currency string, hops int, route string, rate double"


def triangulate(
    versions: DataFrame, feeds: DataFrame, start_currency: str = USD
) -> DataFrame:
    """Compute, per provider and day, the rate of every currency reachable from ``start_currency``.

    Each rate is the product of the rates along the path with the fewest conversions. Ties go to the
    lexicographically smallest ``route``.

    Spark reduces each provider and day to a graph with at most one edge between any two currencies. Its size is
    bounded by the number of currencies regardless of the number of feeds, so tasks search thousands per batch.
    """
    graphs = (
        unpack_weeks(
            _build_weekly_edges(versions, feeds).repartition(
                "provider", "first_week_day"
            )
        )
        .groupBy("rate_date", "provider", "first_week_day")
        .agg(collect_list(struct("base", "quote", "rate")).alias("links"))
    )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_shortest_routes(batch, start_currency)

    return graphs.mapInArrow(search_batches, _RESULT_SCHEMA)


def _build_weekly_edges(versions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Pick one positive rate per provider, day and unordered currency pair, from the first feed by name."""
    first_quote_aggs = [
        expr(
            f"min(struct(process_name, base, quote, {day}.rate)) FILTER (WHERE {day}.rate > 0) AS {day}"
        )
        for day in WEEKDAY_COLUMNS
    ]
    return (
        pack_weeks(versions.filter("base != quote"))
        .join(feeds.select("process_name", "provider"), "process_name")
        .groupBy(
            "first_week_day",
            least("base", "quote"),
            greatest("base", "quote"),
            "provider",
        )
        .agg(*first_quote_aggs)
        .select("provider", "first_week_day", *WEEKDAY_COLUMNS)
    )


def _find_shortest_routes(
    graphs: pa.RecordBatch, start_currency: str
) -> Iterator[pa.RecordBatch]:
    """Run a vectorized breadth-first search over all graphs in a batch, yielding the currencies at each level."""
    edges = graphs["links"].flatten()
    graph_ids = np.tile(graphs["links"].value_parent_indices().to_numpy(), 2)
    rates = edges.field("rate").to_numpy()
    rates = np.concatenate([rates, 1 / rates])

    # Add every edge in both directions. A node is a (graph, currency) pair.
    sources = pa.concat_arrays([edges.field("base"), edges.field("quote")])
    targets = pa.concat_arrays([edges.field("quote"), edges.field("base")])
    codes = sources.dictionary_encode()
    nodes, source_nodes = np.unique(
        graph_ids * len(codes.dictionary) + codes.indices.to_numpy(),
        return_inverse=True,
    )
    target_nodes = np.roll(source_nodes, len(edges))

    frontier = np.unique(
        source_nodes[pc.equal(sources, start_currency).to_numpy(zero_copy_only=False)]
    )
    routes = pa.repeat(start_currency, len(frontier))
    route_rates = np.ones(len(frontier))
    visited = np.zeros(len(nodes), bool)
    for hops in itertools.count(1):
        visited[frontier] = True
        edge_ids = np.flatnonzero(visited[source_nodes] & ~visited[target_nodes])
        if not len(edge_ids):
            return
        parent_indices = np.searchsorted(frontier, source_nodes[edge_ids])
        routes = pc.binary_join_element_wise(
            routes.take(parent_indices), targets.take(edge_ids), ">"
        )
        route_order = pc.sort_indices(routes).to_numpy()
        frontier, first_indices = np.unique(
            target_nodes[edge_ids][route_order], return_index=True
        )
        best_indices = route_order[first_indices]
        edge_ids = edge_ids[best_indices]
        routes = routes.take(best_indices)
        route_rates = route_rates[parent_indices[best_indices]] * rates[edge_ids]
        yield pa.record_batch(
            {
                "provider": graphs["provider"].take(graph_ids[edge_ids]),
                "rate_date": graphs["rate_date"].take(graph_ids[edge_ids]),
                "currency": targets.take(edge_ids),
                "hops": np.full(len(edge_ids), hops, np.int32),
                "route": routes,
                "rate": route_rates,
            }
        )
