"""Distributed connected components by iterative graph contraction, without collecting any part of the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import create_empty_df
from cohorts.functions.joins import lookup_join
from cohorts.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, an edge list with long columns ``a`` and ``b``.

    A component's id is the id of one of its nodes. Each iteration merges every node into the minimum of
    itself and its neighbours, and keeps only the edges between different merged nodes. Iterations alternate
    between node id order, which collapses a star around its smallest node at once, and a pseudo-random
    order, which shrinks any graph by a constant factor. The number of iterations is therefore
    logarithmic even for long chains. Self-loops are ignored.
    """
    mappings = []
    while not (edges := _deduplicate_edges(edges)).isEmpty():
        leader = F.least(
            _node_priority("a", len(mappings)), _node_priority("b", len(mappings))
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("leader")["node"].alias("component"))
        )
        edges = map_to_components(map_to_components(edges, "a", mapping), "b", mapping)
        mappings.append(mapping)

    components = (
        mappings.pop()
        if mappings
        else create_empty_df(edges.sparkSession, "node long, component long")
    )
    for mapping in reversed(mappings):
        components = map_to_components(mapping, "component", components)
    return components.select("node", "component")


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Unmatched nodes keep their own id."""
    lookup_df = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        lookup_join(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_name", column))
        .drop("_name")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _node_priority(node_col: str, iteration: int) -> Column:
    sort_key = (
        F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.col(node_col)
    )
    return F.struct(sort_key.alias("order"), F.col(node_col).alias("node"))
