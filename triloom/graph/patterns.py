"""One-hop and two-hop graph pattern matching.

Each pattern element has a name, which prefixes its columns in the result: a node called
``movie`` gives ``movie_id``, ``movie_title`` and so on. There is one row for each match. A match
may visit a node twice, but never uses an edge twice.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.graph.model import ENDPOINT_COLUMNS, PropertyGraph
from triloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join, skew_join

Direction = Literal["out", "in", "both"]


@dataclass(frozen=True)
class Node:
    """A node pattern with an optional filter on the node table's columns."""

    name: str
    where: Column | None = None

    @property
    def id(self) -> str:
        return f"{self.name}_id"


@dataclass(frozen=True)
class Edge:
    """An edge pattern with an optional type and a direction relative to the preceding node."""

    name: str = "edge"
    direction: Direction = "both"
    rel_type: str | None = None

    @property
    def id(self) -> str:
        return f"{self.name}_id"


def orient_edges(
    edges: DataFrame, direction: Direction, from_column: str, to_column: str
) -> DataFrame:
    """Return one row per edge and traversal direction. A self-loop appears only once."""

    def endpoint_struct(start: str, end: str) -> Column:
        return F.struct(F.col(start).alias(from_column), F.col(end).alias(to_column))

    forward = endpoint_struct("src", "dst")
    backward = endpoint_struct("dst", "src")
    is_self_loop = F.col("src") == F.col("dst")
    orientations = {
        "out": F.array(forward),
        "in": F.array(backward),
        "both": F.when(is_self_loop, F.array(forward)).otherwise(
            F.array(forward, backward)
        ),
    }
    return edges.select(F.inline(orientations[direction]), "*").drop(*ENDPOINT_COLUMNS)


def match_one_hop(
    graph: PropertyGraph, start: Node, edge: Edge, end: Node
) -> DataFrame:
    """Match ``(start)-[edge]-(end)``. Put the more selective node first: it is joined first."""
    start_matches = _join_node(
        graph, _match_edges(graph, start, edge, end), start, edge
    )
    return _join_node(graph, start_matches, end, edge)


def match_two_hops(
    graph: PropertyGraph,
    start: Node,
    first: Edge,
    middle: Node,
    second: Edge,
    end: Node,
    *,
    few_starts: bool = False,
) -> DataFrame:
    """Match ``(start)-[first]-(middle)-[second]-(end)``.

    Matches can far outnumber edges, so properties are added to each hop before the hops are joined,
    which avoids shuffling the matches. With ``few_starts``, a semi join first filters the second
    hop to the middle nodes that the first hop reaches.
    """
    first_hop = match_one_hop(graph, start, first, middle)
    second_hop = _match_edges(graph, middle, second, end)
    hot_keys = (NO_HOT_KEYS, NO_HOT_KEYS)
    if graph.hubs.weights:
        hot_keys = (HotKeys.of(first_hop, middle.id), HotKeys.of(second_hop, middle.id))
    if few_starts:
        middle_ids = first_hop.select(middle.id).distinct()
        second_hop = lookup_join(
            second_hop,
            middle_ids,
            middle.id,
            "semi",
            spread_by=second.id,
            hot=hot_keys[1],
        )
    second_hop = _join_node(graph, second_hop, end, second)
    matches = skew_join(
        first_hop, second_hop, middle.id, spread_by=(first.id, second.id), hot=hot_keys
    )
    return matches.where(F.col(first.id) != F.col(second.id))


def _match_edges(graph: PropertyGraph, start: Node, edge: Edge, end: Node) -> DataFrame:
    edges = graph.edges
    if edge.rel_type is not None:
        edges = edges.where(F.col("rel_type") == edge.rel_type)
    prefixed_edges = edges.select(
        *ENDPOINT_COLUMNS,
        *_prefix_columns(edges.drop(*ENDPOINT_COLUMNS), "edge_id", edge),
    )
    return orient_edges(prefixed_edges, edge.direction, start.id, end.id)


def _join_node(
    graph: PropertyGraph, matches: DataFrame, node: Node, edge: Edge
) -> DataFrame:
    nodes = graph.nodes if node.where is None else graph.nodes.where(node.where)
    prefixed_nodes = nodes.select(*_prefix_columns(nodes, "node_id", node))
    return lookup_join(
        matches, prefixed_nodes, node.id, spread_by=edge.id, hot=graph.hubs
    )


def _prefix_columns(
    df: DataFrame, id_column: str, element: Node | Edge
) -> list[Column]:
    return [
        F.col(name).alias(element.id if name == id_column else f"{element.name}_{name}")
        for name in df.columns
    ]
