"""A directed property graph. Parallel edges and self-loops are allowed."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.logic import first_matching_case
from triloom.operators.changes import delete_where
from triloom.operators.keyed import lookup_by_key
from triloom.operators.skew import HotKeys, lookup_join

ENDPOINT_COLUMNS = ("src", "dst")


def has_label(label: str) -> Column:
    return F.array_contains("labels", label)


def label_set(labels_column: str = "labels") -> Column:
    """Return a node's distinct labels in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact(labels_column)))


@dataclass(frozen=True)
class PropertyGraph:
    """A node table and an edge table. Any additional columns are properties.

    ``nodes`` has a unique ``node_id`` and an array of ``labels``. ``edges`` has a unique
    ``edge_id``, ``src``, ``dst`` and ``rel_type``. Queries ignore dangling edges.
    """

    nodes: DataFrame
    edges: DataFrame

    @cached_property
    def hubs(self) -> HotKeys:
        """The high-degree nodes that skew joins and must be salted across tasks."""
        return HotKeys.of(self.edges, *ENDPOINT_COLUMNS)

    def node_ids(
        self, condition: Column | None = None, name: str = "node_id"
    ) -> DataFrame:
        """Return the ids of the matching nodes, as a column called ``name``."""
        nodes = self.nodes if condition is None else self.nodes.where(condition)
        return nodes.select(F.col("node_id").alias(name))

    def label_counts(self) -> DataFrame:
        """Return the number of ``nodes`` for each ``label_set``."""
        return self.nodes.groupBy(label_set().alias("label_set")).agg(
            F.count("*").alias("nodes")
        )

    def whole_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist in ``nodes``."""
        return self._edges_by_ends(None, "semi")

    def judged_edges(self) -> DataFrame:
        """Return all edges with a ``reason`` naming the missing endpoint, or null if valid."""
        edges = self.edges
        for endpoint in ENDPOINT_COLUMNS:
            ids = self.node_ids(name=endpoint)
            edges = lookup_by_key(
                edges,
                ids,
                endpoint,
                f"_has_{endpoint}",
                spread_by="edge_id",
                hot=self.hubs,
            )
        reason = first_matching_case(
            {
                f"missing_{endpoint}": ~F.col(f"_has_{endpoint}")
                for endpoint in ENDPOINT_COLUMNS
            }
        )
        return edges.select(*self.edges.columns, reason.alias("reason"))

    def detach_delete(self, condition: Column | None = None) -> "PropertyGraph":
        """Return the graph without the matching nodes (all by default) and their edges."""
        if condition is None:
            return PropertyGraph(self.nodes.limit(0), self.edges.limit(0))
        return PropertyGraph(
            delete_where(self.nodes, condition), self._edges_by_ends(condition, "anti")
        )

    def _edges_by_ends(self, condition: Column | None, how: str) -> DataFrame:
        edges = self.edges
        for endpoint in ENDPOINT_COLUMNS:
            ids = self.node_ids(condition, endpoint)
            edges = lookup_join(
                edges, ids, endpoint, how, spread_by="edge_id", hot=self.hubs
            )
        return edges.select(*self.edges.columns)
