"""Message passing between neighbours, the core step of all traversals and graph measures."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.graph.model import PropertyGraph
from triloom.graph.patterns import orient_edges
from triloom.operators.rows import union_all
from triloom.operators.sizing import is_broadcast_sized, estimate_num_partitions
from triloom.operators.skew import SALT_COLUMN, HotKeys, with_salt
from triloom.scratch import cached
from triloom.session import configured


def is_self_message() -> Column:
    """Return a predicate matching messages a node sent to itself rather than along an edge."""
    return F.col("edge_id").isNull()


@dataclass(frozen=True)
class Adjacency:
    """A graph's edges in both directions, cached and partitioned by sender.

    Each iteration therefore shuffles only node values, never the edges. A hub's edges are salted
    across partitions, and its value is replicated to each. Lost partitions are recomputed from the
    source tables.
    """

    routes: DataFrame
    hubs: HotKeys

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each row of ``messages`` to its own ``node_id`` and along each edge of that node.

        The result has the receiver as ``node_id``, plus ``sender`` and ``edge_id``. Self-messages
        let an iteration reference ``messages`` only once, so the query plan for several iterations
        stays linear instead of branching.
        """
        outgoing = messages.withColumnRenamed("node_id", "sender")
        if self.hubs.weights:
            outgoing = with_salt(outgoing, "sender", copied=self.hubs.weights)
        return self.routes.join(outgoing.hint("merge"), _partition_key(self.hubs)).drop(
            SALT_COLUMN
        )

    def leaving(self, frontier: DataFrame) -> DataFrame:
        """Like ``send``, for a materialized frontier. A small one is broadcast, not shuffled."""
        if not is_broadcast_sized(frontier):
            return self.send(frontier)
        senders = F.broadcast(frontier.withColumnRenamed("node_id", "sender"))
        return self.routes.join(senders, "sender").drop(SALT_COLUMN)

    def around_each_node(self, *aggregates: Column) -> DataFrame:
        """Aggregate ``neighbour`` and ``edge_id`` by ``node_id``, including the node's own row."""
        neighbours = self.routes.selectExpr(
            "sender AS node_id", "node_id AS neighbour", "edge_id"
        )
        return neighbours.groupBy("node_id").agg(*aggregates)


@contextmanager
def adjacency(
    node_ids: DataFrame, edges: DataFrame, hubs: HotKeys, num_partitions: int
) -> Iterator[Adjacency]:
    """Build and cache a partitioned adjacency. All edge endpoints must be in ``node_ids``."""
    routes = union_all(
        [
            orient_edges(
                edges.select("edge_id", "src", "dst"), "both", "sender", "node_id"
            ),
            node_ids.withColumn("sender", F.col("node_id")),
        ]
    )
    key = _partition_key(hubs)
    spark_conf = {
        # Keep each iteration's output co-partitioned with the routes to avoid another shuffle.
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        # Let identical stages share one generated class, so the JVM warms it up only once.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with configured(edges.sparkSession, spark_conf):
        # A hub's salt count depends on the Spark config and must match the one used in ``send``.
        if hubs.weights:
            routes = with_salt(
                routes, "sender", dealt=hubs.weights, spread_by="edge_id"
            )
        with cached(
            routes.repartition(num_partitions, *key).sortWithinPartitions(*key)
        ) as cached_routes:
            yield Adjacency(cached_routes, hubs)


def build_graph_adjacency(
    graph: PropertyGraph, simple: bool = False, weight: int = 1
) -> AbstractContextManager[Adjacency]:
    """Build and cache a graph's adjacency, dropping self-loops and parallel edges if ``simple``.

    ``weight`` is the expected message size as a multiple of a stored edge's size.
    """
    edges = simplify_edges(graph.whole_edges()) if simple else graph.whole_edges()
    return adjacency(
        graph.node_ids(),
        edges,
        graph.hubs,
        estimate_num_partitions(graph.edges, weight),
    )


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate by unordered node pair, keeping the lowest ``edge_id``."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.min("edge_id").alias("edge_id"))
    )


def _partition_key(hubs: HotKeys) -> list[str]:
    return ["sender", SALT_COLUMN] if hubs.weights else ["sender"]
