"""Reachability, distances and shortest paths. Edges of all types are treated as undirected.

Each search keeps one row per node, never one per path.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from triloom.graph.adjacency import Adjacency, build_graph_adjacency, is_self_message
from triloom.graph.model import PropertyGraph
from triloom.operators.rows import union_all
from triloom.scratch import IterationCheckpointer, materialize, materialize_with_metric
from triloom.sources.literals import create_literal_table

# Hops of a bounded traversal that run in one query plan before checkpointing.
_HOPS_PER_PLAN = 4
# Maximum length of the trailing path segment stored for each node.
_STEPS_PER_STRETCH = 32
# A frontier with at most this many nodes and edges is expanded with a filter instead of a join.
_NARROW = 128


def find_reachable_nodes(
    graph: PropertyGraph, start_condition: Column, max_hops: int
) -> DataFrame:
    """Return the ``node_id`` of each node reachable in 1 to ``max_hops`` hops from a start node.

    A path uses no edge twice, so a start node is included only if it lies on a short cycle or near
    another start node. The only edge reuse that could reach a new node is backtracking over a
    path's first edge. Each node therefore tracks the minimum and maximum first edge id of the paths
    that reached it, and may follow any edge unless its id equals both.
    """
    edge_id = F.col("edge_id")
    null_edge_id = F.lit(None).cast(graph.edges.schema["edge_id"].dataType)
    reached = graph.node_ids(start_condition).withColumns(
        {"least": null_edge_id, "greatest": null_edge_id}
    )
    is_backtrack = edge_id.eqNullSafe(F.col("least")) & edge_id.eqNullSafe(
        F.col("greatest")
    )
    checkpointer = IterationCheckpointer()
    with build_graph_adjacency(graph) as neighbours:
        for hop in range(1, max_hops + 1):
            reached = (
                neighbours.send(reached)
                .where(is_self_message() | ~is_backtrack)
                .groupBy("node_id")
                .agg(
                    F.min(F.coalesce("least", edge_id)).alias("least"),
                    F.max(F.coalesce("greatest", edge_id)).alias("greatest"),
                )
            )
            if hop % _HOPS_PER_PLAN == 0 or hop == max_hops:
                reached = checkpointer.store(reached)
    return reached.dropna(subset="least").select("node_id")


def compute_distances(graph: PropertyGraph, start_condition: Column) -> DataFrame:
    """Return each node's ``hops`` from the nearest start, at any depth, or null if unreachable."""
    search = _BreadthFirstSearch([_Level.of(graph.node_ids(start_condition))])
    with build_graph_adjacency(graph) as neighbours:
        while search.frontier.size:
            search.advance(neighbours)
    distances = union_all(
        level.rows.selectExpr("node_id", f"{hops} AS hops")
        for hops, level in enumerate(search.levels)
    )
    return graph.node_ids().join(distances, "node_id", "left")


def shortest_path(graph: PropertyGraph, source: Column, target: Column) -> DataFrame:
    """Find one shortest path between the lowest-id nodes matching ``source`` and ``target``.

    The result has a zero-based ``step``, ``node_id`` and the incoming ``edge_id``. It is empty if
    there is no path. The search is bidirectional and always expands the smaller frontier, so a
    hub's neighbourhood is not explored while the other side is cheaper.
    """
    fields = [graph.nodes.schema["node_id"], graph.edges.schema["edge_id"]]
    empty_trail = F.array().cast(f"array<{StructType(fields).simpleString()}>")
    endpoints = [
        graph.node_ids(condition).orderBy("node_id").limit(1)
        for condition in (source, target)
    ]
    source_level, target_level = (
        _Level.of(endpoint.withColumn("trail", empty_trail)) for endpoint in endpoints
    )
    searches = [
        _BreadthFirstSearch([source_level]),
        _BreadthFirstSearch([target_level]),
    ]
    path = []
    meeting_node = target_level.least_among(list(source_level.trails))
    with build_graph_adjacency(graph) as neighbours:
        while meeting_node is None and all(search.frontier.size for search in searches):
            smaller, larger = sorted(searches, key=lambda search: search.frontier.size)
            meeting_node = smaller.advance(neighbours, goal=larger.frontier)
    if meeting_node is not None:
        forward, backward = (search.steps_to(meeting_node) for search in searches)
        nodes = [
            *(node for node, _ in forward),
            meeting_node,
            *(node for node, _ in reversed(backward)),
        ]
        edges = [None, *(edge for _, edge in [*forward, *reversed(backward)])]
        path = list(zip(range(len(nodes)), nodes, edges))
    schema = StructType([StructField("step", IntegerType()), *fields])
    return create_literal_table(graph.nodes.sparkSession, path, schema.toNullable())


@dataclass(frozen=True)
class _Level:
    """One BFS level: each ``node_id`` at a given depth, optionally with its ``trail``.

    A trail is the last segment of a node's path, as (predecessor, edge) pairs. A small level is
    held on the driver in ``trails``, keyed by node id, and ``table`` then only provides the schema.
    """

    table: DataFrame
    size: int
    trails: dict[int, list] | None = None

    @classmethod
    def of(cls, table: DataFrame, size: int | None = None) -> "_Level":
        head_rows = (
            [] if (size or 0) > _NARROW else table.orderBy("node_id").take(_NARROW + 1)
        )
        if max(size or 0, len(head_rows)) > _NARROW:
            return cls(table, size or table.count())
        return cls(
            table,
            len(head_rows),
            {row.node_id: row.asDict().get("trail", []) for row in head_rows},
        )

    @cached_property
    def rows(self) -> DataFrame:
        if self.trails is None:
            return self.table
        rows = [entry[: len(self.table.columns)] for entry in self.trails.items()]
        return create_literal_table(self.table.sparkSession, rows, self.table.schema)

    def least_among(self, node_ids: list[int]) -> int | None:
        if self.trails is None:
            matches = self.table.where(F.col("node_id").isin(node_ids))
            return matches.agg(F.min("node_id")).first()[0]
        return min(self.trails.keys() & node_ids, default=None)

    def trail_of(self, node_id: int) -> list:
        if self.trails is None:
            return self.table.where(F.col("node_id") == node_id).collect()[0].trail
        return self.trails[node_id]


@dataclass(frozen=True)
class _BreadthFirstSearch:
    """A breadth-first search.

    In an undirected graph no edge skips a level, so the last two levels suffice as the visited set.
    If several frontier edges reach a new node, the one with the lowest id is used.
    """

    levels: list[_Level]

    @property
    def frontier(self) -> _Level:
        return self.levels[-1]

    def advance(self, neighbours: Adjacency, goal: _Level | None = None) -> int | None:
        """Add the next level and return its lowest node id that is also in ``goal``, if any."""
        extend_segment = (len(self.levels) - 1) % _STEPS_PER_STRETCH > 0
        if level := self._by_filter(neighbours, extend_segment):
            meeting_node = goal and goal.least_among(list(level.trails))
        else:
            level, meeting_node = self._by_join(neighbours, extend_segment, goal)
        self.levels.append(level)
        return meeting_node

    def steps_to(self, node_id: int) -> list[tuple[int, int]]:
        """Reconstruct the path from the start to a frontier node, one segment at a time."""
        steps, depth = [], len(self.levels) - 1
        while depth:
            trail = self.levels[depth].trail_of(node_id)
            steps, depth, (node_id, _) = trail + steps, depth - len(trail), trail[0]
        return steps

    def _by_filter(self, neighbours: Adjacency, extend_segment: bool) -> _Level | None:
        """Compute the next level in one shuffle-free scan, or return None above ``_NARROW``."""
        visited = [level.trails for level in self.levels[-2:]]
        if None in visited:
            return None
        outgoing = neighbours.routes.where(
            F.col("sender").isin(list(visited[-1])) & ~is_self_message()
        )
        edges = (
            outgoing.select("sender", "edge_id", "node_id")
            .orderBy("edge_id")
            .take(_NARROW + 1)
        )
        if len(edges) > _NARROW:
            return None
        trails = {}
        for sender, edge_id, node_id in edges:
            if not any(node_id in nodes for nodes in (*visited, trails)):
                prefix = visited[-1][sender] if extend_segment else []
                trails[node_id] = [*prefix, (sender, edge_id)]
        return _Level(self.frontier.table, len(trails), trails)

    def _by_join(
        self, neighbours: Adjacency, extend_segment: bool, goal: _Level | None
    ) -> tuple[_Level, int | None]:
        frontier, trail_aggs = self.frontier.rows, []
        if "trail" in frontier.columns:
            step = F.array(F.struct(F.col("sender").alias("node_id"), "edge_id"))
            trail = F.concat("trail", step) if extend_segment else step
            trail_aggs = [F.min_by(trail, "edge_id").alias("trail")]
        marker_dfs = [
            level.rows.selectExpr("node_id", "'seen' AS mark")
            for level in self.levels[-2:]
        ]
        if goal:
            marker_dfs.append(goal.rows.selectExpr("node_id", "'goal' AS mark"))
        new_nodes = (
            union_all([neighbours.leaving(frontier), *marker_dfs])
            .groupBy("node_id")
            .agg(
                F.expr("count(edge_id) > 0 AND count_if(mark = 'seen') = 0 AS is_new"),
                F.expr("count_if(mark = 'goal') > 0 AS is_goal"),
                *trail_aggs,
            )
            .where("is_new")
        )
        metrics = F.struct(
            F.count("*"), F.min(F.when(F.col("is_goal"), F.col("node_id")))
        )
        materialized, (size, meeting_node) = materialize_with_metric(new_nodes, metrics)
        return _Level.of(materialized.select(*frontier.columns), size), meeting_node
