"""Per-node measures over the whole graph. Edges of all types are treated as undirected."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.graph.adjacency import (
    Adjacency,
    adjacency,
    build_graph_adjacency,
    is_self_message,
    simplify_edges,
)
from triloom.graph.model import ENDPOINT_COLUMNS, PropertyGraph
from triloom.operators.packed_sketches import (
    is_singleton_sketch,
    merge_sketches,
    estimate_cardinality,
    singleton_sketch_agg,
)
from triloom.operators.sizing import estimate_num_partitions
from triloom.operators.skew import HotKeys, lookup_join
from triloom.scratch import IterationCheckpointer, materialize, materialize_with_metric

# Hops of label propagation before nodes with the same label are contracted.
_CONTRACTION_RADIUS = 4
# Maximum iterations in one query plan before node values are checkpointed.
_STEPS_PER_PLAN = 10
# Each edge sends two packed sketches of about 256 bytes, but takes about 8 bytes to store.
_SKETCH_WEIGHT = 2 * 256 // 8


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return each node's ``component_id`` (its component's lowest id) and ``component_size``."""
    roots = _contract_graph(build_graph_adjacency(graph))
    components = roots.groupBy("label").agg(
        F.min("node_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, "label", spread_by="node_id").drop("label")


def component_labels(links: DataFrame) -> DataFrame:
    """Return a connected component ``label`` for each ``node_id`` in ``src`` or ``dst``."""
    edges = links.select(
        *ENDPOINT_COLUMNS, F.xxhash64(*ENDPOINT_COLUMNS).alias("edge_id")
    )
    return _contract_graph(_build_edge_adjacency(materialize(simplify_edges(edges))))


def _contract_graph(remaining_graph: AbstractContextManager[Adjacency]) -> DataFrame:
    """Materialize each ``node_id`` with a representative node of its component as ``label``.

    Each pass gives every node the label with the lowest hash within a few hops, then contracts
    nodes with the same label, until no edges remain. Reseeding the hash in each pass shrinks even a
    long chain by a constant factor, so the number of passes is logarithmic in the graph size, and
    all but the first process only a fraction of the graph.
    """
    labels_by_pass = []
    while True:
        with remaining_graph as neighbours:
            labels = materialize(
                _propagate_labels(neighbours, seed=len(labels_by_pass))
            )
            edges, edge_count = materialize_with_metric(
                _contract_edges(neighbours, labels), F.count("*")
            )
        labels_by_pass.append(labels)
        if not edge_count:
            break
        remaining_graph = _build_edge_adjacency(edges)

    roots = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        root_lookup = roots.toDF("label", "root")
        joined = lookup_join(labels, root_lookup, "label", "left", spread_by="node_id")
        roots = joined.select("node_id", F.coalesce("root", "label").alias("label"))
    return materialize(roots) if labels_by_pass else roots


def _build_edge_adjacency(edges: DataFrame) -> AbstractContextManager[Adjacency]:
    nodes = edges.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node_id")
    ).distinct()
    return adjacency(
        nodes,
        edges,
        HotKeys.of(edges, *ENDPOINT_COLUMNS),
        estimate_num_partitions(edges),
    )


def _propagate_labels(neighbours: Adjacency, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return F.min_by(column, F.xxhash64(F.lit(seed), column)).alias("label")

    labels = neighbours.around_each_node(min_by_hash("neighbour"))
    for _ in range(_CONTRACTION_RADIUS - 1):
        labels = neighbours.send(labels).groupBy("node_id").agg(min_by_hash("label"))
    return labels


def _contract_edges(neighbours: Adjacency, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and parallel edges."""
    src_labels = labels.toDF("node_id", "src")
    dst_labels = labels.toDF("node_id", "dst")
    messages = neighbours.send(src_labels).where(F.col("sender") < F.col("node_id"))
    edges = lookup_join(
        messages, dst_labels, "node_id", spread_by="edge_id", hot=neighbours.hubs
    )
    return simplify_edges(edges)


def page_rank(
    graph: PropertyGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each node's number of distinct ``neighbours`` and its PageRank ``score``.

    The scores solve ``score = (1 - damping) + damping * sum(score / neighbours)``, summed over a
    node's neighbours. Iteration stops only when no residual exceeds ``tolerance * (1 - damping)``,
    which bounds the relative error of every score by ``tolerance``.

    On an undirected graph the system's eigenvalues are real and no larger than ``damping``, so
    Chebyshev acceleration applies. It needs about a third as many steps as plain iteration.
    """
    target_residual = tolerance * (1 - damping)
    log_convergence_rate = math.log(damping / (1 - math.sqrt(1 - damping**2)))
    weights = _chebyshev_weights(damping)
    num_steps = _STEPS_PER_PLAN
    checkpointer = IterationCheckpointer()
    with build_graph_adjacency(graph, simple=True) as neighbours:
        degrees, mean_degree = materialize_with_metric(
            neighbours.around_each_node(F.count("edge_id").alias("neighbours")),
            F.avg(F.nullifzero("neighbours")),
        )
        initial_rank = 1 - damping + damping * F.col("neighbours") / (mean_degree or 1)
        ranks = degrees.withColumns({"guess": initial_rank, "last_guess": initial_rank})
        while True:
            for weight in islice(weights, num_steps):
                ranks = _page_rank_step(neighbours, ranks, damping, weight)
            residual = F.abs(F.col("score") - F.col("last_guess"))
            ranks, max_residual = materialize_with_metric(
                ranks, F.max(residual), checkpointer.store
            )
            if max_residual is None or max_residual <= target_residual:
                return ranks.select("node_id", "neighbours", "score")
            num_steps = min(
                _STEPS_PER_PLAN,
                1
                + math.ceil(
                    math.log(max_residual / target_residual) / log_convergence_rate
                ),
            )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _page_rank_step(
    neighbours: Adjacency, ranks: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Compute ``score`` from the current estimates, then extrapolate the next by ``weight``."""
    aggregated = (
        neighbours.send(ranks.select("node_id", "neighbours", "guess", "last_guess"))
        .groupBy("node_id")
        .agg(
            F.expr("count(edge_id) AS neighbours"),
            F.expr("sum(if(edge_id IS NULL, 0, guess / neighbours)) AS inflow"),
            F.expr("sum(if(edge_id IS NULL, guess, 0)) AS last_guess"),
            F.expr("sum(if(edge_id IS NULL, last_guess, 0)) AS guess_before"),
        )
    )
    scored = aggregated.selectExpr(
        "*", f"{1 - damping}d + {damping}d * inflow AS score"
    )
    next_estimate = f"guess_before + {weight}d * (score - guess_before) AS guess"
    return scored.selectExpr(
        "node_id", "neighbours", "score", "last_guess", next_estimate
    )


def estimate_reach(graph: PropertyGraph, hops: int) -> DataFrame:
    """Estimate the node count within ``hops`` of each node, itself included, as ``reach_estimate``.

    Each neighbourhood is a HyperLogLog sketch, and each hop merges the sketches of neighbours.
    The cost therefore scales with the number of edges, not the number of reachable pairs.
    """
    if hops < 1:
        raise ValueError("the reach needs at least one hop")
    initial_sketch = singleton_sketch_agg(F.xxhash64("node_id")).alias("sketch")
    # After a node's first merge, its neighbours' sketches cover its own: skip the self-message.
    is_needed = ~is_self_message() | is_singleton_sketch("sketch")
    with build_graph_adjacency(graph, weight=_SKETCH_WEIGHT) as neighbours:
        sketches, checkpointer = (
            graph.node_ids().groupBy("node_id").agg(initial_sketch),
            IterationCheckpointer(),
        )
        for hop in range(1, hops + 1):
            sketches = merge_sketches(
                neighbours.send(sketches).where(is_needed), "node_id"
            )
            if hop % _STEPS_PER_PLAN == 0:
                sketches = checkpointer.store(sketches)
        estimate = estimate_cardinality("sketch").alias("reach_estimate")
        return materialize(sketches.select("node_id", estimate))
