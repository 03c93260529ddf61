"""Warehouse storage for a graph. Nodes and edges are always updated in a single commit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.graph.model import PropertyGraph
from triloom.operators.rows import build_count_table, union_all
from triloom.scratch import cached
from triloom.sinks.warehouse import Action, Replace, Warehouse

NODES = "nodes"
EDGES = "edges"
REJECTED_EDGES = "rejected_edges"


def read_stored_graph(warehouse: Warehouse) -> PropertyGraph:
    return PropertyGraph(warehouse.table(NODES), warehouse.table(EDGES))


def store_graph(
    graph: PropertyGraph, warehouse: Warehouse, *extra_actions: Action
) -> PropertyGraph:
    """Write a graph, overwriting any existing one, and read it back from the warehouse."""
    warehouse.commit(
        Replace(NODES, graph.nodes), Replace(EDGES, graph.edges), *extra_actions
    )
    return read_stored_graph(warehouse)


def reload_graph(export: PropertyGraph, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored graph with an export, quarantining dangling edges.

    Returns ``loaded_rows`` and ``rejected_rows`` for the nodes and for each edge type.
    """
    with cached(export.judged_edges()) as edges:
        valid_graph = PropertyGraph(
            export.nodes, edges.where(F.col("reason").isNull()).drop("reason")
        )
        quarantine = Replace(REJECTED_EDGES, edges.dropna(subset="reason"))
        graph = store_graph(valid_graph, warehouse, quarantine)
    node_counts = graph.nodes.agg(
        F.lit("node").alias("element"),
        F.count("*").alias("loaded_rows"),
        F.lit(0).alias("rejected_rows"),
    )
    edge_counts = (
        union_all([graph.edges, warehouse.table(REJECTED_EDGES)])
        .groupBy(F.lit("edge").alias("element"), "rel_type")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
        )
    )
    return union_all([edge_counts, node_counts])


def delete_nodes(
    warehouse: Warehouse, condition: Column | None = None
) -> dict[str, int]:
    """Delete the matching stored nodes (all by default) and their edges, and report the counts."""
    old = read_stored_graph(warehouse)
    new = store_graph(old.detach_delete(condition), warehouse)
    counts = build_count_table(
        "figure",
        {
            "removed_nodes": {"old": old.nodes, "new": new.nodes},
            "removed_edges": {"old": old.edges, "new": new.edges},
        },
    )
    removed_counts = counts.select("figure", F.col("old") - F.col("new"))
    return warehouse.report("deleted_nodes", dict(removed_counts.collect()))
