"""Reload and delete operations for the movie graph in a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.graph.storage import (
    EDGES,
    NODES,
    delete_nodes,
    reload_graph,
    read_stored_graph,
)
from triloom.operators.rows import union_all
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.movies.model import movie, read_movie_graph
from triloom.sinks.warehouse import Warehouse


def _create_graph_warehouse(
    spark: SparkSession, data_dir: str, warehouse_name: str
) -> Warehouse:
    return create_seeded_warehouse(
        spark, data_dir, warehouse_name, **{NODES: "movie_nodes", EDGES: "movie_edges"}
    )


@query
def movie_graph_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stored graph with the exported graph and return loaded and rejected counts."""
    warehouse = _create_graph_warehouse(spark, data_dir, "movie_graph_reload")
    return reload_graph(read_movie_graph(spark, data_dir), warehouse)


@query
def graph_detach_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete pre-1990 movies from a copy of the graph and return the remaining nodes and edges."""
    warehouse = _create_graph_warehouse(spark, data_dir, "graph_detach_delete")
    delete_nodes(warehouse, movie() & (F.col("released") < 1990))
    graph = read_stored_graph(warehouse)
    nodes_df = graph.nodes.select(
        F.lit("node").alias("element"), F.col("node_id").alias("id")
    )
    edges_df = graph.edges.select(
        F.lit("edge").alias("element"), F.col("edge_id").alias("id"), "src", "dst"
    )
    return union_all([nodes_df, edges_df])
