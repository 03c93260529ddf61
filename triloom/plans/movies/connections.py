"""Movie graph connectivity: reachability, shortest paths, components and centrality."""

from pyspark.sql import DataFrame, SparkSession

from triloom.catalog import query
from triloom.graph.measures import connected_components, page_rank, estimate_reach
from triloom.graph.traversal import (
    compute_distances,
    find_reachable_nodes,
    shortest_path,
)
from triloom.plans.movies.model import (
    DISTANT_ACTOR,
    HUB_ACTOR,
    read_movie_graph,
    person,
)

NEARBY_HOPS = 4


@query
def graph_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people and movies within four hops of the hub actor."""
    graph = read_movie_graph(spark, data_dir)
    reachable_df = find_reachable_nodes(graph, person(HUB_ACTOR), NEARBY_HOPS)
    return graph.nodes.join(reachable_df, "node_id", "semi").select(
        "node_id", "name", "title"
    )


@query
def graph_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shortest path from the hub actor to the distant actor."""
    graph = read_movie_graph(spark, data_dir)
    path_df = shortest_path(graph, person(HUB_ACTOR), person(DISTANT_ACTOR))
    path_nodes_df = path_df.join(graph.nodes, "node_id")
    return path_nodes_df.select("step", "node_id", "edge_id", "name", "title").orderBy(
        "step"
    )


@query
def graph_separation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance from the hub actor, or null if it is unreachable."""
    return compute_distances(read_movie_graph(spark, data_dir), person(HUB_ACTOR))


@query
def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component, identified by minimum node ID, and its size."""
    return connected_components(read_movie_graph(spark, data_dir))


@query
def graph_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank to within 1% to identify hubs to start traversals from."""
    return page_rank(read_movie_graph(spark, data_dir))


@query
def approx_reach_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes within four hops of each node."""
    return estimate_reach(read_movie_graph(spark, data_dir), NEARBY_HOPS)
