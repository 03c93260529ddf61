"""One-hop and two-hop pattern queries for movie credits and collaborators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.graph.model import PropertyGraph, label_set
from triloom.graph.patterns import Edge, Node, match_one_hop, match_two_hops
from triloom.plans.movies.model import (
    HUB_ACTOR,
    movie,
    read_movie_graph,
    person,
    has_title,
)


def get_filmographies(graph: PropertyGraph, name: str | None = None) -> DataFrame:
    """Return one row per acting credit, optionally filtered by the person's ``name``."""
    acted_in = Edge(direction="out", rel_type="ACTED_IN")
    return match_one_hop(
        graph, Node("person", person(name)), acted_in, Node("movie")
    ).select(
        "edge_id",
        "person_id",
        F.col("person_name").alias("name"),
        "movie_id",
        F.col("movie_title").alias("title"),
        F.col("movie_released").alias("released"),
    )


def find_directors(
    graph: PropertyGraph, title: str | None = None, rel_type: str | None = "DIRECTED"
) -> DataFrame:
    """Return the directors of each node with a title, optionally filtered by ``title``.

    Pass ``rel_type=None`` to match incoming edges of any type.
    """
    incoming_edge = Edge(direction="in", rel_type=rel_type)
    return match_one_hop(
        graph, Node("movie", has_title(title)), incoming_edge, Node("director")
    ).select(
        "edge_id",
        "movie_id",
        F.col("movie_title").alias("title"),
        "director_id",
        "director_name",
    )


def find_movie_people(
    graph: PropertyGraph, title: str | None = None, rel_type: str | None = None
) -> DataFrame:
    """Return people linked to each movie in either direction, optionally by title or edge type."""
    edge = Edge(rel_type=rel_type)
    return match_one_hop(
        graph, Node("movie", movie(title)), edge, Node("person", person())
    ).select(
        "edge_id",
        "movie_id",
        F.col("movie_title").alias("title"),
        "person_id",
        F.col("person_name").alias("name"),
        F.col("edge_rel_type").alias("rel_type"),
        F.col("edge_roles").alias("roles"),
    )


def find_coactors(graph: PropertyGraph, name: str | None = None) -> DataFrame:
    """Pair each acting credit with the others on its movie, optionally filtered by actor ``name``."""
    matches_df = match_two_hops(
        graph,
        Node("person", person(name)),
        Edge("edge", "out", "ACTED_IN"),
        Node("movie"),
        Edge("coactor_edge", "in", "ACTED_IN"),
        Node("coactor", person()),
        few_starts=name is not None,
    )
    return matches_df.select(
        "edge_id",
        "coactor_edge_id",
        "person_id",
        "coactor_id",
        F.col("coactor_name").alias("coactor"),
        "movie_id",
        F.col("movie_title").alias("title"),
    )


def find_colleagues(graph: PropertyGraph, name: str) -> DataFrame:
    """Return all person-movie-person paths from people called ``name``, over any edge types."""
    matches_df = match_two_hops(
        graph,
        Node("start", person(name)),
        Edge("first_edge"),
        Node("movie", movie()),
        Edge("second_edge"),
        Node("person", person()),
        few_starts=True,
    )
    return matches_df.select(
        "start_id",
        "first_edge_id",
        F.col("first_edge_rel_type").alias("first_type"),
        "movie_id",
        F.col("movie_title").alias("title"),
        "second_edge_id",
        F.col("second_edge_rel_type").alias("second_type"),
        "person_id",
        F.col("person_name").alias("name"),
    )


@query
def graph_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person's acting credits."""
    return get_filmographies(read_movie_graph(spark, data_dir))


@query
def graph_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directors of each title."""
    return find_directors(read_movie_graph(spark, data_dir))


@query
def graph_movie_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people linked to each movie, with the relationship type and any roles played."""
    return find_movie_people(read_movie_graph(spark, data_dir))


@query
def graph_coactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person's co-actors, once per shared movie."""
    return find_coactors(read_movie_graph(spark, data_dir))


@query
def graph_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people linked to the hub actor's movies, with their relationship types."""
    return find_colleagues(read_movie_graph(spark, data_dir), HUB_ACTOR)


@query
def actor_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub actor's acting credits, sorted by release year."""
    return get_filmographies(read_movie_graph(spark, data_dir), HUB_ACTOR).sort(
        F.asc_nulls_last("released")
    )


@query
def actor_coactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub actor's co-actors, once per shared movie, sorted by name."""
    return find_coactors(read_movie_graph(spark, data_dir), HUB_ACTOR).sort(
        F.asc_nulls_last("coactor")
    )


@query
def graph_edge_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by source labels, type and destination labels to help detect reversed edges."""
    matches_df = match_one_hop(
        read_movie_graph(spark, data_dir),
        Node("from"),
        Edge(direction="out"),
        Node("to"),
    )
    return matches_df.groupBy(
        label_set("from_labels").alias("src_labels"),
        F.col("edge_rel_type").alias("rel_type"),
        label_set("to_labels").alias("dst_labels"),
    ).agg(F.count("*").alias("edges"))
