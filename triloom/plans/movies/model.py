"""Movie graph reader and node predicates."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from triloom.graph.model import PropertyGraph, has_label
from triloom.sources.tables import read_tables

# Reference nodes for the named queries: a prolific actor and an actor many hops away.
HUB_ACTOR = "Brannoc Teviller"
DISTANT_ACTOR = "Sunnavi Qeldrath"


def read_movie_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return PropertyGraph(
        *read_tables(spark, data_dir, "movie_nodes", "movie_edges").values()
    )


def person(name: str | None = None) -> Column:
    """Match ``Person`` nodes, optionally filtered by ``name``."""
    return (
        has_label("Person")
        if name is None
        else has_label("Person") & (F.col("name") == name)
    )


def movie(title: str | None = None) -> Column:
    """Match ``Movie`` nodes, optionally filtered by ``title``."""
    return (
        has_label("Movie") if title is None else has_label("Movie") & has_title(title)
    )


def has_title(title: str | None = None) -> Column:
    """Match nodes with the given title (any non-null title by default), regardless of label."""
    return F.col("title").isNotNull() if title is None else F.col("title") == title
