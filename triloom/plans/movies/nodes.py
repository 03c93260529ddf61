"""Scans of the movie graph's nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.ordering import get_top_rows
from triloom.plans.movies.model import movie, read_movie_graph


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_movie_graph(spark, data_dir)
        .nodes.where(movie())
        .select("node_id", "title", "released")
    )


@query
def graph_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes by label set."""
    return read_movie_graph(spark, data_dir).label_counts()


@query
def movies_released_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies released from 1990 to 2000 inclusive, sorted by release year."""
    return (
        _read_movies(spark, data_dir)
        .where(F.col("released").between(1990, 2000))
        .orderBy("released")
    )


@query
def earliest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest movies by release year."""
    return get_top_rows(
        _read_movies(spark, data_dir), 10, F.asc_nulls_last("released"), "node_id"
    )
