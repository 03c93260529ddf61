"""Ingestion of the museum's JSON files into document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.museum.model import ARTISTS_FEED, ARTWORKS_FEED
from triloom.sinks.loading import load_documents
from triloom.sinks.warehouse import Warehouse
from triloom.sources.tables import read_table


def load_artists(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append documents from new artist files to ``artists`` and return the collection."""
    return load_documents(landing_df, ARTISTS_FEED, warehouse)


def load_artworks(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append documents from new artwork files to ``artworks`` and return the collection."""
    return load_documents(landing_df, ARTWORKS_FEED, warehouse)


@query
def artists_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed JSON arrays of artists into a new collection and return the declared fields."""
    landing_df = read_table(spark, data_dir, "landing_lines")
    artists = load_artists(landing_df, Warehouse.fresh(spark, "artists_json_load"))
    return artists.select("line_id", "position", *ARTISTS_FEED.columns)


@query
def artworks_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed JSON arrays of artworks into a new collection and return the declared fields."""
    landing_df = read_table(spark, data_dir, "landing_lines")
    artworks = load_artworks(landing_df, Warehouse.fresh(spark, "artworks_json_load"))
    return artworks.select("line_id", "position", *ARTWORKS_FEED.columns)


@query
def artists_insert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of ``artists`` after appending incoming documents with schema evolution.

    New documents are identified by source line and array position, existing ones by ``doc_id``.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, "artists_insert_documents", "artists"
    )
    return load_artists(read_table(spark, data_dir, "landing_lines"), warehouse).select(
        F.coalesce("line_id", "doc_id").alias("origin_id"),
        F.zeroifnull("position").alias("position"),
        "constituent_id",
        "display_name",
        "nationality",
        "begin_date",
        "residence",
    )
