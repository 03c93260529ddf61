"""Queries over the artist and artwork collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.conditions import MATCH_ALL, Field
from triloom.documents.search import count_matching, distinct_values, find
from triloom.operators.ordering import get_top_rows
from triloom.plans.museum.model import (
    FEATURED_ARTISTS,
    LEADING_ARTIST_ID,
    UNKNOWN_ARTIST,
)
from triloom.sources.tables import read_table

CREDIT_FIELDS = ("doc_id", "artist", "title", "classification")

IS_AMERICAN = Field("nationality").equals("American")
BY_LEADING_ARTIST = Field("constituent_ids").equals(LEADING_ARTIST_ID)


@query
def artists_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return American artists, excluding the external identifier fields."""
    return find(
        read_table(spark, data_dir, "artists"),
        IS_AMERICAN,
        exclude=["wiki_qid", "ulan"],
    )


@query
def artists_by_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists born between 1700 and 1800 who died between 1800 and 1900."""
    return find(
        read_table(spark, data_dir, "artists"),
        Field("begin_date").between(1700, 1800) & Field("end_date").between(1800, 1900),
        include=["doc_id", "display_name", "nationality", "begin_date", "end_date"],
    )


@query
def artists_gender_or_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists whose gender is male, female or missing.

    The projection includes ``title``, which no artist document contains.
    """
    gender = Field("gender")
    return find(
        read_table(spark, data_dir, "artists"),
        gender.equals("Male") | gender.equals("Female") | gender.equals(None),
        include=["doc_id", "gender", "display_name", "title"],
    )


@query
def artists_by_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full documents whose name matches a featured artist or ``UNKNOWN_ARTIST``."""
    name_filter = Field("display_name").is_in([*FEATURED_ARTISTS, UNKNOWN_ARTIST])
    return find(read_table(spark, data_dir, "artists"), name_filter)


@query
def artist_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, male and female artist document counts."""
    conditions = {
        "all_artists": MATCH_ALL,
        "male_artists": Field("gender").equals("Male"),
        "female_artists": Field("gender").equals("Female"),
    }
    return count_matching(read_table(spark, data_dir, "artists"), conditions)


@query
def artist_distinct_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct genders for all artists, Indian artists and American artists born in 1990."""
    conditions = {
        "all": MATCH_ALL,
        "indian": Field("nationality").equals("Indian"),
        "american_1990": IS_AMERICAN & Field("begin_date").equals(1990),
    }
    return distinct_values(read_table(spark, data_dir, "artists"), "gender", conditions)


@query
def artworks_by_constituent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artworks whose credits include the leading artist's ID."""
    artworks = read_table(spark, data_dir, "artworks")
    return find(artworks, BY_LEADING_ARTIST, include=[*CREDIT_FIELDS, "date_text"])


@query
def artist_latest_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading artist's top three prints, sorted by ``date_text`` descending."""
    prints_df = find(
        read_table(spark, data_dir, "artworks"),
        BY_LEADING_ARTIST & Field("classification").equals("Print"),
        include=["doc_id", "constituent_ids", "classification", "title", "date_text"],
    )
    return get_top_rows(prints_df, 3, F.desc_nulls_last("date_text"), "doc_id")


@query
def artworks_by_any_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artworks credited to at least one of the featured artists."""
    artist_filter = Field("artist").is_in(FEATURED_ARTISTS)
    return find(
        read_table(spark, data_dir, "artworks"), artist_filter, include=CREDIT_FIELDS
    )


@query
def artworks_by_all_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artworks credited to all of the featured artists."""
    artist_filter = Field("artist").holds_all(FEATURED_ARTISTS)
    return find(
        read_table(spark, data_dir, "artworks"), artist_filter, include=CREDIT_FIELDS
    )


@query
def artworks_by_other_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artworks credited to none of the featured artists, including uncredited works."""
    artist_filter = Field("artist").is_not_in(FEATURED_ARTISTS)
    return find(
        read_table(spark, data_dir, "artworks"), artist_filter, include=CREDIT_FIELDS
    )


@query
def repeated_artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate artworks that differ only in ``doc_id``, e.g. after a repeated insert."""
    artworks = read_table(spark, data_dir, "artworks")
    return (
        artworks.groupBy(*artworks.drop("doc_id").columns)
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_doc_id", "title", "copies")
    )
