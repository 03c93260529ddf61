"""Joins between artworks and artists on the artworks' credit arrays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.logic import first_matching_case
from triloom.operators.keyed import lookup_by_key
from triloom.operators.overlap import compute_union_sizes
from triloom.operators.skew import HotKeys, lookup_join
from triloom.scratch import materialize
from triloom.sources.tables import read_tables


def build_catalogue(artists: DataFrame, artworks: DataFrame) -> DataFrame:
    """Return each artist's ``works`` and ``collaborators`` counts and artwork classifications."""
    artist_stats_df = (
        artworks.select(
            F.explode(_distinct_artist_ids()).alias("constituent_id"), "classification"
        )
        .groupBy("constituent_id", "classification")
        .count()
        .groupBy("constituent_id")
        .agg(
            F.sum("count").alias("works"),
            F.sort_array(F.collect_list("classification")).alias("classifications"),
        )
        .join(_count_collaborators(artworks), "constituent_id", "left")
    )
    return lookup_join(
        artists, artist_stats_df, "constituent_id", "left", spread_by="doc_id"
    ).select(
        "doc_id",
        "constituent_id",
        "display_name",
        F.zeroifnull("works").alias("works"),
        F.zeroifnull("collaborators").alias("collaborators"),
        F.coalesce("classifications", F.array()).alias("classifications"),
    )


def _distinct_artist_ids() -> Column:
    return F.sort_array(F.array_distinct(F.array_compact("constituent_ids")))


def _count_collaborators(artworks: DataFrame) -> DataFrame:
    """Count each artist's distinct collaborators, deduplicating works by the same team first."""
    teams_df = (
        artworks.where(F.size("constituent_ids") > 1)
        .groupBy(_distinct_artist_ids().alias("team"))
        .agg(F.min("doc_id").alias("set_id"))
    )
    members_df = materialize(
        teams_df.select("set_id", F.explode("team").alias("member"))
    )
    union_sizes_df = compute_union_sizes(
        members_df.withColumnRenamed("member", "owner"), members_df
    )
    collaborator_count = (F.col("distinct_members") - 1).alias("collaborators")
    return union_sizes_df.select(
        F.col("owner").alias("constituent_id"), collaborator_count
    )


def find_invalid_credits(artists: DataFrame, artworks: DataFrame) -> DataFrame:
    """Return credits with a null or unknown artist ID, or a name that does not match that ID."""
    id_name_pairs = F.arrays_zip(
        F.coalesce("constituent_ids", F.array()).alias("constituent_id"),
        F.coalesce("artist", F.array()).alias("credited_name"),
    )
    credits_df = artworks.select(
        "doc_id", F.posexplode(id_name_pairs).alias("index", "credit")
    ).select("doc_id", (F.col("index") + 1).alias("position"), "credit.*")
    id_column = "constituent_id"
    join_keys = ["constituent_id", "credited_name"]
    hot_keys = HotKeys.of(credits_df, id_column, join_keys)
    credit_key = ["doc_id", "position"]
    artist_names_df = artists.select(
        id_column, F.col("display_name").alias("credited_name")
    ).distinct()
    unmatched_df = lookup_join(
        credits_df,
        artist_names_df,
        join_keys,
        "anti",
        spread_by=credit_key,
        hot=hot_keys,
    )
    artist_ids_df = artists.select(id_column).distinct()
    flagged_df = lookup_by_key(
        unmatched_df,
        artist_ids_df,
        id_column,
        "known",
        spread_by=credit_key,
        hot=hot_keys,
    )
    failure_reason = first_matching_case(
        {"no_id": F.col(id_column).isNull(), "unknown_id": ~F.col("known")},
        otherwise="name_differs",
    )
    return flagged_df.select(*credit_key, *join_keys, failure_reason.alias("problem"))


@query
def artist_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artwork count, collaborator count and classifications for each artist."""
    return build_catalogue(**read_tables(spark, data_dir, "artists", "artworks"))


@query
def artwork_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artwork credits that do not match the artist collection, with the failure reason."""
    return find_invalid_credits(**read_tables(spark, data_dir, "artists", "artworks"))
