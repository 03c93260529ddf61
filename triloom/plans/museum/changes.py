"""Write operations on the artist collection. Each overwrites it in a single commit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.conditions import Condition, Field
from triloom.documents.edits import (
    Edit,
    InsertDocuments,
    RemoveDocuments,
    ReplaceDocument,
    SetFields,
    apply_edits,
    patch_by_field,
    replace_by_field,
)
from triloom.documents.search import count_matching, find
from triloom.operators.changes import CHANGE_COLUMN, count_changes
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.museum.model import ARTISTS_FEED, LEADING_ARTIST, UNKNOWN_ARTIST
from triloom.plans.museum.searches import IS_AMERICAN
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.tables import read_table

_IS_UNKNOWN_ARTIST = Field("display_name").equals(UNKNOWN_ARTIST)
_IS_LEADING_ARTIST = Field("display_name").equals(LEADING_ARTIST)

CURATOR_EDITS = (
    InsertDocuments(
        [
            {"display_name": UNKNOWN_ARTIST, "nationality": "American"},
            {"display_name": LEADING_ARTIST, "nationality": "American"},
        ]
    ),
    ReplaceDocument(
        _IS_UNKNOWN_ARTIST, {"display_name": UNKNOWN_ARTIST, "constituent_id": 16000}
    ),
    SetFields(_IS_LEADING_ARTIST, {"residence": "Lundarith"}),
    RemoveDocuments(_IS_UNKNOWN_ARTIST),
    RemoveDocuments(_IS_LEADING_ARTIST & Field("residence").equals("Lundarith")),
)


def edit_artists(
    warehouse: Warehouse,
    edits: Sequence[Edit],
    batch: str,
    tracked_conditions: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Apply edits in order and return the counts after each edit. Idempotent per ``batch`` name."""
    result = apply_edits(warehouse.table("artists"), edits, tracked_conditions)
    actions = Replace("artists", result.documents), Replace(
        "artist_edits", result.steps
    )
    return warehouse.commit(*actions, change=f"edit-artists-{batch}")["artist_edits"]


def replace_artists(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the first artist document matching each incoming name.

    The replacement contains only the name and its latest ``constituent_id``.
    Returns the collection with a ``replaced`` flag.
    """
    replacements_df = ARTISTS_FEED.latest(
        landing_df, "display_name", "constituent_id", filled=False
    )
    merged_df = replace_by_field(
        warehouse.table("artists"), replacements_df, "display_name"
    )
    artists = warehouse.commit(Replace("artists", merged_df))["artists"]
    warehouse.report("replaced_artists", count_changes(artists, "updated"))
    return artists.withColumn("replaced", F.col(CHANGE_COLUMN).isNotNull()).drop(
        CHANGE_COLUMN
    )


def patch_residences(
    landing_df: DataFrame,
    warehouse: Warehouse,
    *,
    upsert: bool = False,
    multi: bool = True,
) -> DataFrame:
    """Update artists by name with the latest incoming ``residence`` and return the collection.

    If ``upsert`` is true, unmatched names are inserted as new artists. If ``multi`` is false, only
    the first artist matching each name is updated.
    """
    patches_df = ARTISTS_FEED.latest(
        landing_df, "display_name", "residence", filled=True
    )
    target_df = warehouse.table("artists")
    merged_df = patch_by_field(
        target_df, patches_df, "display_name", upsert=upsert, multi=multi
    )
    artists = warehouse.commit(Replace("artists", merged_df))["artists"]
    warehouse.report("patched_artists", count_changes(artists, "updated", "inserted"))
    return artists.drop(CHANGE_COLUMN)


def remove_artists(warehouse: Warehouse, condition: Condition) -> DataFrame:
    """Delete all artists matching ``condition`` and return the remaining artists."""
    original_df = warehouse.table("artists")
    remaining_df = warehouse.commit(Replace("artists", find(original_df, ~condition)))[
        "artists"
    ]
    warehouse.report(
        "removed_artists",
        count_matching(original_df, {"removed": condition}).first().asDict(),
    )
    return remaining_df


@query
def artists_edit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five edits to a copy of ``artists``; return affected and remaining counts per edit."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "artists_edit_sequence", "artists"
    )
    return edit_artists(
        warehouse, CURATOR_EDITS, "curator", {"american_docs": IS_AMERICAN}
    )


@query
def artists_replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of ``artists`` with one document fully replaced per incoming name."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "artists_replace_documents", "artists"
    )
    return replace_artists(read_table(spark, data_dir, "landing_lines"), warehouse)


@query
def artists_patch_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of ``artists`` with the incoming ``residence`` added to every name match."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "artists_patch_residence", "artists"
    )
    return patch_residences(read_table(spark, data_dir, "landing_lines"), warehouse)


@query
def artists_remove_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of ``artists`` after deleting American artists with no year of death."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "artists_remove_matching", "artists"
    )
    return remove_artists(warehouse, IS_AMERICAN & Field("end_date").equals(0))
