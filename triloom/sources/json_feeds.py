"""JSON feeds in which each file contains one array of documents with varying schemas."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.json import (
    SAFE_NESTING_DEPTH,
    parse_json_array,
    json_members,
    json_value,
)
from triloom.functions.logic import first_matching_case
from triloom.operators.keyed import get_latest_per_key
from triloom.operators.rows import with_column_no_pushdown
from triloom.scratch import materialize
from triloom.session import configured

WRITE_ORDER = ("written_at", "line_id", "position")
# Maximum JSON nesting depth. When raising it, increase the executor stack size by 2 KB per level.
MAX_NESTING_SETTING = "spark.triloom.json.maxNesting"

_LOSSLESS_VARIANT_SETTINGS = {
    # If an object has duplicate keys, the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would store a field's integers as decimals if any of its values is fractional.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}


@contextmanager
def array_elements(landing_df: DataFrame, *feed_names: str) -> Iterator[DataFrame]:
    """Explode the JSON files of the given feeds into one row per array element.

    ``document`` is the element as a variant and ``position`` is its 1-based index. ``reason`` is
    set for non-object elements. A file with no elements yields one row with a null position; if it
    is not a valid JSON array, that row also has a reason and the raw text in ``broken_text``.

    Variant parsing and storage depend on session settings, so any action that reads or writes the
    elements must run inside the ``with`` block.
    """
    files_df = landing_df.where(F.col("feed").isin(*feed_names))
    max_depth = int(
        landing_df.sparkSession.conf.get(MAX_NESTING_SETTING, str(SAFE_NESTING_DEPTH))
    )
    source_cols = ["line_id", "feed", "file_name", "written_at"]
    malformed_text = F.when(F.col("elements").isNull(), F.col("line")).alias(
        "broken_text"
    )
    elements_df = (
        with_column_no_pushdown(
            files_df, "elements", parse_json_array(F.col("line"), max_depth)
        )
        .select(*source_cols, "elements", malformed_text)
        .select(
            *source_cols,
            "broken_text",
            F.posexplode_outer("elements").alias("index", "document")
        )
    )
    reason = first_matching_case(
        {
            "not_a_json_array": F.col("broken_text").isNotNull(),
            "not_an_object": F.col("index").isNotNull()
            & json_members(F.col("document")).isNull(),
        }
    )
    position = (F.col("index") + 1).alias("position")
    with configured(landing_df.sparkSession, _LOSSLESS_VARIANT_SETTINGS):
        yield elements_df.select(
            *source_cols, position, "document", "broken_text", reason.alias("reason")
        )


def select_documents(elements_df: DataFrame) -> DataFrame:
    """Return the elements that are JSON objects."""
    return elements_df.where(F.col("position").isNotNull() & F.col("reason").isNull())


def select_rejected_elements(elements_df: DataFrame) -> DataFrame:
    """Return malformed files and non-object elements, with their text."""
    text = F.coalesce("broken_text", F.to_json("document")).alias("text")
    rejected_df = elements_df.where(F.col("reason").isNotNull())
    return rejected_df.select("feed", "file_name", "position", text, "reason")


@dataclass(frozen=True)
class JsonFeed:
    """The schema of a JSON feed. ``columns`` maps each column to its JSON field and data type."""

    name: str
    columns: Mapping[str, tuple[str, str]]

    def with_columns(self, documents_df: DataFrame) -> DataFrame:
        """Add the declared columns. Missing fields and type mismatches yield null."""
        fields = json_members(F.col("document"))
        return documents_df.withColumns(
            {
                name: json_value(F.try_element_at(fields, F.lit(field_name)), data_type)
                for name, (field_name, data_type) in self.columns.items()
            }
        )

    def latest(
        self, landing_df: DataFrame, key: str, value: str, *, filled: bool
    ) -> DataFrame:
        """Return ``value`` from the most recently written document for each non-null ``key``.

        If ``filled`` is set, documents with a null ``value`` are ignored.
        """
        with array_elements(landing_df, self.name) as elements_df:
            documents_df = self.with_columns(select_documents(elements_df))
            valid_df = documents_df.dropna(subset=[key, value] if filled else [key])
            latest_df = get_latest_per_key(
                valid_df.select(key, value, *WRITE_ORDER), key, WRITE_ORDER
            )
            return materialize(latest_df.select(key, value))
