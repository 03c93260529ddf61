"""Inserts, updates and deletes on a collection keyed by a unique, numeric ``doc_id``.

Individual edits are declared in code and applied in order. Bulk edits come from a table and are
applied with a single join. Both flag the affected documents in the ``_change`` column.

Unmatched documents are never modified. Field names are case-insensitive, and values that are
incompatible with a field's stored type are rejected before anything is written.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.documents.conditions import Condition
from triloom.functions.logic import column, holds
from triloom.operators.changes import CHANGE_COLUMN, update_where
from triloom.operators.ordering import add_global_rank
from triloom.operators.rows import align_to_stored_schema, union_all
from triloom.operators.skew import lookup_join
from triloom.scratch import materialize

DOC_ID = "doc_id"

_EDITS_PER_PLAN = 8


class Edit(Protocol):
    def mark(self, documents: DataFrame) -> DataFrame:
        """Return the edited collection, with deleted documents retained and flagged ``removed``."""


@dataclass(frozen=True)
class InsertDocuments:
    """Insert documents with IDs above the current maximum, adding any new fields to the schema."""

    documents: Sequence[Mapping[str, Any]]

    def mark(self, documents: DataFrame) -> DataFrame:
        single_row_df = documents.sparkSession.range(1, numPartitions=1).drop("id")
        insert_dfs = [
            single_row_df.withColumns(
                {
                    **_to_literals(fields),
                    DOC_ID: F.lit(doc_id),
                    CHANGE_COLUMN: F.lit("inserted"),
                }
            )
            for doc_id, fields in enumerate(
                self.documents, start=get_next_id(documents)
            )
        ]
        marked_df = documents.withColumn(CHANGE_COLUMN, F.lit(None).cast("string"))
        for insert_df in insert_dfs:
            marked_df = union_all(
                [marked_df, align_to_stored_schema(insert_df, marked_df.schema)]
            )
        return marked_df


@dataclass(frozen=True)
class ReplaceDocument:
    """Replace the matching document with the lowest ID, keeping its ID and nulling omitted fields."""

    where: Condition
    document: Mapping[str, Any]

    def mark(self, documents: DataFrame) -> DataFrame:
        fields = {
            **_null_other_fields(documents, self.document),
            **_to_literals(self.document),
        }
        return update_where(documents, _is_first_match(documents, self.where), fields)


@dataclass(frozen=True)
class SetFields:
    """Set new or existing fields on matching documents, leaving other fields unchanged.

    Without ``multi``, only the match with the lowest ID is updated. With ``upsert``, if nothing
    matches, a document built from ``fields`` and the condition's equality predicates is inserted.
    """

    where: Condition
    fields: Mapping[str, Any]
    upsert: bool = False
    multi: bool = True

    def mark(self, documents: DataFrame) -> DataFrame:
        is_match = self.where.on(documents)
        if self.upsert and documents.where(is_match).isEmpty():
            return InsertDocuments([{**self.where.equalities, **self.fields}]).mark(
                documents
            )
        should_update = (
            is_match if self.multi else _is_first_match(documents, self.where)
        )
        return update_where(documents, should_update, _to_literals(self.fields))


@dataclass(frozen=True)
class RemoveDocuments:
    """Remove every matching document."""

    where: Condition

    def mark(self, documents: DataFrame) -> DataFrame:
        return documents.withColumn(
            CHANGE_COLUMN, F.when(self.where.on(documents), "removed")
        )


class EditResult(NamedTuple):
    documents: DataFrame
    steps: DataFrame


def apply_edits(
    documents: DataFrame,
    edits: Sequence[Edit],
    metrics: Mapping[str, Condition] | None = None,
) -> EditResult:
    """Apply edits sequentially and return the final collection with per-step counts.

    ``steps`` has one row per edit: a 1-based ``step``, ``affected_docs``, ``total_docs`` after the
    edit, and how many of those match each condition in ``metrics``. Edits are projections and
    filters, so several are batched into a single rewrite of the collection.
    """
    if not edits:
        raise ValueError("there is no edit to apply")
    is_retained = ~holds(F.col(CHANGE_COLUMN) == "removed")
    step_dfs = []
    for step, edit in enumerate(edits, start=1):
        if step % _EDITS_PER_PLAN == 0:
            documents = materialize(documents)
        marked_df = edit.mark(documents)
        metric_exprs = [
            F.count_if(is_retained & condition.on(marked_df)).alias(name)
            for name, condition in (metrics or {}).items()
        ]
        counts_df = marked_df.agg(
            F.count(CHANGE_COLUMN).alias("affected_docs"),
            F.count_if(is_retained).alias("total_docs"),
            *metric_exprs,
        )
        step_dfs.append(counts_df.select(F.lit(step).alias("step"), "*"))
        documents = marked_df.where(is_retained).drop(CHANGE_COLUMN)
    return EditResult(documents, union_all(step_dfs))


def replace_by_field(
    documents: DataFrame, replacements: DataFrame, on: str
) -> DataFrame:
    """For each replacement, overwrite the lowest-ID document with the same join key ``on``.

    ``replacements`` must be unique by ``on``. Fields missing from it are set to null.
    """
    patches = replacements.withColumns(
        _null_other_fields(documents, replacements.columns)
    )
    return patch_by_field(documents, patches, on, multi=False)


def patch_by_field(
    documents: DataFrame,
    patches: DataFrame,
    on: str,
    *,
    upsert: bool = False,
    multi: bool = True,
) -> DataFrame:
    """Set each patch's fields on the documents with the same join key ``on``.

    ``patches`` must be unique by ``on``. See ``SetFields`` for ``upsert`` and ``multi``.
    """
    patches = align_to_stored_schema(patches, documents.schema)
    fields = _validate_settable_fields(
        name for name in patches.columns if name.lower() != on.lower()
    )
    patch_structs_df = patches.select(
        on, F.struct(*map(column, fields)).alias("_patch")
    )
    min_ids_df = documents.groupBy(on).agg(F.min(DOC_ID).alias(DOC_ID))
    if multi:
        joined_df = lookup_join(
            documents, patch_structs_df, on, "left", spread_by=DOC_ID
        )
    else:
        joined_df = documents.join(
            min_ids_df.join(patch_structs_df, on).drop(on), DOC_ID, "left"
        )
    patch = F.col("_patch")
    joined_df = joined_df.select(*map(column, documents.columns), patch)
    marked_df = update_where(
        joined_df, patch.isNotNull(), {name: patch[name] for name in fields}
    )
    if upsert:
        unmatched_df = add_global_rank(
            patches.join(min_ids_df, on, "anti"), on, name=DOC_ID
        )
        new_ids = F.col(DOC_ID) + (get_next_id(documents) - 1)
        inserted_df = unmatched_df.withColumns(
            {DOC_ID: new_ids, CHANGE_COLUMN: F.lit("inserted")}
        )
        marked_df = union_all([marked_df, inserted_df])
    return marked_df.drop("_patch")


def get_next_id(documents: DataFrame) -> int:
    """Return the maximum document ID plus one, or 1 for an empty collection."""
    return (documents.agg(F.max(DOC_ID)).first()[0] or 0) + 1


def _is_first_match(documents: DataFrame, condition: Condition) -> Column:
    min_id = documents.where(condition.on(documents)).agg(F.min(DOC_ID)).first()[0]
    return F.col(DOC_ID) == F.lit(min_id)


def _to_literals(values: Mapping[str, Any]) -> dict[str, Column]:
    return {name: F.lit(values[name]) for name in _validate_settable_fields(values)}


def _null_other_fields(
    documents: DataFrame, provided_fields: Iterable[str]
) -> dict[str, Column]:
    """Map every field except the ID and ``provided_fields`` to a null literal."""
    preserved_fields = {DOC_ID, *(name.lower() for name in provided_fields)}
    return {
        name: F.lit(None)
        for name in documents.columns
        if name.lower() not in preserved_fields
    }


def _validate_settable_fields(names: Iterable[str]) -> list[str]:
    names = list(names)
    if DOC_ID in map(str.lower, names):
        raise ValueError(f"{DOC_ID} is given by the collection and cannot be set")
    return names
