"""Tests for document filter conditions, edits and child collections."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from triloom.documents.conditions import Field
from triloom.documents.edits import (
    InsertDocuments,
    RemoveDocuments,
    ReplaceDocument,
    SetFields,
    apply_edits,
    patch_by_field,
    replace_by_field,
)
from triloom.documents.nesting import Collection, search_children
from triloom.documents.search import distinct_values, find

TAGS, NAME = Field("tags"), Field("name")


@pytest.fixture
def tagged(table):
    tags = [["a", "b", "c"], ["a", "a"], ["c"], ["c", None], [], None]
    return table("doc_id int, tags array<string>", *enumerate(tags))


@pytest.fixture
def people(table):
    rows = [(5, "Mo", 1950), (2, "Mo", 1960), (3, None, 0)]
    return table("doc_id bigint, name string, born int", *rows)


@pytest.mark.parametrize(
    ("condition", "ids"),
    [
        (TAGS.equals("c"), [0, 2, 3]),
        (TAGS.is_in(["a", "b"]), [0, 1]),
        (TAGS.holds_all(["a", "b"]), [0]),
        (TAGS.is_not_in(["a", "b"]), [2, 3, 4, 5]),
        (TAGS.equals(None), [3, 5]),
        (TAGS.is_in([]) | TAGS.holds_all([]), []),
        ((TAGS > "b") & (TAGS <= "a"), [0]),
        (Field("absent").equals(None), [0, 1, 2, 3, 4, 5]),
        (Field("absent").between(1, 2), []),
    ],
)
def test_find_filters_by_condition(tagged, condition, ids):
    assert sorted(row.doc_id for row in find(tagged, condition).collect()) == ids


def test_find_handles_special_characters_and_missing_fields(table):
    df = table("`Wiki QID` string, `a.b` int", ("Q1", 1))
    assert find(df, Field("a.b").equals(1), include=["a.b", "title"]).collect() == [
        (1,)
    ]
    assert find(df, exclude=["Wiki QID", "title"]).columns == ["a.b"]


def test_distinct_values_explodes_arrays(tagged):
    values_df = distinct_values(tagged, "tags", {"with_a": TAGS.equals("a")})
    assert_same_rows(values_df.select("tags"), [["a"], ["b"], ["c"]])


def test_edits_are_applied_sequentially(people):
    result = apply_edits(
        people,
        [
            ReplaceDocument(NAME.equals("Mo"), {"name": "Jo"}),
            ReplaceDocument(NAME.equals("nobody"), {"name": "never"}),
            InsertDocuments([{"name": "Jo", "tags": ["new"]}]),
            SetFields(NAME.equals("Jo"), {"town": "North"}, multi=False),
            SetFields(
                NAME.equals("Al") & (Field("born") > 0), {"town": "South"}, upsert=True
            ),
            RemoveDocuments(Field("born") > 1000),
        ],
    )
    assert_same_rows(
        result.documents,
        [
            (2, "Jo", None, None, "North"),
            (3, None, 0, None, None),
            (6, "Jo", None, ["new"], None),
            (7, "Al", None, None, "South"),
        ],
    )
    expected_steps = [(1, 1, 3), (2, 0, 3), (3, 1, 4), (4, 1, 4), (5, 1, 5), (6, 1, 4)]
    assert_same_rows(result.steps, expected_steps)


def test_apply_edits_handles_many_edits(people):
    edits = [
        SetFields(Field("born").equals(year), {"born": year + 1}) for year in range(20)
    ]
    assert_same_rows(
        apply_edits(people, edits).documents.select("born"), [[1950], [1960], [20]]
    )


@pytest.mark.parametrize(
    ("flags", "towns"),
    [
        ({}, {2: "North", 3: None, 5: "North"}),
        ({"multi": False}, {2: "North", 3: None, 5: None}),
        ({"upsert": True}, {2: "North", 3: None, 5: "North", 6: "South"}),
    ],
)
def test_patch_respects_multi_and_upsert_flags(people, table, flags, towns):
    patches_df = table("name string, town string", ("Mo", "North"), ("Al", "South"))
    patched_df = patch_by_field(people, patches_df, "name", **flags)
    assert_same_rows(patched_df.select("doc_id", "town"), towns.items())


def test_collection_store_is_idempotent(table, warehouse):
    children = {"classes": table("id string, cno string", ("a", "C2"), ("a", "C1"))}
    collection = Collection("student", "id", table("id string", ["a"], ["b"]), children)
    collection.store(warehouse)
    stored = collection.store(warehouse)
    assert_same_rows(stored.nested(), [("a", [["C1"], ["C2"]]), ("b", [])])
    assert_same_rows(stored.walk("classes"), [("a", "C1"), ("a", "C2"), ("b", None)])
    assert_same_rows(stored.children_of("b", "classes"), [])


def test_search_children_unions_different_schemas(table):
    parents_df = table("id string", ["a"])
    grades_df = table("id string, grade string", ("a", "B"))
    rooms_df = table("id string, room int", ("a", 7))
    collections = [
        Collection("graded", "id", parents_df, {"classes": grades_df}),
        Collection("plain", "id", parents_df, {"classes": rooms_df}),
        Collection("childless", "id", parents_df, {}),
    ]
    matches_df = search_children(collections, "classes", Field("grade").equals(None))
    assert_same_rows(matches_df, [("plain", "a", None, 7)])


@pytest.fixture(params=["set", "replace", "insert", "patch", "replace_in_bulk"])
def edit_with(request, people, spark):
    """``edit_with(fields)`` writes one document and returns the updated DataFrame and doc ID."""

    def apply_edit(fields: dict):
        condition = Field("born").equals(1960)
        single_doc_edits = {
            "set": SetFields(condition, fields),
            "replace": ReplaceDocument(condition, fields),
            "insert": InsertDocuments([fields]),
        }
        if request.param in single_doc_edits:
            edited_df = apply_edits(people, [single_doc_edits[request.param]]).documents
            return edited_df, 6 if request.param == "insert" else 2
        columns = (
            F.lit(value).alias(name) for name, value in {"born": 1960, **fields}.items()
        )
        bulk_edit = patch_by_field if request.param == "patch" else replace_by_field
        return (
            bulk_edit(people, spark.range(1).select(*columns), "born").drop("_change"),
            2,
        )

    return apply_edit


def test_case_insensitive_field_edit_leaves_other_documents_unchanged(
    people, edit_with
):
    edited_df, doc_id = edit_with({"NAME": "Jo"})
    assert edited_df.dtypes == people.dtypes
    is_edited = F.col("doc_id") == doc_id
    assert_same_rows(edited_df.where(is_edited).select("name"), [["Jo"]])
    assert_same_rows(edited_df.where(~is_edited), people.where(~is_edited))


def test_edits_reject_type_and_doc_id_changes(edit_with):
    with pytest.raises(TypeError, match="name holds string"):
        edit_with({"Name": 5})
    with pytest.raises(ValueError, match="doc_id"):
        edit_with({"DOC_ID": 3})
