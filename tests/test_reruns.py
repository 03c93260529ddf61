"""Test that jobs produce the same tables and reports after restarts, reruns or out-of-order files.

The input files are synthetic test data.
"""

import json
from datetime import datetime
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from tests.deliveries import make_landing_df
from triloom.documents.conditions import Field
from triloom.plans.app_store import changes as store_changes
from triloom.plans.app_store.loads import bulk_load
from triloom.plans.college import loads, normalise, updates
from triloom.plans.college.document_store import load_document_store
from triloom.plans.college.history import update_history
from triloom.plans.museum import changes as museum_changes
from triloom.sinks.warehouse import Replace

COLLEGE_FILES = {
    "student": ["sid,fname,lname,dob,status", "s1,Ann,Lee,,CUR", "s1,Ann,Lee,,GRD"],
    "class": [
        "sid,cno,cname,credits,grade",
        "s1,C1,Logic,3,A",
        "s2,C1,Old,3,",
        "s1,C2,Art,4,B",
    ],
    "instructor": ["tid,name,dept", "t1,Mo Ray,Arts"],
    "teaches": ["tid,cno", "t1,C1", "t9,C1"],
}


def read_latest_report(warehouse, name: str) -> dict:
    return json.loads(
        max(Path(warehouse.root, "reports").glob(f"{name}-*.json")).read_text()
    )


@pytest.fixture
def restarted(warehouse, stopping):
    """Return a function that interrupts a job just after its nth commit, then reruns it."""

    def run_with_restart(job, commit: int = 1):
        with stopping(commit, after=True):
            job()
        warehouse.refresh()
        return job()

    return run_with_restart


@pytest.mark.parametrize("days", [[1, 2], [2, 1]], ids=["older_first", "newer_first"])
def test_student_merge_is_independent_of_file_order(
    spark, table, warehouse, restarted, days
):
    files = {
        1: ["header", "s1,Old,,,GRD", "s2,Only,,,CUR"],
        2: ["header", "s1,New,,,CUR", "s3,Same,,,"],
    }
    existing_rows = [
        ("s1", "Stored", "Lee", None, None),
        ("s3", "Same", None, None, None),
    ]
    schema = "sid string, fname string, lname string, dob string, status string"
    warehouse.commit(Replace(updates.STUDENT_DOCUMENTS, table(schema, *existing_rows)))
    first_df, second_df = (
        make_landing_df(spark, {"student": files[day]}, day) for day in days
    )
    restarted(lambda: updates.merge_students(first_df, warehouse))
    rows = (
        updates.merge_students(first_df.union(second_df), warehouse)
        .orderBy("sid")
        .collect()
    )
    in_order = ["updated", "kept", "unchanged"]
    out_of_order = ["kept", "inserted", "kept"]
    assert [row.action for row in rows] == (
        in_order if days == [1, 2] else out_of_order
    )
    assert_same_rows(
        updates.merge_students(second_df, warehouse).select(
            "sid", "fname", "lname", "status"
        ),
        [
            ("s1", "New", None, "CUR"),
            ("s2", "Only", None, "CUR"),
            ("s3", "Same", None, None),
        ],
    )


def test_add_apps_outcomes_and_counts_survive_restart(spark, warehouse, restarted):
    seed_files = {
        "apps": ["header", "old,,,,,,,"],
        "pricing_plans": ["header", "p0,old,,1"],
    }
    bulk_load(make_landing_df(spark, seed_files), warehouse)
    files = {
        "apps": [
            "header",
            *(f"{app},,,,,,," for app in ("new", "old", "greedy", "lost")),
        ],
        "pricing_plans": [
            "header",
            "p1,new,,1",
            "p2,new,,0",
            "p0,greedy,,1",
            "p3,absent,,1",
        ],
        "pricing_plan_features": ["header", "p1,new,fast", "p1,lost,slow"],
    }
    landing_df = make_landing_df(spark, files, day=2)
    assert_same_rows(
        restarted(lambda: store_changes.add_apps(landing_df, warehouse)),
        [
            ("new", "inserted", 1, 0, 0, 2, 1),
            ("old", "duplicate_app", 1, 0, 0, 0, 0),
            ("greedy", "bad_plan_key", 1, 0, 0, 1, 0),
            ("lost", "unknown_plan", 1, 0, 0, 0, 1),
            ("absent", "no_app", 0, 0, 0, 1, 0),
        ],
    )
    assert list(read_latest_report(warehouse, "inserted_rows").values()) == [
        1,
        0,
        0,
        2,
        1,
    ]


@pytest.mark.parametrize("commit", [2, 3])
def test_import_counts_survive_restart(spark, warehouse, restarted, commit):
    landing_df = make_landing_df(spark, COLLEGE_FILES)
    assert_same_rows(
        restarted(lambda: loads.import_and_key(landing_df, warehouse), commit),
        [
            ("student", 3, 1, 2, 2, None),
            ("class", 4, 1, 3, None, None),
            ("instructor", 2, 1, 1, 0, None),
            ("teaches", 3, 1, 2, 0, 1),
        ],
    )


def test_insert_outcomes_survive_restart(spark, warehouse, restarted):
    loads.import_files(make_landing_df(spark, COLLEGE_FILES), warehouse)
    landing_df = make_landing_df(
        spark, {"teaches": ["tid,cno", "t1,C1", "t1,C2", "t9,C2", "t1,"]}, day=2
    )
    outcomes_df = restarted(lambda: updates.insert_assignments(landing_df, warehouse))
    expected = ["duplicate_key", "inserted", "unknown_instructor", "null_key"]
    assert [row.outcome for row in sorted(outcomes_df.collect())] == expected
    assert warehouse.table("teaches").count() == 3


@pytest.mark.parametrize("commit", [4, 6], ids=["after_split", "after_insert"])
def test_build_database_is_idempotent(spark, table, warehouse, restarted, commit):
    landing_df = make_landing_df(spark, COLLEGE_FILES)
    is_outdated = normalise.is_variant("C1", "Old")
    assignments = [("t1", "C2"), ("t1", "C2"), ("t1", "C1"), ("t1", "C9"), (None, "C1")]
    new_df = table("tid string, cno string", *assignments)
    assert_same_rows(
        restarted(
            lambda: loads.build_database(landing_df, is_outdated, new_df, warehouse),
            commit,
        ),
        [
            ("classes", 2, 0, None, None, None, None),
            ("takes", 3, 0, 1, 0, None, None),
            ("students", 2, 2, None, None, None, None),
            ("instructors", 1, 0, None, None, None, None),
            ("teaches", 3, 0, 1, 0, 1, 4),
        ],
    )
    reasons = ["duplicate_key", "duplicate_key", "unknown_class", "null_key"]
    expected_rejects = [
        (*pair, reason, 1) for pair, reason in zip(assignments[1:], reasons)
    ]
    assert_same_rows(warehouse.table(updates.REJECTED_ASSIGNMENTS), expected_rejects)


def test_orphan_link_is_resolved_when_parent_arrives(spark, warehouse, restarted):
    day1_df = make_landing_df(spark, COLLEGE_FILES)
    restarted(lambda: load_document_store(day1_df, warehouse))
    orphans_df = warehouse.table("orphan_links").select("reason")
    assert_same_rows(orphans_df, [["unknown_student"], ["unknown_instructor"]])

    files = {"student": ["header", "s2,Bo,,,"], "catalog": ["header", "C1,Logic,5"]}
    docs_df = load_document_store(
        day1_df.union(make_landing_df(spark, files, day=3)), warehouse
    )
    assert_same_rows(
        docs_df.drop("line_id"),
        [
            ("class", "C1", None),
            ("student", "s1", [("C1", "Logic", 3, "A"), ("C2", "Art", 4, "B")]),
            ("student", "s2", [("C1", "Old", 3, None)]),
            ("instructor", "t1", [("C1", "Logic", 5, None)]),
        ],
    )
    late_df = make_landing_df(
        spark, {"student": ["header", "s1,Newer,,,", "s2,Older,,,"]}, day=2
    )
    merged_df = updates.merge_students(late_df, warehouse)
    assert_same_rows(
        merged_df.select("fname", "action"), [("Newer", "updated"), ("Bo", "kept")]
    )


def test_late_arriving_file_splits_history_validity_interval(spark, warehouse):
    lines = {1: ["C1,A,3", "C2,,"], 3: ["C1,X,1", "C1,A,03", "C2,,"], 2: ["C1,B,3"]}
    batches = [
        make_landing_df(spark, {"catalog": ["header", *lines[day]]}, day)
        for day in lines
    ]
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    unchanged_row = ("C2", 1, None, None, day1, None)
    before_df = update_history(batches[0].union(batches[1]), warehouse)
    assert_same_rows(before_df, [("C1", 1, "A", 3, day1, None), unchanged_row])
    closed_rows = [("C1", 1, "A", 3, day1, day2), ("C1", 2, "B", 3, day2, day3)]
    for _ in range(2):
        after_df = update_history(reduce(DataFrame.union, batches), warehouse)
        assert_same_rows(
            after_df, [*closed_rows, ("C1", 3, "A", 3, day3, None), unchanged_row]
        )


def test_bulk_edits_report_affected_row_counts(spark, table, warehouse):
    artists = [(1, "Mo", 1), (2, "Mo", 2), (3, "Ann", 3)]
    schema = "doc_id bigint, display_name string, constituent_id bigint"
    warehouse.commit(Replace("artists", table(schema, *artists)))
    records = [{"DisplayName": name, "Residence": "North"} for name in ("Mo", "Bo")]
    landing_df = make_landing_df(spark, {"artists": [json.dumps(records)]})
    museum_changes.replace_artists(landing_df, warehouse)
    museum_changes.patch_residences(landing_df, warehouse, upsert=True)
    museum_changes.remove_artists(warehouse, Field("residence").equals("North"))
    assert read_latest_report(warehouse, "replaced_artists") == {"updated": 1}
    assert read_latest_report(warehouse, "patched_artists") == {
        "updated": 2,
        "inserted": 1,
    }
    assert read_latest_report(warehouse, "removed_artists") == {"removed": 3}
