"""Tests for the command-line interface, using directories of input files."""

import os
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.deliveries import make_landing_df
from tests.measuring import rows_moved
from triloom.catalog import all_queries
from triloom.cli import main
from triloom.plans.college.model import PERSON_COLUMNS
from triloom.plans.copies import create_seeded_warehouse
from triloom.sources.tables import table_path


@pytest.fixture
def folder(tmp_path):
    """``folder(name, text)`` creates a directory containing one file and returns its path."""

    def make_folder(name: str, text: str) -> str:
        (tmp_path / name).mkdir()
        (tmp_path / name / "delivery").write_text(text)
        return str(tmp_path / name)

    return make_folder


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(all_queries())


def test_query_writes_its_result(spark, small_data, tmp_path):
    main(
        [
            "query",
            "earliest_movies",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_load_cleans_csv_input(warehouse, folder, capsys):
    students = folder(
        "students", "sid,fname,lname,dob,status\ns1,Ann,Lee,May-10-1999,CUR\n"
    )
    classes = folder("classes", 'sid,cno,cname,credits,grade\ns1,C1,"Logic, I",3,A\n')
    options = ["--warehouse", warehouse.root]
    main(["load", "college-clean", f"student={students}", f"class={classes}", *options])
    statement = (
        "SELECT dob, cname FROM student JOIN takes USING (sid) JOIN classes USING (cno)"
    )
    main(["sql", statement, *options])
    assert "|1999-05-10|Logic, I|" in capsys.readouterr().out


def test_sql_into_creates_and_overwrites_table(warehouse):
    for statement in (
        "SELECT id FROM range(3)",
        "SELECT id * 2 AS id FROM numbers WHERE id > 0",
    ):
        main(["sql", statement, "--into", "numbers", "--warehouse", warehouse.root])
    warehouse.refresh()
    assert_same_rows(warehouse.table("numbers"), [[2], [4]])


def test_load_ingests_late_file_and_skips_processed_files(spark, warehouse, folder):
    root = folder("teaches", "tid,cno\n" + "t1,C1\n" * 5_000)
    command = ["load", "college-raw", f"teaches={root}", "--warehouse", warehouse.root]
    main(command)
    late_file = Path(root, "late [1] 100%")
    late_file.write_text("tid,cno\nt0,C0\n")
    os.utime(late_file, (0, 0))
    with rows_moved(spark) as metrics:
        main(command)
        main(command)
    assert 0 < metrics["read"] < 1_000
    warehouse.refresh()
    counts_df = warehouse.table("raw_teaches").groupBy("tid").count()
    assert_same_rows(counts_df, [("t0", 1), ("t1", 5_000)])


def test_college_commands_end_to_end(spark, warehouse, folder, tmp_path):
    files = {
        "student": "sid,fname,lname,dob,status\ns1,Ann,Lee,,CUR\n",
        "class": "sid,cno,cname,credits,grade\ns1,C1,Logic,3,A\n,C1,Old,3,\n,C2,Art,4,\n",
        "instructor": "tid,name,dept\nt1,Mo Ray,Arts\n",
        "teaches": "tid,cno\nt1,C1\n",
    }
    feeds = [f"{feed}={folder(feed, text)}" for feed, text in files.items()]

    def run_cli(*args: str) -> None:
        main([*args, "--warehouse", warehouse.root])
        warehouse.refresh()

    run_cli("load", "college-import", *feeds)
    run_cli("remodel")
    assert_same_rows(
        warehouse.table("classes").select("cname"), [["Logic"], ["Old"], ["Art"]]
    )
    run_cli("load", "college-import", "class=" + folder("more", "s1,C3,Law,2,B\n"))
    run_cli("remodel", "--outdated", "cname = 'Old'")
    assert_same_rows(
        warehouse.table("classes").select("cname"), [["Logic"], ["Art"], ["Law"]]
    )

    run_cli(
        "load",
        "assignments",
        "teaches=" + folder("offers", "tid,cno\nt1,C2\nt9,C2\nt1,C9\n"),
    )
    assert_same_rows(warehouse.table("teaches"), [("t1", "C1"), ("t1", "C2")])
    reasons_df = warehouse.table("rejected_lines").select("reason")
    assert_same_rows(reasons_df, [["unknown_instructor"], ["unknown_class"]])

    run_cli("load", "college-documents", *feeds)
    run_cli(
        "load",
        "student-merge",
        "student=" + folder("news", "header\ns1,Ann,Lee,,GRD\n"),
    )
    assert_same_rows(warehouse.table("student_documents").select("status"), [["GRD"]])

    landing_df = make_landing_df(
        spark, {"class": ["header", "s1,C1,,,", "s1,C2,,,", "s9,C1,,,"]}
    )
    landing_df.write.parquet(table_path(str(tmp_path), "landing_lines"))
    run_cli("stream", "enrolment-check", "--data", str(tmp_path))
    assert_same_rows(
        warehouse.table("checked_enrolments"),
        [
            ("s1", "C1", "already_enrolled"),
            ("s1", "C2", "new"),
            ("s9", "C1", "unknown_student"),
        ],
    )


def test_positional_import_into_empty_warehouse(warehouse, folder):
    feed = "teaches=" + folder("teaches", "tid,cno\nt1,C1\n")
    main(["load", "college-import", feed, "--warehouse", warehouse.root])
    warehouse.refresh()
    assert_same_rows(warehouse.table("teaches"), [("t1", "C1")])


def test_load_supports_multiline_json(warehouse, folder):
    feed = "artworks=" + folder(
        "artworks", '[\n  {"Title": "One"},\n  {"Title": "Two"}\n]\n'
    )
    main(["load", "artworks", feed, "--warehouse", warehouse.root])
    warehouse.refresh()
    assert_same_rows(warehouse.table("artworks").select("title"), [["One"], ["Two"]])


def test_clean_trial_limits_input_to_fifty_rows(warehouse, small_data):
    source = f"SELECT * FROM parquet.`{table_path(small_data, 'class_rows')}` WHERE sid IS NOT NULL"
    main(["clean", "classes", source, "--trial", "--warehouse", warehouse.root])
    warehouse.refresh()
    takes, classes, rejected = warehouse.tables(
        "takes", "classes", "rejected_rows"
    ).values()
    assert takes.count() + rejected.count() == 50
    assert_same_rows(classes.select("cno"), takes.select("cno").distinct())


def test_app_store_commands_update_tables_in_place(warehouse, folder):
    apps = folder("apps", "header\na1,,,Stays,,,,\na2,,,Goes,,,,\n")
    plans = folder("plans", "header\np1,a1,Pro,14.99\np2,a2,Pro,5\n")
    options = ["--warehouse", warehouse.root]
    main(["load", "app-store", f"apps={apps}", f"pricing_plans={plans}", *options])
    main(["halve-prices", "spring", *options])
    main(["remove-apps", "--where", "developer = 'Goes'", *options])
    main(["halve-prices", "spring", *options])
    warehouse.refresh()
    assert_same_rows(warehouse.table("pricing_plans"), [("p1", "a1", "Pro", 7.495)])


def test_remodel_deletes_outdated_class_variants(spark, small_data):
    warehouse = create_seeded_warehouse(spark, small_data, "test", *PERSON_COLUMNS)
    main(["remodel", "--outdated", "credits <> 3", "--warehouse", warehouse.root])
    warehouse.refresh()
    assert_same_rows(
        warehouse.table("classes").select("credits").distinct(), [[3], [None]]
    )


def test_reload_graph_then_delete_nodes(warehouse, small_data):
    main(["reload-graph", "--data", small_data, "--warehouse", warehouse.root])
    main(
        ["delete-nodes", "--where", "title IS NOT NULL", "--warehouse", warehouse.root]
    )
    warehouse.refresh()
    assert_same_rows(warehouse.table("nodes").select("title").distinct(), [[None]])


def test_word_count(spark, folder, tmp_path):
    main(
        [
            "word-count",
            folder("texts", "to be\nor not to be\n"),
            str(tmp_path / "counts"),
        ]
    )
    counts_df = spark.read.json(str(tmp_path / "counts")).select("word", "occurrences")
    assert_same_rows(counts_df, [("to", 2), ("be", 2), ("or", 1), ("not", 1)])


def test_stream(warehouse, small_data):
    main(
        ["stream", "class-ingest", "--data", small_data, "--warehouse", warehouse.root]
    )
    warehouse.refresh()
    assert not warehouse.table("ingested_enrolments").isEmpty()
    assert not warehouse.table("rejected_lines").isEmpty()
