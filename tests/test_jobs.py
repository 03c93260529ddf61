"""Tests for job side outputs and for job behaviour after an interruption or rerun.

The malformed lines and files are synthetic test data.
"""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.deliveries import make_landing_df
from tests.measuring import rows_moved
from triloom.operators.rows import row_counts
from triloom.plans.app_store import changes as store_changes
from triloom.plans.app_store.loads import bulk_load
from triloom.plans.app_store.reports import write_clustered_by_rating
from triloom.plans.college import cleansing, documents, loads, normalise, updates
from triloom.plans.college.model import NORMALISED_KEYS, PERSON_COLUMNS
from triloom.plans.college.reports import classes_taken_together
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.deliveries.discovery import load_inferred
from triloom.plans.key_checks import audit_keys
from triloom.plans.museum import changes as museum_changes
from triloom.plans.museum.loads import load_artists
from triloom.plans.texts import values, words
from triloom.session import configured
from triloom.sinks.warehouse import Append
from triloom.sources.folders import csv_folder_lines
from triloom.sources.json_feeds import MAX_NESTING_SETTING
from triloom.sources.tables import SCHEMAS, read_table


def sizes(warehouse, *table_names) -> dict[str, int]:
    warehouse.refresh()
    return dict(row_counts(warehouse.tables(*table_names)).collect())


def read_output_lines(output_dir) -> list[str]:
    return "".join(file.read_text() for file in Path(output_dir).glob("part-*")).split(
        "\n"
    )[:-1]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    for file_name in ("a.csv", "b c.csv"):
        (tmp_path / file_name).write_text(
            "".join(f"{number}\r\n" for number in range(1, 2001))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = csv_folder_lines(spark, {"numbers": str(tmp_path)}).collect()
    assert len({row.line_id for row in rows}) == 4000
    assert all(str(row.line_no) == row.line for row in rows)


def test_rejected_lines_include_file_name_line_number_and_reason(spark, warehouse):
    lines = [
        "header",
        "s,C,N,3,A",
        "",
        "s,C",
        "s,C,N,3,A,",
        's,"C,N,3,A',
        "s,C,N,three,A",
    ]
    loads.load_raw(make_landing_df(spark, {"class": lines}), warehouse)
    reasons = ["too_few_fields", "too_many_fields", "bad_quoting", "bad_credits"]
    assert_same_rows(
        warehouse.table("rejected_lines").drop("job"),
        [
            ("class", "day1", n, lines[n - 1], reason)
            for n, reason in enumerate(reasons, 4)
        ],
    )
    assert_same_rows(
        warehouse.table("raw_class").drop("line_id"), [("s", "C", "N", 3, "A")]
    )


def test_jobs_sharing_a_warehouse_load_the_same_file_independently(spark, warehouse):
    landing_df = make_landing_df(spark, {"teaches": ["tid,cno", "t1,C1"]})
    loads.load_raw(landing_df, warehouse)
    loads.import_and_key(landing_df, warehouse)
    assert sizes(warehouse, "raw_teaches", "teaches") == {
        "raw_teaches": 1,
        "teaches": 1,
    }


@pytest.mark.parametrize("commit", [1, 2])
def test_college_load_restart_adds_no_duplicates(
    spark, small_data, warehouse, stopping, commit
):
    landing_df = read_table(spark, small_data, "landing_lines")
    with stopping(commit, after=True):
        loads.load_and_clean(landing_df, warehouse)
    warehouse.refresh()
    counts_df = loads.load_and_clean(landing_df, warehouse)
    assert_matches_sql(counts_df, loads.college_load_and_clean, small_data)


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_remodel_restart_completes_table_swap(spark, small_data, stopping, commit):
    warehouse = create_seeded_warehouse(spark, small_data, "test", *PERSON_COLUMNS)
    is_outdated = normalise.is_variant(**normalise.OUTDATED_VARIANT)
    with stopping(commit):
        normalise.remodel(warehouse, is_outdated)
    warehouse.refresh()
    counts_df = normalise.remodel(warehouse, is_outdated)
    assert_matches_sql(counts_df, normalise.college_remodel, small_data)
    assert "class_rows" not in warehouse


def test_import_uses_existing_table_schema(spark, table, warehouse):
    warehouse.commit(Append("teaches", table("tid string, cno int", ("t0", 1))))
    loads.import_and_key(
        make_landing_df(spark, {"teaches": ["t1,2", "t2,two"]}), warehouse
    )
    assert_same_rows(warehouse.table("teaches"), [("t0", 1), ("t1", 2)])


def test_key_repair_quarantines_dropped_rows(table, warehouse):
    enrolments = [("s1", "C1"), ("ghost", "C1"), (None, "C2")]
    rows = {
        "students": [(1, "s1", None, None, None, None)],
        "instructors": [(1, "t1", None, None)],
        "class_rows": [
            (n, *pair, None, None, None) for n, pair in enumerate(enrolments)
        ],
        "teaches": [("t1", "C2"), ("t1", "C9"), ("t9", "C1"), ("tid", "cno")],
    }
    normalise.repair_keys(
        {name: table(SCHEMAS[name], *rows[name]) for name in rows}, warehouse
    )
    assert_same_rows(
        warehouse.table("key_repair_rejects"),
        [
            ("takes", "null_key", '{"row_no":2,"cno":"C2"}'),
            ("takes", "unknown_student", '{"sid":"ghost","cno":"C1"}'),
            ("teaches", "unknown_class", '{"tid":"t1","cno":"C9"}'),
            ("teaches", "unknown_instructor", '{"tid":"t9","cno":"C1"}'),
        ],
    )


def test_key_repair_reads_each_enrolment_at_most_seven_times(
    spark, table, tmp_path, at_scale
):
    rows = {
        "students": [(n, f"s{n}", None, None, None, None) for n in range(100)],
        "instructors": [(1, "t1", None, None)],
        "class_rows": [
            (n, f"s{n // 50}", f"C{n % 50}", "Logic", 3, "A") for n in range(5_000)
        ],
        "teaches": [("t1", "C1")],
    }
    for name in rows:
        table(SCHEMAS[name], *rows[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with rows_moved(spark) as metrics:
        assert (
            len(normalise.college_key_repair(spark, str(tmp_path)).collect()) == 5_001
        )
    assert metrics["read"] < 7.5 * 5_000


@pytest.mark.parametrize("copies", [0, 2])
def test_key_repair_quarantines_null_key_rows_including_duplicates(
    table, warehouse, copies
):
    enrolments = [
        ("s1", None),
        (None, None),
        (None, "C1"),
        ("sid", None),
        ("sid", "C2"),
        ("", ""),
    ]
    rows = {
        "students": [
            (1, None, None, None, None, None),
            (2, "", None, None, None, None),
        ],
        "instructors": [(1, "t1", None, None)],
        "class_rows": [
            (n, *pair, None, None, None) for n, pair in enumerate(enrolments)
        ],
        "teaches": [("t1", None), ("t1", "C1"), ("t1", "C2")],
    }
    imported = {name: table(SCHEMAS[name], *rows[name] * copies) for name in rows}
    repaired = normalise.repair_keys(imported, warehouse)
    n_unique = min(copies, 1)
    null_keys = [
        ("classes", "null_key", '{"row_no":0}'),
        ("classes", "null_key", '{"row_no":1}'),
        ("takes", "null_key", '{"row_no":0,"sid":"s1"}'),
        ("takes", "null_key", '{"row_no":1}'),
        ("takes", "null_key", '{"row_no":2,"cno":"C1"}'),
        ("students", "null_key", '{"row_no":1}'),
        ("teaches", "null_key", '{"tid":"t1"}'),
    ]
    orphans = [("teaches", "unknown_class", '{"tid":"t1","cno":"C2"}')]
    assert_same_rows(
        warehouse.table("key_repair_rejects"), null_keys * copies + orphans * n_unique
    )
    assert_same_rows(repaired["classes"].select("cno"), [["C1"], [""]] * n_unique)
    assert_same_rows(repaired["takes"], [("", "", None)] * n_unique)
    assert_same_rows(repaired["teaches"], [("t1", "C1")] * n_unique)


def test_foreign_keys_sharing_a_scan_are_validated_independently(table, warehouse):
    enrolments = [
        ("a", "a"),
        ("a", "a"),
        ("b", "b"),
        ("b", None),
        (None, "a"),
        (None, None),
    ]
    tables = {
        "students": table("sid string", ["a"]),
        "instructors": table("tid string"),
        "classes": table("cno string", ["b"]),
        "takes": table("sid string, cno string", *enrolments),
        "teaches": table("tid string, cno string"),
    }
    invalid_df = audit_keys(tables, NORMALISED_KEYS, warehouse).values
    assert_same_rows(
        invalid_df.where("reason = 'missing_parent'").select(
            "key_name", "key_values", "row_count"
        ),
        [("takes(sid) -> students", ["b"], 2), ("takes(cno) -> classes", ["a"], 3)],
    )


def test_each_key_is_reported_as_passed_or_failed(table, warehouse):
    tables = {
        "students": table("sid string", ["a"], ["a"], [None], ["b"]),
        "instructors": table("tid string", ["t"]),
    }
    audit_keys(tables, normalise.IMPORTED_PRIMARY_KEYS[:2], warehouse, keep_rows=True)
    (report_path,) = Path(warehouse.root, "reports").glob("keys-*.json")
    assert json.loads(report_path.read_text()) == {
        "students(sid)": {"passed": False, "bad_rows": 3},
        "instructors(tid)": {"passed": True, "bad_rows": 0},
    }
    assert_same_rows(
        warehouse.table("key_violating_rows").select("reason", "record"),
        [
            ("duplicate_key", '{"sid":"a"}'),
            ("duplicate_key", '{"sid":"a"}'),
            ("null_key", "{}"),
        ],
    )


def test_catalog_upsert_is_independent_of_file_order(spark, warehouse):
    newer_df = make_landing_df(
        spark, {"catalog": ["header", "C1,,", ",nameless,1"]}, day=2
    )
    older_df = make_landing_df(
        spark, {"catalog": ["header", "C1,Old,3", "C2,Kept,4"]}, day=1
    )
    for landing_df in (newer_df, older_df, older_df.union(newer_df)):
        catalog_df = documents.upsert_catalog(landing_df, warehouse)
    expected = [("C1", None, None), ("C2", "Kept", 4)]
    assert_same_rows(catalog_df.select("cno", "cname", "credits"), expected)
    assert_same_rows(
        warehouse.table("rejected_lines").select("reason"), [["missing_cno"]]
    )


def test_load_infers_schema_and_rejects_feeds_without_a_header(spark, warehouse):
    files = {"rooms": ["id,,ID,opened", "1,x,2.5,2020-02-29"], "broken": ['"open', "1"]}
    load_inferred(make_landing_df(spark, files), warehouse)
    dtypes = [
        ("id", "bigint"),
        ("column_2", "string"),
        ("ID_3", "double"),
        ("opened", "date"),
    ]
    assert warehouse.table("inferred_rooms").dtypes == dtypes
    rejected_df = warehouse.table("inferred_rejected_lines").select("line_no", "reason")
    assert_same_rows(rejected_df, [(1, "no_header"), (2, "no_header")])


def test_json_load_preserves_all_fields_and_loads_each_file_once(spark, warehouse):
    duplicate_keys = (
        '[{"DisplayName": "first", "Pets": {"n": 1, "n": 2}, "DisplayName": "last"}, 7]'
    )
    day1_df = make_landing_df(spark, {"artists": [duplicate_keys]})
    day2_df = make_landing_df(
        spark, {"artists": ['[{"DisplayName": "new"}]', "[{"]}, day=2
    )
    load_artists(day1_df, warehouse)
    artists_df = load_artists(day1_df.union(day2_df), warehouse)
    assert_same_rows(
        artists_df.select(
            "display_name", F.try_variant_get("document", "$.Pets.n", "int")
        ),
        [("last", 2), ("new", None)],
    )
    assert artists_df.select("doc_id").distinct().count() == 2
    rejected_df = warehouse.table("rejected_documents").select("text", "reason")
    assert_same_rows(rejected_df, [("7", "not_an_object"), ("[{", "not_a_json_array")])


def test_mistyped_or_oversized_value_does_not_affect_other_documents(spark, warehouse):
    records = [
        {"BeginDate": 1990},
        {"BeginDate": 1990.5},
        {"ArtistBio": "x" * 21_000_000},
    ]
    artists_df = load_artists(
        make_landing_df(spark, {"artists": [json.dumps(records)]}), warehouse
    )
    assert_same_rows(
        artists_df.select("begin_date", F.length("artist_bio")),
        [(1990, None), (None, None), (None, 21_000_000)],
    )


def test_json_load_accepts_long_numbers_and_nesting_up_to_configured_limit(
    spark, warehouse
):
    def make_batch(day: int, bio_json: str):
        return make_landing_df(
            spark, {"artists": [f'[{{"ULAN": "{day}", "ArtistBio": {bio_json}}}]']}, day
        )

    nested_json = '{"in": [' * 2_000 + "]}" * 2_000
    load_artists(
        make_batch(1, "9" * 5_000).union(make_batch(2, nested_json)), warehouse
    )
    with configured(spark, {MAX_NESTING_SETTING: "5000"}):
        artists_df = load_artists(make_batch(3, nested_json), warehouse)
    assert_same_rows(
        artists_df.select("ulan", "artist_bio"), [("1", None), ("3", None)]
    )
    assert_same_rows(
        warehouse.table("rejected_documents").select("file_name"), [["day2"]]
    )


def test_bulk_load_rejects_previously_loaded_ids(spark, warehouse):
    day1_df = make_landing_df(
        spark, {"categories": ["id,title", "c1,First", "c1,Second"]}
    )
    day2_df = make_landing_df(
        spark, {"categories": ["id,title", "c1,Third", "c2,New"]}, day=2
    )
    bulk_load(day1_df, warehouse)
    bulk_load(day1_df.union(day2_df), warehouse)
    assert_same_rows(warehouse.table("categories"), [("c1", "First"), ("c2", "New")])
    assert_same_rows(
        warehouse.table("rejected_lines").select("reason"), [["duplicate_id"]] * 2
    )


def test_prices_are_halved_once_per_campaign(spark, small_data, stopping):
    warehouse = create_seeded_warehouse(spark, small_data, "test", "pricing_plans")
    with stopping(after=True):
        store_changes.halve_prices(warehouse, "spring")
    warehouse.refresh()
    plans_df = store_changes.halve_prices(warehouse, "spring")
    assert_matches_sql(plans_df, store_changes.halve_paid_prices, small_data)
    assert_same_rows(warehouse.table("pricing_plans"), plans_df.drop("updated"))


def test_artist_edits_are_idempotent(spark, small_data, stopping):
    warehouse = create_seeded_warehouse(spark, small_data, "test", "artists")
    before = sizes(warehouse)["artists"]
    edits = museum_changes.CURATOR_EDITS[:1]
    with stopping(after=True):
        museum_changes.edit_artists(warehouse, edits, "monday")
    warehouse.refresh()
    assert_same_rows(
        museum_changes.edit_artists(warehouse, edits, "monday"), [(1, 2, before + 2)]
    )
    assert sizes(warehouse)["artists"] == before + 2


def test_inserts_are_idempotent(spark, medium_data):
    warehouse = create_seeded_warehouse(
        spark, medium_data, "test", "teaches", "instructors", "students"
    )
    landing_df = read_table(spark, medium_data, "landing_lines")
    counts = [sizes(warehouse, "teaches", "students")]
    for file_name in ("sent", "resent"):
        updates.insert_assignments(
            landing_df.withColumn("file_name", F.lit(file_name)), warehouse
        )
        updates.insert_placeholders(
            read_table(spark, medium_data, "class_rows"), warehouse
        )
        counts.append(sizes(warehouse, "teaches", "students"))
    assert all(
        counts[0][name] < counts[1][name] == counts[2][name] for name in counts[0]
    )


def test_clustering_by_rating_enables_file_skipping(spark, medium_data, warehouse):
    apps_df = read_table(spark, medium_data, "apps")
    assert_same_rows(write_clustered_by_rating(apps_df, warehouse), apps_df)
    (table_dir,) = warehouse.folders("apps_by_rating")
    ratings = [
        pq.read_table(file)["rating"].to_pandas()
        for file in Path(table_dir).glob("part-*")
    ]
    overlapping_parts = [
        part for part in ratings if part.min() <= 4.1 and part.max() >= 4.0
    ]
    assert 0 < len(overlapping_parts) <= len(ratings) / 4


@pytest.mark.parametrize(
    ("job", "source", "clean"),
    [
        (cleansing.clean_instructors, "instructors", "instructor"),
        (cleansing.clean_students, "students", "student"),
    ],
)
def test_cleansing_accounts_for_every_row(
    spark, awkward_data, warehouse, job, source, clean
):
    source_df = read_table(spark, awkward_data, source)
    for run_id in ("monday", "monday", "tuesday"):
        job(source_df, warehouse, run_id=run_id)
    counts = sizes(warehouse)
    assert counts[clean] + counts["rejected_rows"] == 2 * source_df.count()
    run_dirs = list(Path(warehouse.root, "logs").iterdir())
    assert all(re.fullmatch(r"\d{4}(_\d\d){5}", run_dir.name) for run_dir in run_dirs)
    assert (
        sum(len(read_output_lines(run_dir / clean)) for run_dir in run_dirs)
        == counts[clean]
    )


def test_text_jobs_accept_lists_and_write_one_line_per_result(spark, tmp_path):
    texts = ["red fish", "blue\nfish"]
    words.count_words(spark, texts, str(tmp_path / "counts"))
    words.group_words(spark, texts, str(tmp_path / "groups"))
    words.tokenize(spark, texts, str(tmp_path / "lists"))
    values.scale(spark, [1, 2, None], str(tmp_path / "products"))

    def read_results(name):
        return [json.loads(line) for line in read_output_lines(tmp_path / name)]

    assert_same_rows(read_results("counts"), [("red", 1), ("blue", 1), ("fish", 2)])
    assert_same_rows(
        read_results("groups"), [("red", [1]), ("blue", [1]), ("fish", [1, 1])]
    )
    assert_same_rows(read_results("lists"), [["red", "fish"], ["blue", "fish"]])
    assert_same_rows(read_results("products"), [10, 20, None])
