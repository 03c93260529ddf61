"""Tests for report queries on small synthetic tables against hand-computed results."""

from datetime import datetime

import pytest

from tests.awkward_tables import write_table
from tests.comparing import assert_same_rows
from triloom.catalog import all_queries

FILES = [
    ("teaches", "first", ["tid,cno", "t1", "t1,C1,extra", "t2"]),
    ("teaches", "again", ["tid,cno", "t1", "t1,C1,extra", "t2"]),
    ("teaches", "reordered", ["tid,cno", "t2", "t1,C1,extra", "t1"]),
    ("artists", "people", ['[{"Gender": null, "ULAN": 5}, {"ULAN": "5"}, {}]']),
]
TABLES = {
    "students": [
        (n, sid, None, None, None, None) for n, sid in enumerate(["ann", "bo", "huge"])
    ],
    "class_rows": [
        (1, "ann", "C1", "Logic", 3, "F"),
        (2, "ann", "C1", "Logic", 3, "A"),
        (3, "ann", "C2", "Art", 1, "C"),
        (4, "ann", "C3", "Law", 2, "W"),
        (5, " ANN", "C1", "Logik", 3, None),
        (6, "huge", "C4", None, 2**62, "A"),
        (7, "huge", "C5", None, 2**62, "A"),
    ],
    "instructors": [
        (n, "t", name, None)
        for n, name in enumerate(["Mo Ray", "Ray, Mo", "Mo Jo Ray", "Ray,"])
    ],
    "teaches": [("t", "C1")],
    "artists": [(1, 71, "Mo", *[None] * 7)],
    "artworks": [
        (1, "Dawn", ["Mo"], [71], None, None),
        (2, "Dawn", ["Mo"], [71], None, None),
        (3, "Dawn", ["mo", "Ann", "Bo"], [71, 72], None, None),
    ],
    "apps": [
        ("a1", None, "One", None, None, None, 4.0, 1),
        ("a2", *[None] * 5, 0.0, 0),
    ],
    "pricing_plans": [
        ("p1", "a1", "Free", 0.0),
        ("p2", "a1", "Pro", 9.0),
        ("p3", "a2", None, 3.0),
    ],
    "app_details": [
        *(
            (app, "apps_categories", "c", *[None] * 4)
            for app in ("a1", "a1", "a2", "a9")
        ),
        ("a1", "key_benefits", None, "Fast", None, None, None),
        ("a1", "pricing_plan_features", None, None, None, "p2", "chat"),
        ("a2", "pricing_plan_features", None, None, None, "p2", "stray"),
    ],
    "movie_nodes": [
        (1, ["Person"], "Mo", None, None),
        (2, ["Movie"], None, "Dawn", 1999),
    ],
    "movie_edges": [
        (n, *endpoints, "ACTED_IN", None)
        for n, endpoints in enumerate([(1, 2), (1, 2), (2, 1), (1, 9)])
    ],
    "landing_lines": [
        (10 * day + line_no, feed, name, line_no, line, *[datetime(2024, 1, day)] * 2)
        for day, (feed, name, lines) in enumerate(FILES, start=1)
        for line_no, line in enumerate(lines, start=1)
    ],
}
EXPECTED_ROWS = {
    "student_transcripts": [
        ("ann", 3, 4, 3.5),
        ("bo", 0, 0, None),
        ("huge", 2, None, 4.0),
    ],
    "class_column_dependencies": [
        ("cno", "cname", 5, 1, 1),
        ("cno", "credits", 5, 0, 0),
        ("sid, cno", "grade", 6, 1, 1),
    ],
    "student_id_near_misses": [(" ANN", 1, "ann", 1)],
    "instructor_name_review": [
        (1, "t", "Ray, Mo", " Mo", "Ray", "padded_part"),
        (2, "t", "Mo Jo Ray", "Mo", "Jo", "pieces_dropped"),
        (3, "t", "Ray,", "", "Ray", "empty_part"),
    ],
    "repeated_artworks": [(1, "Dawn", 2)],
    "artwork_credit_audit": [
        (3, 1, 71, "mo", "name_differs"),
        (3, 2, 72, "Ann", "unknown_id"),
        (3, 3, None, "Bo", "no_id"),
    ],
    "misfiled_plan_features": [("p2", "a2", 1, "a1")],
    "category_price_summary": [("c", 2, 4.0, 1, 2, 6.0)],
    "app_listing_documents": [
        (
            "a1",
            "One",
            ["c"],
            1,
            [("p1", "Free", 0.0, []), ("p2", "Pro", 9.0, ["chat"])],
        ),
        ("a2", None, ["c"], 0, [("p3", None, 3.0, [])]),
    ],
    "graph_edge_patterns": [
        (["Person"], "ACTED_IN", ["Movie"], 2),
        (["Movie"], "ACTED_IN", ["Person"], 1),
    ],
    "landing_reject_reasons": [
        ("teaches", "too_few_fields", 6, 3, 12),
        ("teaches", "too_many_fields", 3, 3, 13),
    ],
    "resent_files": [("teaches", "again", "first", 4)],
    "document_field_census": [
        ("artists", "Gender", "null", 1, 2),
        ("artists", "ULAN", "number", 1, 1),
        ("artists", "ULAN", "string", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("by_hand"))
    for name, rows in TABLES.items():
        write_table(output_dir, name, rows)
    return output_dir


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(all_queries()[name](spark, data_dir), EXPECTED_ROWS[name])
