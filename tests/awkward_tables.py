"""Small edge-case source tables with nulls, duplicates, hot keys and malformed text.

All values, including the corrupt lines, are synthetic.
"""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triloom.plans.app_store.changes import DEPARTING_DEVELOPER
from triloom.plans.movies.model import DISTANT_ACTOR, HUB_ACTOR
from triloom.plans.museum.model import FEATURED_ARTISTS, UNKNOWN_ARTIST
from triloom.sources.tables import SCHEMAS, table_path

NAN, INFINITY = float("nan"), float("inf")

# To create skew, a third of all samples from a pool use its first value.
SIDS = ["s0", None, "sid", "", " s1", "S1", *(f"s{n}" for n in range(1, 30))]
TIDS = ["staff", None, "tid", "", *(f"t{n}" for n in range(12))]
CNOS = [
    "GEN101",
    None,
    "cno",
    "",
    "gen101",
    "\uff21",
    "\U0001d400",
    *(f"C{n}" for n in range(12)),
]
CLASS_NAMES = [
    "Ways of Reckoning",
    "Ways of Reckoning (Old)",
    None,
    "",
    'Say "so", then',
]
CREDITS = [3, None, 0, -1, 4, 2**61]
GRADES = ["A", "A-", "B+", "F", "W", "a", None]
NAMES = [
    "Ann Lee",
    "Lee,Ann",
    "Lee, Ann",
    "A B C",
    "Ann  Lee",
    "Lee,",
    ",",
    "Ann\tLee",
    "",
    None,
]
BIRTH_DATES = [
    *(
        "1999-05-10",
        "1999-5-1",
        "May-10-1999",
        "Ma-1-1999",
        "may-10-1999",
        "-10-1999",
        "n-2-2000",
    ),
    *(
        "05/10/1999",
        "5/1/1999/x",
        "5/1/99",
        "1999-02-30",
        "0000-01-01",
        "0001-01-01",
        "2/29/1900",
    ),
    *(
        "1582-10-10",
        " 1999-05-10",
        "1999-05-10 x",
        "\u0661999-05-10",
        "1-2/3/2000",
        "",
        None,
    ),
]
STATUSES = ["CUR", "cur", "GRD", None]
TEXTS = [
    *("the cat", "", " ", None),
    *("a\xa0b\u2028c\x1cd\x85e", "zero\u200bwidth", 'The, the "the"'),
]
ARTIST_NAMES = [*FEATURED_ARTISTS, UNKNOWN_ARTIST, None, "", "Zo\xeb", "zo\xeb", "Mo"]
ARTIST_IDS = [71, 72, None, -1, *range(8)]
APP_IDS = [f"a{n}" for n in range(60)]
PLAN_IDS = [f"p{n}" for n in range(200)]
PRICES = [14.99, 0.0, -0.0, -2.0, None, NAN, INFINITY, 5.0, 99.5]
LABELS = [
    ["Person"],
    ["Movie"],
    ["Movie", None],
    ["Movie", "Person", "Movie"],
    [],
    ["person"],
]

INTEGER_FIELDS = [
    "3",
    " 3 ",
    "+4",
    "03",
    "-1",
    "3.0",
    "three",
    "",
    "\t3",
    str(2**63),
    "1e3",
    "4",
]
DECIMAL_FIELDS = ["4.5", "5", " -0.25 ", "", ".5", "5.", "1e3", "NaN", "0"]
CSV_POOLS = {
    "student": {
        "sid": SIDS,
        "fname": NAMES,
        "lname": NAMES,
        "dob": BIRTH_DATES,
        "status": STATUSES,
    },
    "class": {
        "sid": SIDS,
        "cno": CNOS,
        "cname": CLASS_NAMES,
        "credits": INTEGER_FIELDS,
        "grade": GRADES,
    },
    "instructor": {"tid": TIDS, "name": NAMES, "dept": STATUSES},
    "teaches": {"tid": [*TIDS, "nobody"], "cno": CNOS},
    "catalog": {"cno": CNOS, "cname": CLASS_NAMES, "credits": INTEGER_FIELDS},
    "apps": {
        "id": [None, *APP_IDS],
        **dict.fromkeys(["url", "title", "developer", "developer_link", "icon"], NAMES),
        "rating": DECIMAL_FIELDS[:5],
        "reviews_count": INTEGER_FIELDS[:5],
    },
    "apps_categories": {"app_id": [*APP_IDS, None], "category_id": STATUSES},
    "categories": {"id": STATUSES, "title": NAMES},
    "key_benefits": {"app_id": [*APP_IDS, None], "title": NAMES, "description": TEXTS},
    "pricing_plans": {
        "id": [*PLAN_IDS, *[None] * 20],
        "app_id": [*APP_IDS, None],
        "title": NAMES,
        "price": DECIMAL_FIELDS,
    },
    "pricing_plan_features": {
        "pricing_plan_id": [None, *PLAN_IDS],
        "app_id": [None, *APP_IDS[:30]],
        "feature": NAMES,
    },
    "rooms": {
        "opened": ["2020-02-29", None],
        "": [None],
        "area": ["12", "12.5"],
        "Area": NAMES,
    },
}
MALFORMED_CSV_LINES = [
    "",
    ",",
    '"open',
    'a"b,c',
    '"a"b,c',
    ' "a",b',
    "one",
    ",,,,,",
    '"",""',
]
JSON_POOLS = {
    "artists": {
        "ConstituentID": [71, None, "71", 7.5, 2**63, -3, True],
        "DisplayName": [*ARTIST_NAMES, "Newcomer", 5],
        "displayname": ["lower case"],
        "Nationality": ["American", None, ["American"]],
        "BeginDate": [1990, "1990", 0],
        "Wiki QID": ["Q1", None],
        "Residence": ["North", "South\n", None, {"town": "East"}],
        "a.b`c": [{}, []],
    },
    "artworks": {
        "Title": TEXTS,
        "Artist": [["Mo", None, 3, "Mo"], "Mo", [], None, 4, [["Mo"]]],
        "ConstituentID": [[71, "72", None, 1.5], 71, "71", [], {}],
        "Date": ["1962", 1962],
        "Height (cm)": [12.5, 3, 1e-7, "3", None],
    },
}
MALFORMED_JSON = [
    *(
        "[]",
        "",
        "{}",
        "null",
        '[{"Title": "cut',
        '[{"Title": "x"}] trailing',
        "[{}],[{}]",
    ),
    *("[{'Title': 'x'}]", '[1, "{}", null, [{}], {}]', ' [ {"Title": "\\u00e9\\n"} ] '),
]


def write_table(data_dir: str, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Write a source table to Parquet. Row values must be in schema order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_path(data_dir, name))


def write_edge_case_tables(data_dir: str, seed: int) -> None:
    """Generate and write all source tables. Output is deterministic for a given seed."""
    rng = random.Random(seed)

    def sample_value(pool: Sequence[Any]) -> Any:
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def write_rows(name: str, keys: Iterable[Any], *pools: Sequence[Any]) -> None:
        rows = [(key, *map(sample_value, pools)) for key in keys]
        rng.shuffle(rows)
        write_table(data_dir, name, rows)

    def sample_arrays(pool: Sequence[Any]) -> list:
        return [
            *([sample_value(pool) for _ in range(rng.randrange(5))] for _ in range(40)),
            None,
        ]

    def make_csv_line(pools: Iterable[Sequence[Any]]) -> str:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_CSV_LINES)
        fields = [sample_value(pool) or "" for pool in pools]
        return ",".join(
            '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
            for field in fields
        )

    def make_json_line(pools: dict[str, Sequence[Any]]) -> str:
        field_lists = [[name for name in pools if rng.random() < 0.8] for _ in range(6)]
        return json.dumps(
            [
                {name: sample_value(pools[name]) for name in names}
                for names in field_lists
            ]
        )

    write_rows("students", range(40), SIDS, NAMES, NAMES, BIRTH_DATES, STATUSES)
    write_rows("class_rows", range(-5, 400), SIDS, CNOS, CLASS_NAMES, CREDITS, GRADES)
    write_rows("instructors", range(25), TIDS, NAMES, STATUSES)
    write_rows("teaches", [sample_value(TIDS) for _ in range(70)], [*CNOS, "NONE1"])

    years = [1800, 0, None, 1700, 1900, 1990]
    nationalities = ["American", "Indian", "american", None]
    genders = ["Male", "Female", "male", "", None]
    dates = ["c. 1962", "n.d.", "19620 1970-1", None]
    artist_pools = (
        ARTIST_IDS,
        ARTIST_NAMES,
        TEXTS,
        nationalities,
        genders,
        years,
        years,
        STATUSES,
        STATUSES,
    )
    write_rows("artists", range(-3, 50), *artist_pools)
    credit_pools = sample_arrays(ARTIST_NAMES), sample_arrays([*ARTIST_IDS, 99])
    write_rows(
        "artworks",
        range(120),
        TEXTS,
        *credit_pools,
        ["Print", "print", None, ""],
        dates,
    )

    developers = [DEPARTING_DEVELOPER, "other", None]
    ratings = [4.0, 4.5, 4.6, 0.0, None, NAN]
    app_id_pool = [*APP_IDS[:18], None]
    plan_id_pool = [*PLAN_IDS[:9], "p99", None]
    write_rows(
        "apps", APP_IDS[:15], TEXTS, NAMES, developers, TEXTS, TEXTS, ratings, CREDITS
    )
    write_rows("pricing_plans", PLAN_IDS[:50], app_id_pool, NAMES, PRICES)
    kinds = ["pricing_plan_features", "apps_categories", "key_benefits", "reviews"]
    detail_pools = kinds, ["x", "y", "", None], NAMES, TEXTS, plan_id_pool, NAMES
    write_rows(
        "app_details", [sample_value(app_id_pool) for _ in range(300)], *detail_pools
    )

    people = ["Mo", HUB_ACTOR, DISTANT_ACTOR, None, ""]
    write_rows(
        "movie_nodes",
        range(-2, 60),
        LABELS,
        people,
        NAMES,
        [1989, 1990, 2000, 2001, None],
    )
    node_ids = list(range(-2, 63))
    kinds = ["ACTED_IN", "DIRECTED", "acted_in", "FOLLOWS"]
    write_rows(
        "movie_edges",
        range(-1, 90),
        node_ids,
        node_ids[::2],
        kinds,
        [["Lead"], None, [], [None]],
    )
    write_rows("documents", range(40), TEXTS)

    files = [
        (feed, [",".join(pools), *(make_csv_line(pools.values()) for _ in range(25))])
        for feed, pools in CSV_POOLS.items()
        for _ in range(3)
    ]
    for feed, pools in JSON_POOLS.items():
        files += [
            (feed, [line])
            for line in [*MALFORMED_JSON, *(make_json_line(pools) for _ in range(6))]
        ]
    files += [
        ("unnamed", ["", "1"]),
        ("misquoted", ['"open', "1"]),
        ("odd/[name]", ["a.`b", "1"]),
    ]
    files += [files[0], files[0], (files[1][0], files[1][1][::-1])]
    lines = []
    for file_index, (feed, texts) in enumerate(files):
        written_at = datetime(2024, 3, 9, 23, 30) + timedelta(hours=rng.randrange(3))
        landed_at = written_at + timedelta(hours=rng.choice([0, 24, 24.001, 200]))
        for line_no, text in enumerate(texts, start=1):
            lines.append(
                (
                    len(lines),
                    feed,
                    f"file{file_index}",
                    line_no,
                    text,
                    written_at,
                    landed_at,
                )
            )
    write_table(data_dir, "landing_lines", lines)
