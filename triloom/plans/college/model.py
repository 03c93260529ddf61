"""Feeds, tables and key constraints of the college data model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.operators.keyed import get_latest_per_key
from triloom.operators.keys import ForeignKey, PrimaryKey, Tables, has_null
from triloom.operators.screening import is_header_row
from triloom.sources.csv_feeds import Feed
from triloom.sources.tables import read_tables

STUDENT_FEED = Feed.of_text("student", ["sid", "fname", "lname", "dob", "status"])
CLASS_FEED = Feed.of_text(
    "class", ["sid", "cno", "cname", "credits", "grade"]
).with_types(credits="bigint")
INSTRUCTOR_FEED = Feed.of_text("instructor", ["tid", "name", "dept"])
TEACHES_FEED = Feed.of_text("teaches", ["tid", "cno"])
CATALOG_FEED = Feed.of_text("catalog", ["cno", "cname", "credits"]).with_types(
    credits="bigint"
)
RAW_FEEDS = (STUDENT_FEED, CLASS_FEED, INSTRUCTOR_FEED, TEACHES_FEED)

# Target table for each imported feed.
IMPORT_TABLES = {
    "student": "students",
    "class": "class_rows",
    "instructor": "instructors",
    "teaches": "teaches",
}
# Person id column of each imported table, which is also the first column of its source files.
PERSON_COLUMNS = {
    "students": "sid",
    "class_rows": "sid",
    "instructors": "tid",
    "teaches": "tid",
}

# Key constraints of the normalised schema, in which classes and enrolments are separate tables.
NORMALISED_PRIMARY_KEYS = (
    PrimaryKey("classes", ["cno"]),
    PrimaryKey("takes", ["sid", "cno"]),
    PrimaryKey("students", ["sid"]),
    PrimaryKey("instructors", ["tid"]),
    PrimaryKey("teaches", ["tid", "cno"]),
)
PERSON_FOREIGN_KEYS = (
    ForeignKey("takes", ["sid"], "students"),
    ForeignKey("teaches", ["tid"], "instructors"),
)
CLASS_FOREIGN_KEYS = (
    ForeignKey("takes", ["cno"], "classes"),
    ForeignKey("teaches", ["cno"], "classes"),
)
NORMALISED_KEYS = (*NORMALISED_PRIMARY_KEYS, *PERSON_FOREIGN_KEYS, *CLASS_FOREIGN_KEYS)
# Foreign key checks for each link table, keyed by rejection reason. Enrolments need no class
# check, since the classes are derived from the same rows.
PARENT_CHECKS = {
    "takes": {"unknown_student": ForeignKey("takes", ["sid"], "students")},
    "teaches": {
        "unknown_instructor": ForeignKey("teaches", ["tid"], "instructors"),
        "unknown_class": ForeignKey("teaches", ["cno"], "classes"),
    },
}


def read_imported_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four imported tables as is, including header rows and duplicates."""
    return read_tables(spark, data_dir, *PERSON_COLUMNS)


def drop_header_rows(tables: Tables) -> dict[str, DataFrame]:
    return {
        name: df.where(~is_header_row(PERSON_COLUMNS[name]))
        for name, df in tables.items()
    }


def filter_valid_person_ids(df: DataFrame, person_col: str) -> DataFrame:
    """Keep rows where ``person_col`` is neither null nor a header value."""
    return df.where(F.col(person_col) != person_col)


def get_latest_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the most recently loaded row per key, dropping rows with a null in any key column."""
    return get_latest_per_key(df.where(~has_null(key_cols)), key_cols, "row_no").drop(
        "row_no"
    )


def people(df: DataFrame, person_col: str) -> DataFrame:
    """Return the most recently loaded row for each student or instructor."""
    return get_latest_rows(filter_valid_person_ids(df, person_col), person_col)


def class_catalog(class_rows: DataFrame) -> DataFrame:
    """Return each class's name and credits from its most recently loaded row."""
    return get_latest_rows(
        class_rows.select("row_no", "cno", "cname", "credits"), "cno"
    )


def get_distinct_links(df: DataFrame, person_col: str) -> DataFrame:
    """Return the distinct (person, class) pairs in which neither id is null."""
    return df.select(person_col, "cno").where(~has_null([person_col, "cno"])).distinct()
