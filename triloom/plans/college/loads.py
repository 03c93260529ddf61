"""Load the college CSV files into warehouse tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triloom.catalog import query
from triloom.operators.changes import delete_where
from triloom.operators.keys import ForeignKey, PrimaryKey
from triloom.operators.rows import build_count_table, union_all
from triloom.operators.screening import is_header_row, to_quarantine_rows
from triloom.plans.college import cleansing, normalise, updates
from triloom.plans.college.model import IMPORT_TABLES, RAW_FEEDS, STUDENT_FEED
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.key_checks import audit_keys
from triloom.sinks.loading import LOADED_FILES, REJECTED_ROWS, Ledger, held
from triloom.sinks.warehouse import Append, Create, Replace, Warehouse
from triloom.sources.csv_feeds import CsvDelivery, Feed
from triloom.sources.tables import read_table

IMPORT_PRIMARY_KEYS = (
    PrimaryKey("students", ["sid"]),
    PrimaryKey("instructors", ["tid"]),
    PrimaryKey("teaches", ["tid", "cno"]),
)
IMPORT_FOREIGN_KEY = ForeignKey("teaches", ["tid"], "instructors")
DELETED_HEADERS = "deleted_headers"

# Source feed for each clean table.
CLEAN_TABLE_FEEDS = {
    "student": "student",
    "instructor": "instructor",
    "takes": "class",
    "classes": "class",
    "teaches": "teaches",
}


def load_raw(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new files from the four feeds to ``raw_FEED`` tables; return per-file load stats."""
    ledger = Ledger(warehouse, "load_raw")
    with ledger.receive(landing, RAW_FEEDS) as delivery:
        appends = [
            Append(f"raw_{feed}", delivery.records(feed, "line_id"))
            for feed in delivery.feeds
        ]
        warehouse.commit(*appends, *ledger.receipts(delivery))
    return ledger.entries(LOADED_FILES)


def load_and_clean(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load new files, rebuild the five clean tables from the raw tables, and return row counts.

    Both stages are idempotent, so an interrupted run can be completed by rerunning it.
    """
    load_raw(landing, warehouse)
    raw_tables = {feed.name: warehouse.table(f"raw_{feed.name}") for feed in RAW_FEEDS}
    students = cleansing.parse_birth_dates(raw_tables["student"])
    instructors = cleansing.split_names(raw_tables["instructor"])
    classes = cleansing.split_classes(raw_tables["class"])
    results = {"student": students, "instructor": instructors, "class": classes}
    rejected_df = union_all(
        to_quarantine_rows(feed, result.rejected) for feed, result in results.items()
    )
    written_tables = warehouse.commit(
        Replace("student", students.accepted.select(*cleansing.STUDENT_COLUMNS)),
        Replace(
            "instructor", instructors.accepted.select(*cleansing.INSTRUCTOR_COLUMNS)
        ),
        Replace("takes", classes.takes.select(*cleansing.TAKES_COLUMNS)),
        Replace("classes", cleansing.get_most_common_variants(classes.variants)),
        Replace("teaches", raw_tables["teaches"].drop("line_id")),
        Replace(REJECTED_ROWS, rejected_df),
    )
    return build_count_table(
        "table_name",
        {
            table: {
                "source_rows": raw_tables[feed],
                "rejected_rows": written_tables[REJECTED_ROWS].where(
                    F.col("table_name") == feed
                ),
                "written_rows": written_tables[table],
            }
            for table, feed in CLEAN_TABLE_FEEDS.items()
        },
    )


def reload_students(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``student`` table from all student files, parsing ``dob`` as a date.

    Lines may omit trailing fields. Rejected lines go to a dedicated quarantine table, which is
    overwritten in the same commit.
    """
    feed = replace(STUDENT_FEED.with_types(dob="date"), jagged=True)
    with held(CsvDelivery.of(landing, [feed])) as delivery:
        warehouse.commit(
            Replace("student", delivery.records(feed.name, "line_id")),
            Replace("rejected_student_lines", delivery.rejects()),
        )
    return warehouse.table("student")


def create_text_tables(warehouse: Warehouse) -> None:
    """Create an empty table with an all-string schema for each feed, if it does not exist."""
    schemas = {
        IMPORT_TABLES[feed.name]: ", ".join(f"{name} string" for name in feed.columns)
        for feed in RAW_FEEDS
        if IMPORT_TABLES[feed.name] not in warehouse
    }
    warehouse.commit(
        *(Create(name, StructType.fromDDL(ddl)) for name, ddl in schemas.items())
    )


def import_files(landing: DataFrame, warehouse: Warehouse) -> Ledger:
    """Append new files to each feed's table by column position, and return the job's ledger.

    Header rows are loaded as data, as in a plain database CSV import. A second commit deletes them
    and records each one in the ledger.
    """
    create_text_tables(warehouse)
    feeds = [
        Feed(feed, dict(warehouse.table(name).dtypes))
        for feed, name in IMPORT_TABLES.items()
    ]
    ledger = Ledger(warehouse, "import_and_key")
    with ledger.receive(landing, feeds, every_line=True) as delivery:
        appends = [
            Append(name, delivery.records(feed)) for feed, name in IMPORT_TABLES.items()
        ]
        warehouse.commit(*appends, *ledger.receipts(delivery))

    deletions, headers = [], []
    for feed, name in IMPORT_TABLES.items():
        df = warehouse.table(name)
        is_header = is_header_row(df.columns[0])
        deletions.append(Replace(name, delete_where(df, is_header)))
        headers.append(df.where(is_header).select(F.lit(feed).alias("feed")))
    warehouse.commit(*deletions, ledger.entry(DELETED_HEADERS, *headers))
    return ledger


def import_and_key(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Import new files, check key constraints, and return cumulative row counts per feed."""
    ledger = import_files(landing, warehouse)
    tables = warehouse.tables(*IMPORT_TABLES.values())
    audit = audit_keys(
        tables, [*IMPORT_PRIMARY_KEYS, IMPORT_FOREIGN_KEY], warehouse, keep_rows=True
    )
    imported_counts = dict(
        ledger.entries(LOADED_FILES).groupBy("feed").sum("loaded_rows").collect()
    )
    violations = {
        key.table: {"bad_key_rows": audit.bad_rows[key.name]}
        for key in IMPORT_PRIMARY_KEYS
    }
    violations[IMPORT_FOREIGN_KEY.table]["orphan_rows"] = audit.bad_rows[
        IMPORT_FOREIGN_KEY.name
    ]
    metrics = {
        feed: {
            "imported_rows": imported_counts.get(feed, 0),
            "header_rows": ledger.entries(DELETED_HEADERS).where(F.col("feed") == feed),
            "final_rows": tables[name],
            **violations.get(name, {}),
        }
        for feed, name in IMPORT_TABLES.items()
    }
    return build_count_table("feed", metrics)


def build_database(
    landing: DataFrame,
    is_outdated: Column,
    new_assignments: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Import and normalise files, then insert the ``new_assignments`` that satisfy all constraints.

    An interrupted run can be completed by rerunning it. Returns row and key violation counts per
    table, and the number of assignments inserted and rejected.
    """
    import_files(landing, warehouse)
    normalise.split_wide_table(warehouse)
    normalise.delete_variants(warehouse, is_outdated)
    inserted, rejected_df = updates.offer_assignments(
        new_assignments, warehouse, batch="initial"
    )
    metrics = normalise.check_keys(warehouse)
    (rejected_count,) = rejected_df.agg(F.zeroifnull(F.sum("row_count"))).first()
    metrics["teaches"].update(inserted_rows=inserted, refused_rows=rejected_count)
    return build_count_table("table_name", metrics)


@query
def college_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four college feeds into typed tables, and return per-file load stats."""
    landing = read_table(spark, data_dir, "landing_lines")
    return load_raw(landing, Warehouse.fresh(spark, "college_raw_load"))


@query
def college_load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five clean tables from the raw college files, and return reconciliation counts."""
    landing = read_table(spark, data_dir, "landing_lines")
    return load_and_clean(landing, Warehouse.fresh(spark, "college_load_and_clean"))


@query
def student_reload_jagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a copy of the student table with typed dates in place of strings, and return it."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "student_reload_jagged", student="students"
    )
    return reload_students(read_table(spark, data_dir, "landing_lines"), warehouse)


@query
def college_import_and_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the college files as strings, delete header rows and count key violations."""
    landing = read_table(spark, data_dir, "landing_lines")
    return import_and_key(landing, Warehouse.fresh(spark, "college_import_and_key"))


@query
def college_import_remodel_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised college database, then insert assignments that pass its key checks."""
    return build_database(
        read_table(spark, data_dir, "landing_lines"),
        normalise.is_variant(**normalise.OUTDATED_VARIANT),
        read_table(spark, data_dir, "teaches"),
        Warehouse.fresh(spark, "college_import_remodel_insert"),
    )
