"""College documents: students and instructors with nested classes, and a class catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.conditions import Field
from triloom.documents.nesting import Collection, search_children
from triloom.documents.search import find
from triloom.operators.keyed import lookup_by_key
from triloom.operators.keys import Tables
from triloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join, skew_join
from triloom.plans.college import model
from triloom.sinks.loading import Ledger
from triloom.sinks.merged import MergedTable
from triloom.sinks.warehouse import Warehouse
from triloom.sources.csv_feeds import WRITE_ORDER
from triloom.sources.tables import read_table

CLASS_DOCUMENTS = MergedTable.latest_wins("class_documents", "cno", WRITE_ORDER)


def build_student_collection(tables: Tables) -> Collection:
    """Build one document per student, with the latest row for each of their classes as children."""
    class_rows = tables["class_rows"]
    valid_ids = (
        model.filter_valid_person_ids(tables["students"], "sid")
        .select("sid")
        .distinct()
    )
    classes = lookup_join(
        model.get_latest_rows(class_rows, "sid", "cno"),
        valid_ids,
        "sid",
        "semi",
        spread_by="cno",
        hot=HotKeys.of(model.filter_valid_person_ids(class_rows, "sid"), "sid"),
    )
    students = model.people(tables["students"], "sid")
    return Collection("student", "sid", students, {"classes": classes})


def build_instructor_collection(tables: Tables) -> Collection:
    """Build one document per instructor, with the classes they teach as children."""
    hot = HotKeys.of(tables["teaches"], "tid", "cno")
    valid_ids = (
        model.filter_valid_person_ids(tables["instructors"], "tid")
        .select("tid")
        .distinct()
    )
    links = model.get_distinct_links(tables["teaches"], "tid")
    links = lookup_join(links, valid_ids, "tid", "semi", spread_by="cno", hot=hot)
    catalog = model.class_catalog(tables["class_rows"])
    classes = lookup_join(links, catalog, "cno", "left", spread_by="tid", hot=hot)
    instructors = model.people(tables["instructors"], "tid")
    documents = instructors.withColumnRenamed("name", "instructor_name")
    return Collection("instructor", "tid", documents, {"classes": classes})


def upsert_catalog(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new catalog files into the class documents, and return the collection.

    The latest line by write order replaces the whole record, so file load order does not matter.
    """
    feed = model.CATALOG_FEED.requiring("cno")
    ledger = Ledger(warehouse, "upsert_catalog")
    with ledger.receive(landing, [feed]) as delivery:
        updates = delivery.records(feed.name, *WRITE_ORDER)
        warehouse.commit(
            CLASS_DOCUMENTS.update(warehouse, updates), *ledger.receipts(delivery)
        )
    return CLASS_DOCUMENTS.read(warehouse)


@query
def class_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one document per class number, using its latest catalog line."""
    landing = read_table(spark, data_dir, "landing_lines")
    documents = upsert_catalog(
        landing, Warehouse.fresh(spark, "class_documents_upsert")
    )
    return documents.select("cno", "cname", "credits", "line_id")


@query
def student_documents_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the student collection, and return each student with their classes nested."""
    students = build_student_collection(model.read_imported_tables(spark, data_dir))
    return students.store(Warehouse.fresh(spark, "student_documents_build")).nested()


def _store_instructor_collection(spark: SparkSession, data_dir: str) -> Collection:
    instructors = build_instructor_collection(
        model.read_imported_tables(spark, data_dir)
    )
    return instructors.store(Warehouse.fresh(spark, "instructor_documents"))


@query
def instructor_documents_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the instructor collection, and return each instructor with their classes nested."""
    return _store_instructor_collection(spark, data_dir).nested()


@query
def instructor_classes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes assigned to the placeholder instructor ``staff``."""
    return _store_instructor_collection(spark, data_dir).children_of("staff", "classes")


@query
def instructor_classes_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instructor and class taught, including instructors with no classes."""
    return _store_instructor_collection(spark, data_dir).walk("classes")


@query
def three_credit_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-credit classes, with one row for each linked student or instructor."""
    tables = model.read_imported_tables(spark, data_dir)
    collections = [
        build_student_collection(tables),
        build_instructor_collection(tables),
    ]
    return search_children(collections, "classes", Field("credits").equals(3))


@query
def current_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students whose latest row has the status ``CUR``."""
    students = model.people(read_table(spark, data_dir, "students"), "sid")
    return find(students, Field("status").equals("CUR"))


@query
def student_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each enrolled student id, returning a match flag and the student's details."""
    tables = model.read_imported_tables(spark, data_dir)
    ids = tables["class_rows"].select("sid").where(F.col("sid").isNotNull()).distinct()
    return lookup_by_key(
        ids, model.people(tables["students"], "sid"), "sid", hot=NO_HOT_KEYS
    )


@query
def student_class_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join student rows to class rows on student id (many-to-many)."""
    tables = model.read_imported_tables(spark, data_dir)
    row_number_cols = ("student_row_no", "class_row_no")
    students, classes = (
        model.filter_valid_person_ids(tables[name], "sid").withColumnRenamed(
            "row_no", column
        )
        for name, column in zip(("students", "class_rows"), row_number_cols)
    )
    return skew_join(students, classes, "sid", spread_by=row_number_cols).select(
        *row_number_cols, "sid", "fname", "lname", "cno", "cname", "credits", "grade"
    )
