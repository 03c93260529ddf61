"""Load the college's three document collections directly from landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.nesting import Collection
from triloom.operators.rows import union_all
from triloom.operators.screening import to_quarantine_rows
from triloom.operators.skew import HotKeys, lookup_join
from triloom.plans.college import model
from triloom.plans.college.documents import CLASS_DOCUMENTS
from triloom.sinks.loading import Ledger
from triloom.sinks.merged import MergedTable
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.csv_feeds import WRITE_ORDER
from triloom.sources.tables import read_table

ORPHAN_LINKS = "orphan_links"
# Key column of each collection that has nested classes.
PARENT_KEYS = {"student": "sid", "instructor": "tid"}

# Other jobs read these documents as plain tables, so updates are merged immediately.
_DOCUMENTS = {
    name: MergedTable.latest_wins(f"{name}_documents", key, WRITE_ORDER, max_pending=0)
    for name, key in PARENT_KEYS.items()
}
_LINKS = {
    name: MergedTable.latest_wins(f"{name}_links", [key, "cno"], WRITE_ORDER)
    for name, key in PARENT_KEYS.items()
}
_DESTINATIONS = [
    (model.CATALOG_FEED.requiring("cno"), CLASS_DOCUMENTS),
    (model.STUDENT_FEED.requiring("sid"), _DOCUMENTS["student"]),
    (model.INSTRUCTOR_FEED.requiring("tid"), _DOCUMENTS["instructor"]),
    (model.CLASS_FEED.requiring("sid", "cno"), _LINKS["student"]),
    (model.TEACHES_FEED.requiring("tid", "cno"), _LINKS["instructor"]),
]


def load_document_store(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new files from the five feeds into the collections, and return all documents.

    The latest line for each key replaces the whole record. Links are retained even if their student
    or instructor is missing, so files may arrive in any order and across any number of runs.
    """
    ledger = Ledger(warehouse, "load_document_store")
    with ledger.receive(landing, [feed for feed, _ in _DESTINATIONS]) as delivery:
        writes = [
            table.update(warehouse, delivery.records(feed.name, *WRITE_ORDER))
            for feed, table in _DESTINATIONS
        ]
        warehouse.commit(*writes, *ledger.receipts(delivery))
    _rebuild_child_collections(warehouse)
    return read_all_documents(warehouse)


def read_all_documents(warehouse: Warehouse) -> DataFrame:
    """Read each document's ``collection``, ``doc_id``, latest ``line_id`` and ``classes`` array."""
    documents = [
        CLASS_DOCUMENTS.read(warehouse).selectExpr("'class'", "cno", "line_id", "NULL")
    ]
    for name, key in PARENT_KEYS.items():
        nested = Collection.open(warehouse, name, key, "classes").nested()
        documents.append(nested.select(F.lit(name), key, "line_id", "classes"))
    return union_all(
        df.toDF("collection", "doc_id", "line_id", "classes") for df in documents
    )


def _rebuild_child_collections(warehouse: Warehouse) -> None:
    """Rebuild the child collections from the link tables, and record orphan links."""
    catalog = CLASS_DOCUMENTS.read(warehouse).drop(*WRITE_ORDER)
    writes, orphans = [], []
    for name, key in PARENT_KEYS.items():
        links = _LINKS[name].read(warehouse)
        parents = _DOCUMENTS[name].read(warehouse).select(key)
        join_options = {"spread_by": "line_id", "hot": HotKeys.of(links, key, "cno")}
        unmatched = lookup_join(links, parents, key, "anti", **join_options)
        orphans.append(
            to_quarantine_rows(
                name, unmatched.withColumn("reason", F.lit(f"unknown_{name}"))
            )
        )
        children = lookup_join(links, parents, key, "semi", **join_options)
        if name == "instructor":
            children = lookup_join(children, catalog, "cno", "left", **join_options)
            children = children.withColumn("grade", F.lit(None).cast("string"))
        children = children.select(key, "cno", "cname", "credits", "grade")
        writes.append(Replace(f"{name}_classes", children.sortWithinPartitions(key)))
    warehouse.commit(*writes, Replace(ORPHAN_LINKS, union_all(orphans)))


@query
def college_document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load class, student and instructor documents, nesting classes under each person."""
    landing = read_table(spark, data_dir, "landing_lines")
    return load_document_store(
        landing, Warehouse.fresh(spark, "college_document_store_load")
    )
