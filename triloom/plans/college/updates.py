"""Inserts and upserts for the college warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.changes import CHANGE_COLUMN, upsert_by_key
from triloom.operators.keyed import get_latest_per_key
from triloom.operators.keys import ForeignKey, PrimaryKey, validate_inserts
from triloom.operators.rows import union_all
from triloom.operators.screening import ValidationResult
from triloom.plans.college import model
from triloom.plans.copies import create_seeded_warehouse
from triloom.scratch import materialize
from triloom.sinks.loading import Ledger
from triloom.sinks.warehouse import Append, Replace, Warehouse
from triloom.sources.csv_feeds import LINE_COLUMNS, WRITE_ORDER, rejected_lines
from triloom.sources.tables import read_table

STUDENT_DOCUMENTS = "student_documents"
ASSIGNMENT_OUTCOMES = "assignment_outcomes"
REJECTED_ASSIGNMENTS = "refused_assignments"


def insert_placeholders(
    class_rows_df: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Insert a ``sid``-only placeholder row for each enrolled ID missing from ``students``."""
    tables = {"class_rows": class_rows_df, **warehouse.tables("students")}
    missing_ids_df = (
        ForeignKey("class_rows", ["sid"], "students").violations(tables).select("sid")
    )
    inserted_df = warehouse.commit(Append("students", missing_ids_df))["students"]
    return warehouse.report("placeholders", {"inserted_rows": inserted_df.count()})


def merge_students(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert student documents from new files and return all documents with their ``action``.

    The latest record for each student replaces the entire document. Documents store the write
    order of their source line, so a late-arriving file cannot overwrite newer data.
    """
    feed = model.STUDENT_FEED.requiring("sid")
    ledger = Ledger(warehouse, "merge_students")
    with ledger.receive(landing_df, [feed]) as delivery:
        records_df = delivery.records(feed.name, *WRITE_ORDER)
        latest_df = get_latest_per_key(records_df, "sid", WRITE_ORDER)
        existing_dfs = (
            [warehouse.table(STUDENT_DOCUMENTS)]
            if STUDENT_DOCUMENTS in warehouse
            else []
        )
        target_df = union_all([*existing_dfs, latest_df.limit(0)])
        merged_df = upsert_by_key(target_df, latest_df, "sid", WRITE_ORDER)
        committed = warehouse.commit(
            Replace(STUDENT_DOCUMENTS, merged_df), *ledger.receipts(delivery)
        )
    return (
        committed[STUDENT_DOCUMENTS]
        .drop(*WRITE_ORDER)
        .withColumnRenamed(CHANGE_COLUMN, "action")
    )


def insert_assignments(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append incoming assignments to ``teaches`` and return each valid line with its ``outcome``.

    Lines that would violate a key constraint are quarantined. Outcomes are committed with the
    rows, so a rerun with no new files returns the previous outcomes.
    """
    feed = model.TEACHES_FEED
    ledger = Ledger(warehouse, "insert_assignments")
    if not ledger.has_answered(landing_df, [feed], ASSIGNMENT_OUTCOMES):
        with ledger.receive(landing_df, [feed]) as delivery:
            validated_df = _validate_assignments(
                delivery.records(feed.name, *LINE_COLUMNS), warehouse, "line_id"
            )
            is_inserted = F.col("outcome") == "inserted"
            rejected_df = rejected_lines(
                validated_df, F.when(~is_inserted, F.col("outcome"))
            )
            warehouse.commit(
                Append(
                    "teaches", validated_df.where(is_inserted).select(*feed.columns)
                ),
                Replace(
                    ASSIGNMENT_OUTCOMES,
                    validated_df.select("line_id", *feed.columns, "outcome"),
                ),
                *ledger.receipts(delivery, rejected_df),
            )
    return warehouse.table(ASSIGNMENT_OUTCOMES)


def offer_assignments(
    assignments_df: DataFrame, warehouse: Warehouse, batch: str
) -> ValidationResult:
    """Validate and append ``(tid, cno)`` rows to ``teaches``. Idempotent per ``batch`` name.

    Input rows are deduplicated. Duplicates and other rejects are counted in ``refused_assignments``.
    """
    change_id = f"offer-assignments-{batch}"
    actions = []
    if not warehouse.has_applied(change_id):
        pair_counts_df = (
            assignments_df.groupBy("tid", "cno")
            .count()
            .withColumn("pair", F.struct("tid", "cno"))
        )
        validated_df = _validate_assignments(pair_counts_df, warehouse, "pair")
        is_inserted = F.col("outcome") == "inserted"
        rejected_df = validated_df.select(
            "tid",
            "cno",
            F.when(is_inserted, "duplicate_key")
            .otherwise(F.col("outcome"))
            .alias("reason"),
            (F.col("count") - is_inserted.cast("int")).alias("row_count"),
        )
        actions = [
            Append("teaches", validated_df.where(is_inserted).select("tid", "cno")),
            Append(REJECTED_ASSIGNMENTS, rejected_df.where("row_count > 0")),
        ]
    committed = warehouse.commit(*actions, change=change_id)
    return ValidationResult(committed["teaches"], committed[REJECTED_ASSIGNMENTS])


def _validate_assignments(
    assignments_df: DataFrame, warehouse: Warehouse, order_by: str
) -> DataFrame:
    """Check key constraints, skipping ``classes`` until a schema migration creates that table."""
    foreign_keys = model.PARENT_CHECKS["teaches"]
    if "classes" not in warehouse:
        foreign_keys = {
            reason: key
            for reason, key in foreign_keys.items()
            if key.parent != "classes"
        }
    tables = warehouse.tables("teaches", *(key.parent for key in foreign_keys.values()))
    primary_key = PrimaryKey("teaches", ["tid", "cno"])
    return materialize(
        validate_inserts(assignments_df, tables, primary_key, foreign_keys, order_by)
    )


@query
def students_insert_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``students`` after inserting a placeholder for each missing enrolled ID."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "students_insert_placeholders", "students"
    )
    insert_placeholders(read_table(spark, data_dir, "class_rows"), warehouse)
    return warehouse.table("students")


@query
def students_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed student files and return each document with its merge action."""
    warehouse = Warehouse.fresh(spark, "students_merge_delivery")
    documents_df = model.people(read_table(spark, data_dir, "students"), "sid")
    warehouse.commit(Replace(STUDENT_DOCUMENTS, documents_df))
    return merge_students(read_table(spark, data_dir, "landing_lines"), warehouse)


@query
def teaches_checked_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert teaching assignments subject to key constraints and return each row's outcome."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "teaches_checked_insert", "teaches", "instructors"
    )
    return insert_assignments(read_table(spark, data_dir, "landing_lines"), warehouse)
