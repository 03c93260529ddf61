"""College feed streams. Late data is never dropped: results depend on content, not arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triloom.catalog import query
from triloom.functions.logic import first_matching_case
from triloom.operators.keyed import lookup_by_key, find_candidate_keys
from triloom.operators.rows import union_all
from triloom.operators.skew import HotKeys
from triloom.plans.college import model
from triloom.plans.college.cleansing import INSTRUCTOR_COLUMNS, split_names
from triloom.plans.copies import create_seeded_warehouse
from triloom.scratch import cached
from triloom.sinks.loading import REJECTED_LINES, Ledger, held
from triloom.sinks.merged import MergedTable
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.csv_feeds import (
    LINE_COLUMNS,
    WRITE_ORDER,
    CsvDelivery,
    filter_feed_lines,
    rejected_lines,
)
from triloom.sources.tables import read_table_stream
from triloom.streaming.batches import Commit, deduplicate_stream, start_stream

ENROLMENTS = "ingested_enrolments"
CHECKED_ENROLMENTS = "checked_enrolments"
INSTRUCTORS = MergedTable.latest_wins("current_instructors", "tid", WRITE_ORDER)


def ingest_classes(
    landing_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming class records with integer credits to a table, and quarantine the rest."""
    feed = model.CLASS_FEED.requiring("credits")
    ledger = Ledger(warehouse, "class_ingest")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with held(CsvDelivery.of(batch_df, [feed])) as delivery:
            commit(
                Append(ENROLMENTS, delivery.records(feed.name, "line_id")),
                ledger.entry(REJECTED_LINES, delivery.rejects()),
            )

    return start_stream(
        filter_feed_lines(landing_df, [feed]),
        process_batch,
        warehouse,
        ledger.job,
        interval,
    )


def upsert_instructors(
    landing_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Split names, upsert each instructor's last-written record and quarantine invalid lines."""
    feed = model.INSTRUCTOR_FEED.requiring("tid", "name")
    ledger = Ledger(warehouse, "instructor_upsert")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with held(CsvDelivery.of(batch_df, [feed])) as delivery:
            valid_df, invalid_names_df = split_names(
                delivery.records(feed.name, *LINE_COLUMNS)
            )
            rejected_dfs = delivery.rejects(), rejected_lines(
                invalid_names_df, F.col("reason")
            )
            commit(
                INSTRUCTORS.update(
                    warehouse, valid_df.select(*INSTRUCTOR_COLUMNS, *WRITE_ORDER)
                ),
                ledger.entry(REJECTED_LINES, *rejected_dfs),
            )

    return start_stream(
        filter_feed_lines(landing_df, [feed]),
        process_batch,
        warehouse,
        ledger.job,
        interval,
    )


def check_enrolments(
    landing_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Validate each distinct incoming (student, class) pair once against the warehouse tables.

    Uses ``students``, plus ``class_rows`` or the ``takes`` table migrated from it.
    """
    feed = model.CLASS_FEED.requiring("sid", "cno")
    key_cols = ["sid", "cno"]

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        table_names = [
            name for name in ("class_rows", "takes") if name in warehouse
        ] or ["class_rows"]
        existing_df = union_all(
            df.select(*key_cols) for df in warehouse.tables(*table_names).values()
        )
        with cached(batch_df) as pairs_df:
            enrolled_df = find_candidate_keys(
                pairs_df, existing_df, key_cols
            ).withColumn("enrolled", F.lit(True))
            checked_df = pairs_df.join(enrolled_df, key_cols, "left")
            students_df = find_candidate_keys(
                pairs_df, warehouse.table("students"), "sid"
            )
            hot_keys = HotKeys.of(pairs_df, "sid")
            checked_df = lookup_by_key(
                checked_df, students_df, "sid", spread_by="cno", hot=hot_keys
            )
            outcome = first_matching_case(
                {
                    "unknown_student": ~F.col("found"),
                    "already_enrolled": F.col("enrolled"),
                },
                otherwise="new",
            )
            commit(
                Append(
                    CHECKED_ENROLMENTS,
                    checked_df.select(*key_cols, outcome.alias("outcome")),
                )
            )

    incoming_df = (
        CsvDelivery.of(landing_df, [feed]).records(feed.name).select(*key_cols)
    )
    return start_stream(
        deduplicate_stream(incoming_df),
        process_batch,
        warehouse,
        "enrolment_check",
        interval,
        "update",
    )


@query
def stream_class_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all class files into the enrolment table and return it."""
    warehouse = Warehouse.fresh(spark, "stream_class_ingest")
    ingest_classes(
        read_table_stream(spark, data_dir, "landing_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(ENROLMENTS)


@query
def stream_instructor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned instructors after a streaming upsert. Late files never overwrite newer data."""
    warehouse = Warehouse.fresh(spark, "stream_instructor_upsert")
    upsert_instructors(
        read_table_stream(spark, data_dir, "landing_lines"), warehouse
    ).awaitTermination()
    return INSTRUCTORS.read(warehouse).select(*INSTRUCTOR_COLUMNS, "line_id")


@query
def stream_enrolment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct streamed enrolment as unknown student, already enrolled or new."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "stream_enrolment_check", "students", "class_rows"
    )
    check_enrolments(
        read_table_stream(spark, data_dir, "landing_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(CHECKED_ENROLMENTS)
