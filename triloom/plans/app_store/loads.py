"""Bulk loads of the app store: from CSV files into tables, and from tables into a database."""

import hashlib
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.keys import Tables
from triloom.operators.rows import build_count_table, union_all
from triloom.plans.app_store import model
from triloom.session import runs_in_one_process
from triloom.sinks.database import Database
from triloom.sinks.loading import REJECTED_LINES, Ledger, held
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.literals import create_literal_table
from triloom.sources.tables import read_table

DATABASE_URL_SETTING = "spark.triloom.database.url"


def bulk_load(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new files from the six feeds to their tables, and return load counts per table.

    Tables with an ``id`` are deduplicated on it: the first line is kept, later ones are rejected.
    """
    ledger = Ledger(warehouse, "bulk_load")
    feeds = [feed.name for feed in model.FEEDS]
    existing_tables = {
        feed: warehouse.table(feed) for feed in feeds if feed in warehouse
    }
    with (
        ledger.receive(landing, model.FEEDS) as incoming,
        held(incoming.unique_by("id", existing_tables)) as delivery,
    ):
        writes = [Append(feed, delivery.records(feed)) for feed in feeds]
        warehouse.commit(*writes, *ledger.receipts(delivery))

    def count_nulls_per_row(feed: str) -> DataFrame:
        df = warehouse.table(feed)
        null_count = sum(F.isnull(name).cast("int") for name in df.columns)
        return df.select(F.lit(feed).alias("feed"), null_count.alias("nulls"))

    all_feeds = create_literal_table(
        warehouse.spark, ([feed] for feed in feeds), "feed string"
    )
    rejected = ledger.entries(REJECTED_LINES).select("feed", "reason")
    return (
        union_all([all_feeds, rejected, *map(count_nulls_per_row, feeds)])
        .groupBy("feed")
        .agg(
            F.count("nulls").alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            F.zeroifnull(F.sum("nulls")).alias("null_fields"),
        )
    )


def load_database(
    tables: Tables, database: Database, load_id: str | None = None
) -> DataFrame:
    """Insert the tables into an external database atomically, and compare the row counts.

    ``load_id`` defaults to a hash of the rows, so retries are idempotent.
    SQL has no NaN or infinity, so these values are inserted as null; ``blanked_rows`` counts the
    affected rows. ``database_rows`` includes rows that existed before the load.
    """
    sanitized, to_count = {}, {}
    for name, df in tables.items():
        double_cols = [
            column for column, data_type in df.dtypes if data_type == "double"
        ]
        sanitized[name] = df.withColumns(
            {col: _finite_or_null(col) for col in double_cols}
        )
        is_unchanged = F.array(*map(_finite_or_null, double_cols)).eqNullSafe(
            F.array(*double_cols)
        )
        to_count[name] = {"source_rows": df, "blanked_rows": df.where(~is_unchanged)}
    database.insert(sanitized, load_id or _compute_content_hash(sanitized))
    database_counts = database.row_counts(tables).withColumnRenamed(
        "row_count", "database_rows"
    )
    return build_count_table("table_name", to_count).join(database_counts, "table_name")


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at the JDBC URL configured in ``spark.triloom.database.url``.

    If it is unset, a single-process session falls back to a new embedded Derby database for trial
    loads. Other processes cannot access an embedded database, so a cluster must set the URL.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    return Database.embedded(spark, tempfile.mkdtemp(prefix="triloom-database-"))


def _compute_content_hash(tables: Tables) -> str:
    """Return a hash of the tables' contents that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28, 0)").alias("hash")
    hashes = union_all(
        df.select(F.lit(name).alias("name"), row_hash) for name, df in tables.items()
    )
    sums = sorted(
        map(tuple, hashes.groupBy("name").agg(F.sum("hash").cast("string")).collect())
    )
    return hashlib.sha256(repr(sums).encode()).hexdigest()


def _finite_or_null(name: str) -> Column:
    return F.when(F.abs(name) < float("inf"), F.col(name))


@query
def app_store_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six app store feeds into typed tables, and count each table's rows and nulls."""
    landing = read_table(spark, data_dir, "landing_lines")
    return bulk_load(landing, Warehouse.fresh(spark, "app_store_bulk_load"))


@query
def app_store_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the five store tables into a relational database, and return the row counts."""
    tables = model.store_tables(spark, data_dir)
    return load_database(tables, get_configured_database(spark))
