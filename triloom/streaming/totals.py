"""Running totals kept in Spark's state store. Each micro-batch upserts the totals that changed.

There is no watermark, since rows must be counted however late they arrive. The state has one row
per key, and partial aggregation within each task prevents hot keys from causing skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triloom.catalog import query
from triloom.operators.sizing import estimate_size_bytes, repartition_small_scan
from triloom.plans.texts.words import aggregate_word_counts
from triloom.sinks.merged import MergedTable
from triloom.sinks.warehouse import Warehouse
from triloom.sources.tables import read_table, read_table_stream
from triloom.streaming.batches import Commit, start_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Counts only increase, so the stored row with the highest count is the latest for its key.
WORD_COUNTS = MergedTable.latest_wins("word_counts", "word", "occurrences")
DAILY_DELIVERIES = MergedTable.latest_wins(
    "daily_deliveries", ["feed", "written_day"], "line_count"
)


def aggregate_daily_deliveries(landing_df: DataFrame) -> DataFrame:
    """Count lines, files and late lines per feed and write date, for batch or streaming input."""
    is_late = F.col("landed_at") - F.col("written_at") > F.lit(LATE_ARRIVAL_THRESHOLD)
    return landing_df.groupBy("feed", F.to_date("written_at").alias("written_day")).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line_no") == 1).alias("file_count"),
        F.count_if(is_late).alias("late_lines"),
        F.max("landed_at").alias("last_landed_at"),
    )


def watch_deliveries(
    landing_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts running totals into ``daily_deliveries``."""
    return _start_upsert_stream(
        DAILY_DELIVERIES, aggregate_daily_deliveries(landing_df), warehouse, interval
    )


def count_arriving_words(
    texts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts running totals into ``word_counts``."""
    return _start_upsert_stream(
        WORD_COUNTS, aggregate_word_counts(texts), warehouse, interval
    )


def _start_upsert_stream(
    table: MergedTable, totals_df: DataFrame, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    def process_batch(updates_df: DataFrame, commit: Commit) -> None:
        commit(table.update(warehouse, updates_df, one_per_key=True))

    return start_stream(
        totals_df, process_batch, warehouse, table.name, interval, output_mode="update"
    )


@query
def stream_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery totals per feed and write date, including files that arrived days late."""
    warehouse = Warehouse.fresh(spark, "stream_daily_deliveries")
    watch_deliveries(
        read_table_stream(spark, data_dir, "landing_lines"), warehouse
    ).awaitTermination()
    return DAILY_DELIVERIES.read(warehouse)


@query
def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and return the cumulative count of each word."""
    warehouse = Warehouse.fresh(spark, "stream_word_count")
    size_bytes = estimate_size_bytes(read_table(spark, data_dir, "documents"))
    documents_df = repartition_small_scan(
        read_table_stream(spark, data_dir, "documents"), "doc_id", size_bytes
    )
    count_arriving_words(documents_df, warehouse).awaitTermination()
    return WORD_COUNTS.read(warehouse)
