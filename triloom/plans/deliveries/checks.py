"""Pre-load data quality checks for landed files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.skew import lookup_join
from triloom.plans.app_store.model import FEEDS as STORE_FEEDS
from triloom.plans.college.model import CATALOG_FEED, RAW_FEEDS
from triloom.scratch import materialize
from triloom.sources.csv_feeds import CsvDelivery, Feed
from triloom.sources.tables import read_table


def summarise_reject_reasons(landing_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Count lines that fail schema validation, and the files affected, by feed and reason."""
    rejected_df = CsvDelivery.of(landing_df, feeds).lines.dropna(subset="reason")
    return rejected_df.groupBy("feed", "reason").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("line_id").alias("first_line_id"),
    )


def find_duplicate_files(landing_df: DataFrame) -> DataFrame:
    """Find duplicate files within each feed, reporting the first to land as ``original_file``.

    Each file is fingerprinted with two sums of 64-bit hashes over its line numbers and contents,
    so no single task has to read an entire file.
    """
    checksums = [
        F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20)"))
        for seed in (1, 2)
    ]
    files_df = materialize(
        landing_df.groupBy("feed", "file_name").agg(
            F.array(*checksums).alias("content"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"].alias(
        "original_file"
    )
    originals_df = files_df.groupBy("feed", "content").agg(earliest_file)
    return (
        lookup_join(files_df, originals_df, ["feed", "content"], spread_by="file_name")
        .where(F.col("file_name") != F.col("original_file"))
        .select("feed", "file_name", "original_file", "line_count")
    )


@query
def landing_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV loads and count the lines that would be rejected, by feed and reason."""
    landing_df = read_table(spark, data_dir, "landing_lines")
    return summarise_reject_reasons(
        landing_df, [*RAW_FEEDS, CATALOG_FEED, *STORE_FEEDS]
    )


@query
def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files resent under a new name, which would produce duplicate rows if loaded."""
    return find_duplicate_files(read_table(spark, data_dir, "landing_lines"))
