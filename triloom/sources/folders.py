"""Readers that convert directories of input files into landing lines.

Every load takes landing lines with the columns ``line_id``, ``feed``, ``file_name``, ``line_no``,
``line`` and ``written_at``. They come from a landing table or, via this module, from raw files.

Files listed in ``loaded_df`` by ``feed`` and ``file_name`` are skipped without being opened.
Modification times are not used for filtering, so late-arriving files are read regardless of age.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triloom.operators.rows import union_all
from triloom.scratch import materialize
from triloom.sources.csv_feeds import LINE_COLUMNS

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def csv_folder_lines(
    spark: SparkSession, folders: Mapping[str, str], loaded_df: DataFrame | None = None
) -> DataFrame:
    """Read the files in each feed's directory as numbered lines.

    Large files are split into blocks and read in parallel. Line numbers are derived from a running
    total of per-block line counts, so no single task has to process an entire file.
    """
    text_df = _read_text(spark, folders, loaded_df, whole_files=False)
    lines_df = materialize(text_df.withColumn("seq", F.monotonically_increasing_id()))
    block_keys = ["feed", "file_name", "block_start"]
    file_window = Window.partitionBy("feed", "file_name").orderBy("block_start")
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("seq").alias("last_seq"))
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - F.col("last_seq")).alias("shift")
        )
    )
    return _to_landing_lines(
        lines_df.join(offsets_df, block_keys), F.col("seq") + F.col("shift")
    )


def json_folder_lines(
    spark: SparkSession, folders: Mapping[str, str], loaded_df: DataFrame | None = None
) -> DataFrame:
    """Read each file in the feed directories as one row with ``line_no`` 1, even if multiline."""
    files_df = _read_text(spark, folders, loaded_df, whole_files=True)
    return _to_landing_lines(files_df, F.lit(1).cast("bigint"))


def _read_text(
    spark: SparkSession,
    folders: Mapping[str, str],
    loaded_df: DataFrame | None,
    whole_files: bool,
) -> DataFrame:
    def read_feed(feed: str, folder: str) -> DataFrame:
        paths = (
            [folder]
            if loaded_df is None
            else _list_new_files(spark, feed, folder, loaded_df)
        )
        text_df = spark.read.text(
            paths or folder, wholetext=whole_files, recursiveFileLookup=True
        )
        return text_df.where(F.lit(bool(paths))).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("written_at"),
            F.col("value").alias("line"),
        )

    return union_all(read_feed(feed, folder) for feed, folder in folders.items())


def _list_new_files(
    spark: SparkSession, feed: str, folder: str, loaded_df: DataFrame
) -> list[str]:
    """Collect the paths not yet loaded. Spark keeps a similar list on the driver for any scan."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    listing_df = files_df.select(
        "path", F.col("_metadata.file_path").alias("file_name")
    )
    new_files_df = listing_df.join(
        loaded_df.where(F.col("feed") == feed), "file_name", "anti"
    )
    return [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", row.path)
        for row in new_files_df.select("path").collect()
    ]


def _to_landing_lines(lines_df: DataFrame, line_no: Column) -> DataFrame:
    """Build landing lines with stable IDs: a 62-bit hash of feed and path plus the line number."""
    line_id = F.shiftrightunsigned(F.xxhash64("feed", "file_name"), 2) + line_no
    return lines_df.withColumns({"line_id": line_id, "line_no": line_no}).select(
        *LINE_COLUMNS
    )
