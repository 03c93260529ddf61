"""Text output with one line per row and one file per partition."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.json import to_json_record

RUN_TIME_FORMAT = "%Y_%m_%d_%H_%M_%S"


def build_run_folder_path(parent_dir: str) -> str:
    """Return a path under ``parent_dir`` named with the current UTC timestamp."""
    return f"{parent_dir}/{datetime.now(UTC):{RUN_TIME_FORMAT}}"


def write_lines(
    df: DataFrame, line: Column, output_dir: str, mode: str = "errorifexists"
) -> None:
    """Write the value of ``line`` for each row. Nulls are written as the string ``null``."""
    df.select(F.coalesce(line.cast("string"), F.lit("null"))).write.mode(mode).text(
        output_dir
    )


def write_log(df: DataFrame, log_dir: str) -> None:
    """Append the rows to a log directory as JSON Lines."""
    write_lines(df, to_json_record("*"), log_dir, mode="append")
