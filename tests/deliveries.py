"""Build ``landing_lines`` test data from inline file contents."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from triloom.sources.literals import create_literal_table
from triloom.sources.tables import SCHEMAS


def make_landing_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]], day: int = 1
) -> DataFrame:
    """Build a landing DataFrame with one file per feed, named and timestamped by ``day``."""
    written_at = datetime(2024, 1, day)
    rows = [
        (
            day * 10_000 + index * 100 + line_no,
            feed,
            f"day{day}",
            line_no,
            line,
            written_at,
            written_at,
        )
        for index, (feed, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_literal_table(spark, rows, SCHEMAS["landing_lines"])
