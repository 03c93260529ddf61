"""Example user-defined row functions that parse free-text artwork fields."""

import re

from pyspark.sql import DataFrame, SparkSession

from triloom.catalog import query
from triloom.operators.user_logic import Record, flat_map_rows, map_rows
from triloom.sources.tables import read_table

_YEAR_PATTERN = re.compile(r"(?<![0-9])[0-9]{4}(?![0-9])")


def with_year(artwork: Record) -> Record:
    """Add ``year`` from the first four-digit number in ``date_text``: ``c. 1962`` gives 1962."""
    year_match = _YEAR_PATTERN.search(artwork["date_text"] or "")
    return {**artwork, "year": int(year_match[0]) if year_match else None}


def title_words(artwork: Record) -> list[Record]:
    """Return one record per word in the title, with its 1-based position."""
    words = enumerate((artwork["title"] or "").split(), start=1)
    return [
        {"doc_id": artwork["doc_id"], "position": position, "word": word}
        for position, word in words
    ]


@query
def user_map_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each artwork's free-text date using a Python map function."""
    dates_df = read_table(spark, data_dir, "artworks").select("doc_id", "date_text")
    return map_rows(dates_df, with_year, "doc_id bigint, date_text string, year int")


@query
def user_flat_map_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each artwork's title into one row per word using a Python flat-map function."""
    titles_df = read_table(spark, data_dir, "artworks").select("doc_id", "title")
    return flat_map_rows(
        titles_df, title_words, "doc_id bigint, position int, word string"
    )
