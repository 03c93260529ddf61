"""Schema inference for CSV feeds: column names from the header, types from a full scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.csv import csv_fields
from triloom.functions.dates import iso_date
from triloom.functions.logic import first_matching_case
from triloom.functions.numbers import decimal_number, integer
from triloom.operators.changes import CHANGE_COLUMN
from triloom.operators.rows import collect_bounded
from triloom.sources.csv_feeds import CsvDelivery, Feed

MAX_FEEDS = 10_000


def read_headers(landing_df: DataFrame) -> dict[str, list[str]]:
    """Parse each feed's first header line, omitting feeds where it is empty or badly quoted."""
    headers_df = (
        landing_df.where(F.col("line_no") == 1)
        .groupBy("feed")
        .agg(F.min_by("line", "line_id").alias("line"))
        .where(F.col("line") != "")
        .select("feed", csv_fields(F.col("line")).alias("fields"))
    )
    return dict(sorted(collect_bounded(headers_df.dropna(), MAX_FEEDS, "feeds")))


def column_names(header: Sequence[str]) -> list[str]:
    """Build unique column names, adding a position suffix to empty, duplicate or reserved ones."""
    names: dict[str, str] = {}
    for position, field in enumerate(header, start=1):
        name = field or f"column_{position}"
        while name.lower() in names or name == CHANGE_COLUMN:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


@dataclass(frozen=True)
class InferredTypes:
    """The inferred type and value count of each non-empty column, keyed by feed and position."""

    columns: Mapping[tuple[str, int], tuple[str, int]]

    def column(self, feed_name: str, position: int) -> tuple[str, int]:
        return self.columns.get((feed_name, position), ("string", 0))

    def typed(self, feed: Feed) -> Feed:
        """Return a copy of the feed with the inferred column types."""
        positions = enumerate(feed.columns, start=1)
        types = {
            name: self.column(feed.name, position)[0] for position, name in positions
        }
        return replace(feed, columns=types)


def infer_types(delivery: CsvDelivery) -> InferredTypes:
    """Infer the narrowest type that fits all values in each column. Collects one row per column."""
    value = F.col("value")
    narrowest_type = first_matching_case(
        {
            "bigint": integer(value).isNotNull(),
            "double": decimal_number(value).isNotNull(),
            "date": iso_date(value).isNotNull(),
        },
        otherwise="string",
    )
    type_counts_df = (
        delivery.accepted_lines()
        .select("feed", F.posexplode("fields").alias("index", "value"))
        .where(value != "")
        .groupBy(
            "feed", (F.col("index") + 1).alias("position"), narrowest_type.alias("fit")
        )
        .count()
    )
    value_type = F.col("fit")
    inferred_type = first_matching_case(
        {
            "bigint": F.every(value_type == "bigint"),
            "double": F.every(value_type.isin("bigint", "double")),
            "date": F.every(value_type == "date"),
        },
        otherwise="string",
    )
    stats = (
        type_counts_df.groupBy("feed", "position")
        .agg(inferred_type, F.sum("count"))
        .collect()
    )
    return InferredTypes({row[:2]: row[2:] for row in stats})
