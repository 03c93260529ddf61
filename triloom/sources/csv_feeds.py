"""Parsing and validation of CSV feeds against declared schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.csv import csv_fields, csv_value
from triloom.functions.dates import dashed_date
from triloom.functions.logic import first_matching_case
from triloom.functions.numbers import decimal_number, integer
from triloom.operators.rows import with_column_no_pushdown, union_all
from triloom.operators.skew import lookup_join

LINE_COLUMNS = ("line_id", "feed", "file_name", "line_no", "line", "written_at")
# Ordering columns for lines with the same key; higher values are more recent.
WRITE_ORDER = ("written_at", "line_id")

# Parsers for types that need stricter validation than Spark's casts provide.
_TYPE_PARSERS = {"bigint": integer, "double": decimal_number, "date": dashed_date}


def rejected_lines(lines_df: DataFrame, reason: Column) -> DataFrame:
    """Return the lines with a non-null rejection reason, in the quarantine table's schema."""
    annotated_df = lines_df.select(
        "feed", "file_name", "line_no", "line", reason.alias("reason")
    )
    return annotated_df.where(F.col("reason").isNotNull())


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules of a CSV feed.

    ``columns`` maps names to types in field order. Fields in ``required`` must not be empty. If
    ``jagged`` is set, lines may omit trailing fields, which are read as null.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    jagged: bool = False

    @classmethod
    def of_text(cls, name: str, columns: Iterable[str]) -> "Feed":
        """Create a feed whose columns are all strings."""
        return cls(name, dict.fromkeys(columns, "string"))

    def requiring(self, *names: str) -> "Feed":
        return replace(self, required=names)

    def with_types(self, **types: str) -> "Feed":
        return replace(self, columns={**self.columns, **types})

    def value(self, fields: Column, name: str) -> Column:
        """Parse a field as its declared type, returning null if it is empty, missing or invalid."""
        text = csv_value(fields, list(self.columns).index(name))
        data_type = self.columns[name]
        return (
            _TYPE_PARSERS[data_type](text)
            if data_type in _TYPE_PARSERS
            else text.try_cast(data_type)
        )

    def fault(self, fields: Column) -> Column:
        """Return the first validation error for a line's fields, or null if they are valid."""
        error_conditions = {
            "bad_quoting": fields.isNull(),
            "too_many_fields": F.size(fields) > len(self.columns),
        }
        if not self.jagged:
            error_conditions["too_few_fields"] = F.size(fields) < len(self.columns)
        for index, (name, data_type) in enumerate(self.columns.items()):
            if name in self.required:
                error_conditions[f"missing_{name}"] = csv_value(fields, index).isNull()
            if data_type != "string":
                has_value = csv_value(fields, index).isNotNull()
                error_conditions[f"bad_{name}"] = (
                    has_value & self.value(fields, name).isNull()
                )
        return first_matching_case(error_conditions)


def filter_feed_lines(landing_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Filter the landing lines to the given feeds."""
    return landing_df.where(F.col("feed").isin([feed.name for feed in feeds])).select(
        *LINE_COLUMNS
    )


@dataclass(frozen=True)
class CsvDelivery:
    """A batch of landing lines from one or more feeds, parsed and validated in a single pass.

    In addition to the landing columns, ``lines`` has ``fields``, ``skipped`` (true for headers and
    empty lines) and ``reason`` (null unless the line is rejected).
    """

    lines: DataFrame
    feeds: Mapping[str, Feed]

    @classmethod
    def of(
        cls, landing_df: DataFrame, feeds: Iterable[Feed], *, every_line: bool = False
    ) -> "CsvDelivery":
        """Parse and validate ``feeds``. ``every_line`` treats headers and empty lines as data."""
        feeds_by_name = {feed.name: feed for feed in feeds}
        lines_df = filter_feed_lines(landing_df, feeds_by_name.values())
        skipped = (
            F.lit(False)
            if every_line
            else (F.col("line_no") == 1) | (F.col("line") == "")
        )
        rejection_reasons = [
            F.when(F.col("feed") == name, feed.fault(F.col("fields")))
            for name, feed in feeds_by_name.items()
        ]
        validated_df = with_column_no_pushdown(
            lines_df, "fields", csv_fields(F.col("line"))
        ).withColumns(
            {
                "skipped": skipped,
                "reason": F.when(~skipped, F.coalesce(*rejection_reasons)),
            }
        )
        return cls(validated_df, feeds_by_name)

    def accepted_lines(self) -> DataFrame:
        return self.lines.where(_is_accepted())

    def records(self, feed_name: str, *line_columns: str) -> DataFrame:
        """Return a feed's accepted lines as typed rows, with any ``line_columns`` first."""
        feed = self.feeds[feed_name]
        fields = F.col("fields")
        values = [feed.value(fields, name).alias(name) for name in feed.columns]
        return (
            self.accepted_lines()
            .where(F.col("feed") == feed_name)
            .select(*line_columns, *values)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their file name, line number and rejection reason."""
        return rejected_lines(self.lines, F.col("reason"))

    def file_report(self) -> DataFrame:
        """Return per-file counts of loaded, rejected and skipped lines, and of null fields."""
        column_counts = [
            F.when(F.col("feed") == name, len(feed.columns))
            for name, feed in self.feeds.items()
        ]
        null_count = F.coalesce(*column_counts) - F.size(F.array_remove("fields", ""))
        return self.lines.groupBy("feed", "file_name").agg(
            F.count_if(_is_accepted()).alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count_if("skipped").alias("skipped_lines"),
            F.sum(F.when(_is_accepted(), null_count).otherwise(0)).alias("null_fields"),
        )

    def keyed_lines(self, key_columns: Mapping[str, str]) -> DataFrame:
        """Return the given feeds' accepted lines, adding each feed's key column as ``key``."""
        key_exprs = [
            F.when(
                F.col("feed") == feed_name,
                self.feeds[feed_name].value(F.col("fields"), column),
            )
            for feed_name, column in key_columns.items()
        ]
        lines_df = self.accepted_lines().where(F.col("feed").isin(*key_columns))
        return lines_df.withColumn("key", F.coalesce(*key_exprs))

    def judged_again(
        self, feed_names: Iterable[str], lines_df: DataFrame, reason: Column
    ) -> "CsvDelivery":
        """Revalidate with ``reason``. ``lines_df`` must hold all accepted lines of these feeds."""
        unchanged_df = self.lines.where(
            ~(_is_accepted() & F.col("feed").isin(*feed_names))
        )
        revalidated_df = lines_df.withColumn("reason", reason).select(
            *unchanged_df.columns
        )
        return replace(self, lines=unchanged_df.unionByName(revalidated_df))

    def unique_by(
        self, key: str, existing_tables: Mapping[str, DataFrame]
    ) -> "CsvDelivery":
        """Reject lines with a duplicate ``key`` in each feed that has that column.

        If a key is already in the feed's table in ``existing_tables``, all its lines are rejected.
        Otherwise, the accepted line with the lowest ``line_id`` is kept.
        """
        feed_names = [name for name, feed in self.feeds.items() if key in feed.columns]
        keyed_df = self.keyed_lines(dict.fromkeys(feed_names, key))
        existing_key_dfs = [
            existing_tables[name].select(
                F.lit(name).alias("feed"), F.col(key).alias("key")
            )
            for name in feed_names
            if name in existing_tables
        ]
        is_new_key = F.count("line_id") == F.count("*")
        first_ids_df = (
            union_all([keyed_df.select("feed", "key", "line_id"), *existing_key_dfs])
            .groupBy("feed", "key")
            .agg(F.when(is_new_key, F.min("line_id")).alias("winner"))
        )
        lines_df = lookup_join(
            keyed_df, first_ids_df, ["feed", "key"], "left", spread_by="line_id"
        )
        is_duplicate = ~F.col("line_id").eqNullSafe(F.col("winner"))
        return self.judged_again(
            feed_names, lines_df, F.when(is_duplicate, f"duplicate_{key}")
        )


def _is_accepted() -> Column:
    return ~F.col("skipped") & F.col("reason").isNull()
