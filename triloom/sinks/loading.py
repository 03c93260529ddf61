"""Exactly-once file ingestion into a warehouse.

A load commits its rows, rejected records and file names atomically. Later runs skip the recorded
files, so a load is safe to rerun after an interruption or as new files arrive. Files are assumed
to be complete on arrival and immutable.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.documents.edits import DOC_ID, get_next_id
from triloom.operators.ordering import add_row_numbers
from triloom.operators.rows import union_all
from triloom.operators.skew import lookup_join
from triloom.scratch import cached
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.csv_feeds import CsvDelivery, Feed, filter_feed_lines
from triloom.sources.json_feeds import (
    JsonFeed,
    array_elements,
    select_documents,
    select_rejected_elements,
)

LOADED_FILES = "loaded_files"
REJECTED_LINES = "rejected_lines"
REJECTED_DOCUMENTS = "rejected_documents"
REJECTED_ROWS = "rejected_rows"


@contextmanager
def held(delivery: CsvDelivery) -> Iterator[CsvDelivery]:
    """Cache the delivery so that it is read and parsed once for all outputs of a ``with`` block."""
    with cached(delivery.lines) as lines_df:
        yield replace(delivery, lines=lines_df)


@dataclass(frozen=True)
class Ledger:
    """Tracks one job's loaded files and rejected records in audit tables shared by all jobs."""

    warehouse: Warehouse
    job: str

    def entry(self, table: str, *dfs: DataFrame) -> Append:
        """Build an action that appends rows to an audit table, tagged with this job's name."""
        return Append(
            table, union_all(dfs).select(F.lit(self.job).alias("job"), "*"), widen=True
        )

    def entries(self, table: str) -> DataFrame:
        """Return this job's rows from an audit table, across all runs."""
        return self.warehouse.table(table).where(F.col("job") == self.job).drop("job")

    def loaded_files(self) -> DataFrame | None:
        """Return this job's loaded ``feed``/``file_name`` pairs, or None if the table is absent."""
        if LOADED_FILES not in self.warehouse:
            return None
        return self.entries(LOADED_FILES).select("feed", "file_name")

    def new_lines(self, landing_df: DataFrame) -> DataFrame:
        """Return the landing lines from files that this job has not loaded yet."""
        loaded_df = self.loaded_files()
        if loaded_df is None:
            return landing_df
        return lookup_join(
            landing_df, loaded_df, loaded_df.columns, "anti", spread_by="line_id"
        )

    def has_answered(
        self, landing_df: DataFrame, feeds: Iterable[Feed], output_table: str
    ) -> bool:
        """Return whether ``output_table`` exists and ``feeds`` have no new files to load."""
        return (
            output_table in self.warehouse
            and self.new_lines(filter_feed_lines(landing_df, feeds)).isEmpty()
        )

    def receive(
        self, landing_df: DataFrame, feeds: Iterable[Feed], *, every_line: bool = False
    ) -> AbstractContextManager[CsvDelivery]:
        """Open the new files of ``feeds`` as a cached delivery. Commit it with its ``receipts``."""
        return held(
            CsvDelivery.of(self.new_lines(landing_df), feeds, every_line=every_line)
        )

    def receipts(
        self, delivery: CsvDelivery, *extra_rejected_dfs: DataFrame
    ) -> list[Append]:
        """Build actions to quarantine a delivery's rejected lines and mark its files as loaded."""
        return [
            self.entry(REJECTED_LINES, delivery.rejects(), *extra_rejected_dfs),
            self.entry(LOADED_FILES, delivery.file_report()),
        ]


def load_documents(
    landing_df: DataFrame, feed: JsonFeed, warehouse: Warehouse
) -> DataFrame:
    """Append documents from new files to the collection named after the feed, and return it.

    Each document gets a ``doc_id`` greater than any existing ID, the declared columns, and a
    ``document`` variant with all source fields. Missing columns are added to the collection.
    """
    ledger = Ledger(warehouse, f"load_{feed.name}")
    first_id = get_next_id(warehouse.table(feed.name)) if feed.name in warehouse else 1
    with array_elements(ledger.new_lines(landing_df), feed.name) as parsed_df:
        elements_df = add_row_numbers(parsed_df, DOC_ID, start=first_id)
        documents_df = feed.with_columns(select_documents(elements_df)).select(
            DOC_ID, *feed.columns, "document", "line_id", "position"
        )
        file_stats_df = elements_df.groupBy("feed", "file_name").agg(
            F.count(F.when(F.col("reason").isNull(), F.col("position"))).alias(
                "loaded_rows"
            ),
            F.count("reason").alias("rejected_rows"),
        )
        warehouse.commit(
            Append(feed.name, documents_df, widen=True),
            ledger.entry(REJECTED_DOCUMENTS, select_rejected_elements(elements_df)),
            ledger.entry(LOADED_FILES, file_stats_df),
        )
    return warehouse.table(feed.name)
