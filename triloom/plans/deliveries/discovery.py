"""Schema inference for CSV and JSON feeds, based on a full scan of the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.search import profile_fields
from triloom.sinks.loading import REJECTED_LINES, held
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.csv_feeds import CsvDelivery, Feed, rejected_lines
from triloom.sources.csv_inference import column_names, infer_types, read_headers
from triloom.sources.json_feeds import array_elements, select_documents
from triloom.sources.literals import create_literal_table
from triloom.sources.tables import read_table

JSON_FEEDS = ("artists", "artworks")

_REPORT_SCHEMA = "feed string, position int, column_name string, inferred_type string, filled_rows bigint"


def load_inferred(landing_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load each CSV feed into ``inferred_FEED`` and return the inferred schemas for review.

    New values can change a column's type, so every run is a full refresh from all files.
    Lines from feeds without a usable header are quarantined.
    """
    headers = read_headers(landing_df)
    no_header_df = rejected_lines(
        landing_df.where(~F.col("feed").isin(*headers)), F.lit("no_header")
    )
    quarantine_table = f"inferred_{REJECTED_LINES}"
    if not headers:
        warehouse.commit(Replace(quarantine_table, no_header_df))
        return create_literal_table(warehouse.spark, [], _REPORT_SCHEMA)

    feeds = [
        Feed.of_text(feed, column_names(header)) for feed, header in headers.items()
    ]
    with held(CsvDelivery.of(landing_df, feeds)) as delivery:
        inferred_types = infer_types(delivery)
        typed_delivery = CsvDelivery(
            delivery.lines, {feed.name: inferred_types.typed(feed) for feed in feeds}
        )
        actions = [
            Replace(f"inferred_{feed}", typed_delivery.records(feed))
            for feed in headers
        ]
        warehouse.commit(
            *actions,
            Replace(quarantine_table, delivery.rejects().unionByName(no_header_df)),
        )
    report_rows = [
        (feed, position, name, *inferred_types.column(feed, position))
        for feed, header in headers.items()
        for position, name in enumerate((field or None for field in header), start=1)
    ]
    return create_literal_table(warehouse.spark, report_rows, _REPORT_SCHEMA)


@query
def csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV feeds using schema inference and return the inferred columns and types."""
    landing_df = read_table(spark, data_dir, "landing_lines").where(
        ~F.col("feed").isin(*JSON_FEEDS)
    )
    return load_inferred(landing_df, Warehouse.fresh(spark, "csv_load_inferred"))


@query
def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed JSON documents, reporting each field's types and missing count."""
    with array_elements(
        read_table(spark, data_dir, "landing_lines"), *JSON_FEEDS
    ) as elements:
        return profile_fields(select_documents(elements), "feed")
