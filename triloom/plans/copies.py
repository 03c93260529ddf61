"""Working copies of source tables for named queries that modify their inputs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from triloom.sinks.warehouse import Create, Warehouse
from triloom.sources.tables import SCHEMAS, table_path


def create_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_name: str,
    *sources: str,
    **aliased_sources: str
) -> Warehouse:
    """Create a warehouse seeded with source tables, under their original names or aliases.

    The tables are shallow clones that reference the source files. No data is copied, and writes
    to the clones do not affect the sources.
    """
    warehouse = Warehouse.fresh(spark, warehouse_name)
    create_actions = [
        Create(
            table, StructType.fromDDL(SCHEMAS[source]), [table_path(data_dir, source)]
        )
        for table, source in {**dict(zip(sources, sources)), **aliased_sources}.items()
    ]
    warehouse.commit(*create_actions)
    return warehouse
