"""Maintain an SCD Type 2 history of class names and credits as catalog files arrive."""

from pyspark.sql import DataFrame, SparkSession

from triloom.catalog import query
from triloom.operators.keyed import get_latest_per_key
from triloom.operators.skew import lookup_join
from triloom.operators.versions import build_version_history
from triloom.plans.college import model
from triloom.scratch import materialize
from triloom.sinks.loading import Ledger
from triloom.sinks.warehouse import Append, Replace, Warehouse
from triloom.sources.csv_feeds import WRITE_ORDER
from triloom.sources.tables import read_table

CATALOG_WRITES = "catalog_writes"
CLASS_HISTORY = "class_history"


def update_history(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update the stored history from new catalog files, and return it.

    All writes are retained, since a late-arriving file can turn a no-op write into the start of a
    version. Versions are recomputed only for classes that appear in the new files.
    """
    feed = model.CATALOG_FEED.requiring("cno")
    ledger = Ledger(warehouse, "update_history")
    with ledger.receive(landing, [feed]) as delivery:
        new_writes = materialize(
            _deduplicate_writes(delivery.records(feed.name, *WRITE_ORDER))
        )
        if CLASS_HISTORY in warehouse:
            affected_keys = new_writes.select("cno").distinct()
            existing_writes = lookup_join(
                warehouse.table(CATALOG_WRITES), affected_keys, "cno", "semi"
            )
            unchanged_history = lookup_join(
                warehouse.table(CLASS_HISTORY), affected_keys, "cno", "anti"
            )
            history = _build_class_history(
                _deduplicate_writes(existing_writes.unionByName(new_writes))
            ).unionByName(unchanged_history)
        else:
            history = _build_class_history(new_writes)
        changes = Append(CATALOG_WRITES, new_writes), Replace(CLASS_HISTORY, history)
        warehouse.commit(*changes, *ledger.receipts(delivery))
    return warehouse.table(CLASS_HISTORY)


def _deduplicate_writes(writes: DataFrame) -> DataFrame:
    return get_latest_per_key(writes, ["cno", "written_at"], "line_id")


def _build_class_history(writes: DataFrame) -> DataFrame:
    return build_version_history(writes, "cno", ["cname", "credits"], "written_at")


@query
def class_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each class's name and credits, with its validity period."""
    landing = read_table(spark, data_dir, "landing_lines")
    return update_history(landing, Warehouse.fresh(spark, "class_catalog_history"))
