"""Stream-stream join of pricing plans and apps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triloom.catalog import query
from triloom.plans.app_store.model import APPS_FEED, PLANS_FEED
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.csv_feeds import CsvDelivery
from triloom.sources.tables import read_table_stream
from triloom.streaming.batches import Commit, start_stream

APP_PLANS = "app_plans"
NUM_SALT_BUCKETS = 8


def match_plans(
    landing_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    num_salts: int = NUM_SALT_BUCKETS,
) -> StreamingQuery:
    """Join apps to plans, appending each match once, in the batch where its second side arrives.

    Either side can be arbitrarily late, so Spark's state store retains both indefinitely, and each
    batch looks up only its own apps. Salting spreads a hot app's plans over ``num_salts`` tasks, at
    the cost of replicating each app that many times. ``num_salts`` must not change across restarts.
    """
    apps_df, plans_df = (
        CsvDelivery.of(landing_df, [feed]).records(feed.name, "line_id")
        for feed in (APPS_FEED, PLANS_FEED.requiring("app_id"))
    )
    apps_df = apps_df.selectExpr(
        "line_id AS app_line_id", "id AS app_id", "title AS app_title"
    )
    plans_df = plans_df.selectExpr(
        "line_id AS plan_line_id", "app_id", "id AS plan_id", "price"
    )
    joined_df = apps_df.withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    ).join(
        plans_df.withColumn("salt", F.pmod(F.hash("plan_line_id"), F.lit(num_salts))),
        ["app_id", "salt"],
    )
    joined_df = joined_df.select(
        "app_line_id", "plan_line_id", "app_id", "app_title", "plan_id", "price"
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit(Append(APP_PLANS, batch_df))

    return start_stream(joined_df, process_batch, warehouse, "app_plan_join", interval)


@query
def stream_app_plan_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed pricing plan joined to its streamed app, regardless of arrival order."""
    warehouse = Warehouse.fresh(spark, "stream_app_plan_join")
    match_plans(
        read_table_stream(spark, data_dir, "landing_lines"), warehouse
    ).awaitTermination()
    return warehouse.table(APP_PLANS)
