"""Write operations on the app store tables. Each is a single commit, atomic across all tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.logic import first_matching_case
from triloom.functions.numbers import is_positive
from triloom.operators.changes import (
    CHANGE_COLUMN,
    count_changes,
    delete_entities,
    update_where,
)
from triloom.operators.keyed import find_candidate_keys, anti_join_grouped
from triloom.operators.keys import Tables
from triloom.operators.rows import build_count_table, union_all
from triloom.operators.skew import lookup_join
from triloom.plans.app_store import model
from triloom.plans.copies import create_seeded_warehouse
from triloom.scratch import materialize
from triloom.sinks.loading import Ledger, held
from triloom.sinks.warehouse import Append, Replace, Warehouse
from triloom.sources.csv_feeds import CsvDelivery
from triloom.sources.tables import read_table

DEPARTING_DEVELOPER = "Brindlequay Labs"
BUNDLE_OUTCOMES = "bundle_outcomes"
BUNDLE_FEEDS = tuple(
    feed.requiring(model.APP_COLUMNS[feed.name])
    for feed in model.FEEDS
    if feed.name in model.APP_COLUMNS
)

# Maps each feed to the output column that holds a bundle's line count for that feed.
BUNDLE_COUNTS = {
    "apps": "app_rows",
    "apps_categories": "category_rows",
    "key_benefits": "benefit_rows",
    "pricing_plans": "plan_rows",
    "pricing_plan_features": "feature_rows",
}


def validate_bundles(delivery: CsvDelivery, tables: Tables) -> DataFrame:
    """Return the ``outcome`` and per-feed line counts for each app referenced in the delivery.

    The outcome is the first match among ``no_app``, ``duplicate_app``, ``bad_plan_key`` (a plan id
    is null, duplicated or already stored), ``unknown_plan`` (a feature references a plan outside
    the bundle) and ``inserted``.
    """
    apps = delivery.records("apps")
    plans = delivery.records("pricing_plans", "line_id").select(
        "line_id", "id", "app_id"
    )
    features = delivery.records("pricing_plan_features").withColumnRenamed(
        "pricing_plan_id", "id"
    )
    duplicate_ids = plans.groupBy("id").count().where(F.col("count") > 1).select("id")
    conflicting_ids = duplicate_ids.union(
        find_candidate_keys(plans, tables["pricing_plans"], "id")
    )
    plan_key = ["id", "app_id"]
    violations = {
        "stored_app": find_candidate_keys(apps, tables["apps"], "id").toDF("app_id"),
        "null_plan": plans.where(F.col("id").isNull()),
        "taken_plan": lookup_join(
            plans, conflicting_ids, "id", "semi", spread_by="line_id"
        ),
        "unknown_plan": anti_join_grouped(
            features.select(plan_key).dropna().distinct(), plans, plan_key
        ),
    }
    lines = (
        delivery.keyed_lines(model.APP_COLUMNS)
        .select("key", "feed")
        .toDF("app_id", "fact")
    )
    flags = [
        df.select("app_id", F.lit(check).alias("fact"))
        for check, df in violations.items()
    ]

    def count_facts(*names: str) -> Column:
        return F.count_if(F.col("fact").isin(*names))

    outcome = first_matching_case(
        {
            "no_app": count_facts("apps") == 0,
            "duplicate_app": count_facts("apps", "stored_app") > 1,
            "bad_plan_key": count_facts("null_plan", "taken_plan") > 0,
            "unknown_plan": count_facts("unknown_plan") > 0,
        },
        otherwise="inserted",
    )
    counts = [count_facts(feed).alias(name) for feed, name in BUNDLE_COUNTS.items()]
    bundles = (
        union_all([lines, *flags])
        .groupBy("app_id")
        .agg(outcome.alias("outcome"), *counts)
    )
    # The candidate keys may include stored apps that the delivery does not reference.
    return bundles.where(F.greatest(*BUNDLE_COUNTS.values()) > 0)


def add_apps(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert each delivered app with all its rows, or quarantine them all; return the outcomes.

    The outcomes are committed with the rows, so a restart returns and reports the same results.
    """
    ledger = Ledger(warehouse, "add_apps")
    if not ledger.has_answered(landing, BUNDLE_FEEDS, BUNDLE_OUTCOMES):
        _commit_bundles(landing, ledger)
    bundles = warehouse.table(BUNDLE_OUTCOMES)
    inserted = bundles.where(F.col("outcome") == "inserted")
    totals = [
        F.zeroifnull(F.sum(column)).alias(table)
        for table, column in BUNDLE_COUNTS.items()
    ]
    warehouse.report("inserted_rows", inserted.agg(*totals).first().asDict())
    return bundles


def _commit_bundles(landing: DataFrame, ledger: Ledger) -> None:
    warehouse = ledger.warehouse
    with ledger.receive(landing, BUNDLE_FEEDS) as incoming:
        bundles = materialize(
            validate_bundles(incoming, warehouse.tables("apps", "pricing_plans"))
        )
        rejected = bundles.where("outcome <> 'inserted'").selectExpr(
            "app_id AS key", "outcome"
        )
        lines = incoming.keyed_lines(model.APP_COLUMNS)
        lines = lookup_join(lines, rejected, "key", "left", spread_by="line_id")
        with held(
            incoming.judged_again(incoming.feeds, lines, F.col("outcome"))
        ) as delivery:
            writes = [Append(feed, delivery.records(feed)) for feed in delivery.feeds]
            warehouse.commit(
                *writes, Replace(BUNDLE_OUTCOMES, bundles), *ledger.receipts(delivery)
            )


def remove_apps(tables: Tables, condition: Column, warehouse: Warehouse) -> DataFrame:
    """Cascade-delete matching apps from the five tables; return deleted and remaining row counts.

    ``tables`` may be the warehouse's own tables, in which case they are overwritten.
    """
    app_ids = materialize(tables["apps"].where(condition).select("id"))
    remaining = delete_entities(tables, model.APP_COLUMNS, app_ids)
    new = warehouse.commit(*(Replace(name, df) for name, df in remaining.items()))
    counts = build_count_table(
        "table_name",
        {name: {"old": tables[name], "remaining_rows": new[name]} for name in new},
    )
    deleted_rows = (F.col("old") - F.col("remaining_rows")).alias("deleted_rows")
    return counts.select("table_name", deleted_rows, "remaining_rows")


def halve_prices(warehouse: Warehouse, campaign: str) -> DataFrame:
    """Halve the price of every paid plan. Idempotent per ``campaign``.

    Returns the plans as of the campaign's commit, with an ``updated`` flag.
    """
    current_plans = warehouse.table("pricing_plans")
    price = F.col("price")
    halved = update_where(current_plans, is_positive(price), {"price": price / 2})
    written = warehouse.commit(
        Replace("pricing_plans", halved), change=f"halve-prices-{campaign}"
    )
    plans = written["pricing_plans"]
    warehouse.report("halved_prices", count_changes(plans, "updated"))
    return plans.withColumn("updated", F.col(CHANGE_COLUMN).isNotNull()).drop(
        CHANGE_COLUMN
    )


@query
def app_store_add_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each delivered app atomically into a copy of the store, and return the outcomes."""
    warehouse = model.store_copy(spark, data_dir, "app_store_add_apps")
    return add_apps(read_table(spark, data_dir, "landing_lines"), warehouse)


@query
def app_store_remove_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one developer's apps from a copy of the store, and count deleted rows per table."""
    warehouse = Warehouse.fresh(spark, "app_store_remove_apps")
    developer_filter = F.col("developer") == DEPARTING_DEVELOPER
    return remove_apps(model.store_tables(spark, data_dir), developer_filter, warehouse)


@query
def halve_paid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve every paid plan's price in a stored copy of the pricing plans, and return the copy."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "halve_paid_prices", "pricing_plans"
    )
    return halve_prices(warehouse, campaign="sale")
