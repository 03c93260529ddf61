"""App store reports and read-optimised copies of its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.documents.nesting import attach_array, nest_children
from triloom.functions.numbers import is_positive_finite
from triloom.operators.keyed import collect_sorted_values
from triloom.operators.keys import Tables
from triloom.operators.ordering import cluster_by_range
from triloom.operators.sketches import approx_quantiles_by_group
from triloom.operators.skew import HotKeys, lookup_join, skew_join
from triloom.plans.app_store import model
from triloom.plans.key_checks import audit_keys
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.tables import read_table

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_listings(tables: Tables) -> DataFrame:
    """Build a nested document per app with its categories, benefit count, plans and plan features.

    Orphan rows are dropped before aggregation, to avoid collecting arrays that no document uses.
    """
    apps = tables["apps"].select(F.col("id").alias("app_id"), "title")
    plans = tables["pricing_plans"].select("app_id", "id", "title", "price")
    features = (
        tables["pricing_plan_features"]
        .withColumnRenamed("pricing_plan_id", "id")
        .dropna()
    )
    plan_key = ["app_id", "id"]
    hot = HotKeys(
        [(plans, "app_id"), (tables["apps_categories"], "app_id"), (features, plan_key)]
    )

    def drop_orphans(df: DataFrame, spread_by: str) -> DataFrame:
        app_ids = apps.select("app_id")
        return lookup_join(df, app_ids, "app_id", "semi", spread_by=spread_by, hot=hot)

    plans = drop_orphans(plans, "id")
    features = lookup_join(features, plans.select(*plan_key), plan_key, "semi", hot=hot)
    plans = attach_array(
        plans,
        collect_sorted_values(features, plan_key, "feature", "features"),
        plan_key,
    )
    categories = drop_orphans(
        model.memberships(tables["apps_categories"]), "category_id"
    )
    category_lists = collect_sorted_values(
        categories, "app_id", "category_id", "category_ids"
    )
    benefit_counts = (
        tables["key_benefits"].groupBy("app_id").agg(F.count("*").alias("benefits"))
    )

    documents = attach_array(apps, category_lists, "app_id")
    documents = documents.join(benefit_counts, "app_id", "left").fillna({"benefits": 0})
    return nest_children(documents, plans, "app_id", "plans").withColumnRenamed(
        "app_id", "id"
    )


def summarise_categories(tables: Tables) -> DataFrame:
    """Return the app count, mean rating, free app count and paid plan statistics per category."""
    paid_price = F.when(is_positive_finite(F.col("price")), F.col("price"))
    plan_stats = (
        tables["pricing_plans"]
        .groupBy("app_id")
        .agg(
            F.bool_or(F.col("price") == 0).alias("has_free_plan"),
            F.count(paid_price).alias("paid_plans"),
            F.sum(paid_price).alias("paid_total"),
        )
    )
    rating = F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating")
    apps = tables["apps"].select(F.col("id").alias("app_id"), rating)
    hot = HotKeys.of(tables["apps_categories"], "app_id")
    members = model.memberships(tables["apps_categories"])
    for lookup, how in ((apps, "inner"), (plan_stats, "left")):
        members = lookup_join(
            members, lookup, "app_id", how, spread_by="category_id", hot=hot
        )
    return members.groupBy("category_id").agg(
        F.count("*").alias("app_count"),
        F.avg("rating").alias("mean_rating"),
        F.count_if("has_free_plan").alias("free_apps"),
        F.zeroifnull(F.sum("paid_plans")).alias("paid_plans"),
        F.try_divide(F.sum("paid_total"), F.sum("paid_plans")).alias("mean_paid_price"),
    )


def compute_price_quantiles(tables: Tables) -> DataFrame:
    """Return the exact paid plan count and approximate price quantiles per category."""
    paid_plans = (
        tables["pricing_plans"].where(is_positive_finite(F.col("price"))).drop("title")
    )
    categories = tables["apps_categories"]
    prices = skew_join(
        paid_plans,
        model.memberships(categories),
        "app_id",
        spread_by=("id", "category_id"),
        hot=(HotKeys.of(paid_plans, "app_id"), HotKeys.of(categories, "app_id")),
    )
    quantiles = approx_quantiles_by_group(
        prices, "category_id", "price", PRICE_QUANTILES
    )
    return quantiles.withColumnRenamed("value_count", "paid_plans")


def write_clustered_by_rating(apps: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all apps to ``apps_by_rating``, clustered so that rating filters skip most files."""
    write = Replace("apps_by_rating", cluster_by_range(apps, "rating", "id"))
    return warehouse.commit(write)[write.table]


@query
def app_listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one document per app, with its plans and their features nested."""
    documents = build_listings(
        model.store_tables(spark, data_dir)
    ).sortWithinPartitions("id")
    warehouse = Warehouse.fresh(spark, "app_listing_documents")
    return warehouse.commit(Replace("app_listings", documents))["app_listings"]


@query
def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise app counts, ratings, free apps and paid prices by category."""
    return summarise_categories(model.store_tables(spark, data_dir))


@query
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 95th percentile of paid prices per category."""
    return compute_price_quantiles(model.store_tables(spark, data_dir))


@query
def apps_rating_range_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps rated from 4 to 4.5, read from a copy clustered by rating."""
    warehouse = Warehouse.fresh(spark, "apps_rating_range_copy")
    apps = write_clustered_by_rating(read_table(spark, data_dir, "apps"), warehouse)
    apps_in_range = apps.where(F.col("rating").between(4.0, 4.5))
    return apps_in_range.select("id", "title", "developer", "rating", "reviews_count")


@query
def app_store_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations: missing apps and plans that child rows reference."""
    warehouse = Warehouse.fresh(spark, "app_store_reference_audit")
    tables = model.store_tables(spark, data_dir)
    return audit_keys(tables, model.FOREIGN_KEYS, warehouse).missing_parents()


@query
def misfiled_plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose ``app_id`` differs from their plan's; deleting by app would miss them."""
    tables = model.store_tables(spark, data_dir)
    features = tables["pricing_plan_features"]
    counts = features.groupBy("pricing_plan_id", "app_id").agg(
        F.count("*").alias("feature_rows")
    )
    plans = (
        tables["pricing_plans"]
        .select("id", "app_id")
        .toDF("pricing_plan_id", "plan_app_id")
    )
    hot = HotKeys.of(features, "pricing_plan_id")
    joined = lookup_join(counts, plans, "pricing_plan_id", spread_by="app_id", hot=hot)
    return joined.where(F.col("app_id") != F.col("plan_app_id"))
