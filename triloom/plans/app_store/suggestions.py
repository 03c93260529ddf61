"""Predict an app's category from the text of its key benefits.

The model is a naive Bayes classifier that keeps every observed (term, category) pair. Smoothing
towards the corpus distribution downweights rare terms and gives unseen pairs zero weight, so the
model stays sparse. Log weights are stored as scaled integers (``votes``), so their sums are
independent of aggregation order and the results are deterministic.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.keys import Tables
from triloom.operators.ordering import get_top_per_group
from triloom.operators.rows import union_all
from triloom.operators.sizing import is_broadcast_sized, estimate_num_partitions
from triloom.operators.skew import HotKeys, lookup_join, skew_join, reduce_per_key
from triloom.plans.app_store import model
from triloom.scratch import materialize, materialize_with_metric
from triloom.session import run_concurrently
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.literals import create_literal_table

# Hold out one in this many labelled apps, selected by a hash of the app id.
HOLDOUT_MODULUS = 5

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_VOTES_PER_NAT = 1_000
# Each app has the same total weight, split across its terms, so long texts cannot bias the model.
_WEIGHT_PER_APP = 1_000_000
# Pseudocount weight added to each term, split across categories in proportion to their size.
_SMOOTHING = _WEIGHT_PER_APP
# Sentinel term shared by all apps. Real terms are never empty, so it cannot collide with one.
_ANY_APP = ""
# Approximate size ratios: in-memory terms to stored text, and in-memory vote sums to stored terms.
_TERM_SIZE_FACTOR = 64
_VOTE_SIZE_FACTOR = 32


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model: term weights (``cues``) and app counts (``sizes``) per ``category_id``."""

    cues: DataFrame
    sizes: DataFrame

    @classmethod
    def fit(cls, terms: DataFrame, labels: DataFrame) -> "CategoryModel":
        """Train on ``extract_app_terms`` output and distinct ``(app_id, category_id)`` pairs."""
        sizes, label_count = materialize_with_metric(
            labels.groupBy("category_id").agg(F.count("*").alias("apps")), F.sum("apps")
        )
        weight = F.ceil(_WEIGHT_PER_APP / F.count("*")).alias("weight")
        weights = terms.groupBy("app_id").agg(weight)
        labels = lookup_join(labels, weights, "app_id", spread_by="category_id")
        examples = skew_join(terms, labels, "app_id", spread_by=("term", "category_id"))
        weighted_count = F.sum("weight").alias("use")
        term_counts = materialize(
            examples.groupBy("term", "category_id").agg(weighted_count)
        )
        pseudocount = _SMOOTHING * (F.col("apps") / F.lit(label_count))
        votes = _to_log_votes(1 + F.col("use") / pseudocount).alias("votes")
        term_stats = lookup_join(term_counts, sizes, "category_id", spread_by="term")
        return cls(term_stats.select("term", "category_id", votes), sizes)

    @classmethod
    def open(cls, warehouse: Warehouse) -> "CategoryModel":
        return cls(warehouse.table("category_cues"), warehouse.table("category_sizes"))

    def store(self, warehouse: Warehouse) -> "CategoryModel":
        warehouse.commit(
            Replace("category_cues", self.cues), Replace("category_sizes", self.sizes)
        )
        return self.open(warehouse)

    def suggest(self, apps: DataFrame, terms: DataFrame) -> DataFrame:
        """Add each app's predicted ``category_id`` and its ``confidence`` against the runner-up.

        Larger categories have a higher prior, and the largest two are candidates even if no term
        matches. Each app's votes are aggregated in one task; otherwise every task would hold
        partial aggregates for all apps.
        """
        largest = self.sizes.orderBy(F.desc("apps"), "category_id").select(
            "category_id"
        )
        fallbacks = create_literal_table(
            apps.sparkSession, largest.take(2), largest.schema.toDDL()
        )
        sentinel_term = F.lit(_ANY_APP).alias("term")
        term_votes = union_all(
            [self.cues, fallbacks.select(sentinel_term, "category_id")]
        )
        tokens = union_all([terms, apps.select("app_id", sentinel_term)])

        def join_votes(df: DataFrame) -> DataFrame:
            return lookup_join(df, term_votes, "term", spread_by="app_id").drop("term")

        opts = HotKeys.of(terms, "app_id"), estimate_num_partitions(
            terms, _VOTE_SIZE_FACTOR
        )
        if is_broadcast_sized(term_votes):
            best = reduce_per_key(
                tokens, "app_id", lambda df: self._winners(join_votes(df)), *opts
            )
        else:
            best = reduce_per_key(join_votes(tokens), "app_id", self._winners, *opts)
        return apps.join(best, "app_id", "left")

    def _winners(self, app_votes: DataFrame) -> DataFrame:
        votes = F.zeroifnull(F.sum("votes")).alias("votes")
        vote_totals = app_votes.groupBy("app_id", "category_id").agg(votes)
        score = (F.col("votes") + _to_log_votes(F.col("apps"))).alias("score")
        scored = lookup_join(vote_totals, self.sizes, "category_id", spread_by="app_id")
        scored = scored.select("app_id", "category_id", score)
        log_odds = (F.max("score") - F.min("score")) / _VOTES_PER_NAT
        return (
            get_top_per_group(scored, "app_id", 2, F.desc("score"), "category_id")
            .groupBy("app_id")
            .agg(
                F.min_by("category_id", "position").alias("category_id"),
                (1 / (1 + F.exp(-log_odds))).alias("confidence"),
            )
        )


def _to_log_votes(factor: Column) -> Column:
    return F.ceil(_VOTES_PER_NAT * F.log(factor))


def _filter_benefits_with_text(key_benefits: DataFrame) -> DataFrame:
    return key_benefits.dropna(how="all", subset=["title", "description"]).dropna(
        subset="app_id"
    )


def extract_app_terms(key_benefits: DataFrame) -> DataFrame:
    """Tokenize benefit text into one row per ``app_id`` and distinct lowercase ``term``."""
    text = F.lower(F.concat_ws(" ", "title", "description"))
    term = F.explode(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)).alias("term")
    # A task holds all of its terms in memory, so it needs smaller partitions than a scan produces.
    df = _filter_benefits_with_text(key_benefits).select(
        "app_id", "title", "description"
    )
    repartitioned = df.repartition(
        estimate_num_partitions(df, _TERM_SIZE_FACTOR), *df.columns
    )
    return repartitioned.select("app_id", term).distinct()


def get_apps_with_text(tables: Tables) -> DataFrame:
    """Return the existing apps that have benefit text, with ``labelled`` and ``held_out`` flags."""
    sources = {
        "known": tables["apps"].withColumnRenamed("id", "app_id"),
        "described": _filter_benefits_with_text(tables["key_benefits"]),
        "labelled": tables["apps_categories"].dropna(),
    }
    apps = (
        union_all(
            df.select("app_id", F.lit(flag).alias("fact"))
            for flag, df in sources.items()
        )
        .groupBy("app_id")
        .agg(*(F.bool_or(F.col("fact") == flag).alias(flag) for flag in sources))
        .where(F.col("known") & F.col("described"))
    )
    is_sampled = F.pmod(F.xxhash64("app_id"), HOLDOUT_MODULUS) == 0
    return apps.select(
        "app_id", "labelled", (F.col("labelled") & is_sampled).alias("held_out")
    )


def accuracy(suggestions: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of the suggestions and of a majority-class baseline on labelled apps."""
    predictions = suggestions.select("app_id", F.col("category_id").alias("suggested"))
    category_counts = (
        lookup_join(labels, predictions, "app_id", spread_by="category_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("suggested") == F.col("category_id")).alias("right"),
        )
    )
    app_count = F.count("app_id")
    metrics = union_all([category_counts, predictions]).agg(
        app_count.alias("apps"),
        F.try_divide(F.sum("right"), app_count).alias("accuracy"),
        F.try_divide(F.max("members"), app_count).alias("best_constant_accuracy"),
    )
    return metrics.first().asDict()


def suggest_categories(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Train and save the model, write and return its suggestions, and report holdout accuracy."""
    inputs = extract_app_terms(tables["key_benefits"]), get_apps_with_text(tables)
    terms, apps = run_concurrently(
        warehouse.spark, [partial(materialize, df) for df in inputs]
    )
    hot = HotKeys.of(tables["apps_categories"], "app_id")
    labels = model.memberships(tables["apps_categories"])
    labels = materialize(
        lookup_join(labels, apps, "app_id", spread_by="category_id", hot=hot)
    )
    classifier = CategoryModel.fit(terms, labels.where(~F.col("held_out"))).store(
        warehouse
    )
    warehouse.commit(Replace("category_suggestions", classifier.suggest(apps, terms)))
    suggestions = warehouse.table("category_suggestions")
    holdout_metrics = accuracy(suggestions.where("held_out"), labels.where("held_out"))
    warehouse.report("category_suggestions", holdout_metrics)
    return suggestions


@query
def app_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every app with benefit text, training on 80% of the labelled apps."""
    warehouse = Warehouse.fresh(spark, "app_category_suggestions")
    return suggest_categories(model.store_tables(spark, data_dir), warehouse)
