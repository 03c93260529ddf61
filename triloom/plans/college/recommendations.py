"""Recommend classes based on co-enrolment.

Classes form communities taken by the same students, such as programmes of study. Communities are
detected by label propagation over the full bipartite graph of students and classes, so no class
pairs are generated and the model has a fixed size per class. A class is scored by its global
popularity, plus its popularity within its community if the student takes classes in it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.communities import detect_item_communities
from triloom.operators.ordering import add_global_rank, get_top_per_group
from triloom.operators.rows import union_all
from triloom.operators.sizing import estimate_num_partitions
from triloom.operators.skew import HotKeys, lookup_join, reduce_per_key
from triloom.plans.college import model
from triloom.scratch import materialize, materialize_with_metric
from triloom.session import run_concurrently
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.tables import read_table

NUM_RECOMMENDATIONS = 5
MIN_CLASSES_FOR_HOLDOUT = 3

# A community's weight is the square of the student's class count in it. Global popularity is
# weighted like a community in which the student takes four classes.
_GENERAL_WEIGHT = 4**2
# Maximum number of candidate classes packed into one row for the join to students.
_CLASSES_PER_ROW = 256
# Approximate in-memory size of the pairs and candidates, relative to the stored enrolments.
_PAIR_SIZE_FACTOR = 16
_CANDIDATE_SIZE_FACTOR = 48


@dataclass(frozen=True)
class ClassRecommender:
    """A recommender backed by lists of classes sorted by ``takers`` in descending order.

    The lists are concatenated and numbered consecutively by ``rank``. The global list comes first,
    with all classes and a null ``community``, followed by one list per community.
    """

    lists: DataFrame

    @classmethod
    def fit(cls, enrolments: DataFrame) -> "ClassRecommender":
        """Fit the model on distinct (``sid``, ``cno``) pairs."""
        links = enrolments.select("sid", "cno").toDF("basket", "item")
        communities = detect_item_communities(links).toDF("cno", "community", "takers")
        entries = union_all([communities, communities.drop("community")])
        return cls(
            add_global_rank(entries, "community", F.desc("takers"), "cno", name="rank")
        )

    @classmethod
    def open(cls, warehouse: Warehouse) -> "ClassRecommender":
        return cls(warehouse.table("class_lists"))

    def store(self, warehouse: Warehouse) -> "ClassRecommender":
        warehouse.commit(Replace("class_lists", self.lists))
        return self.open(warehouse)

    def suggest(self, enrolments: DataFrame) -> DataFrame:
        """Return each student's top untaken classes, with ``position`` and ``score``.

        Scores decrease down each list, so only the first five untaken classes need scoring on each
        list where the student has a class. Candidates are generated once per list and class count,
        and shared by all students with that many classes on the list.
        """
        partition_args = HotKeys.of(enrolments, "sid"), estimate_num_partitions(
            enrolments, _CANDIDATE_SIZE_FACTOR
        )
        enrolments, hot_keys = enrolments.select("sid", "cno"), HotKeys.of(
            enrolments, "cno"
        )
        list_stats, total_enrolments = materialize_with_metric(
            self.lists.groupBy("community").agg(
                F.min("rank").alias("first"),
                F.count("*").alias("classes"),
                F.sum("takers").alias("enrolments"),
            ),
            F.max("enrolments"),
        )
        communities = self.lists.dropna(subset="community").select("cno", "community")
        community_enrolments = lookup_join(
            enrolments, communities, "cno", spread_by="sid", hot=hot_keys
        )
        # A struct makes the join key null-safe, since the global list has a null community.
        join_key = F.struct("community").alias("list")
        student_counts = materialize(
            union_all([community_enrolments, enrolments])
            .groupBy("sid", join_key)
            .count()
        )
        segments = student_counts.select("list", "count").distinct()
        segments = segments.join(list_stats.select(join_key, "*"), "list")

        affinity = F.when(
            F.isnotnull("community"), F.pow("count", 2) / F.col("enrolments")
        )
        weight = (
            F.zeroifnull(affinity) + _GENERAL_WEIGHT / (total_enrolments or 1)
        ).alias("weight")
        num_candidates = F.least(F.col("count") + NUM_RECOMMENDATIONS, "classes")
        rank = F.explode(
            F.sequence("first", F.col("first") + num_candidates - 1)
        ).alias("rank")
        segment_candidates = materialize(
            segments.select("list", "count", "first", weight, rank)
            .join(self.lists, "rank")
            .groupBy(
                "list",
                "count",
                "weight",
                F.expr(f"(rank - first) div {_CLASSES_PER_ROW}"),
            )
            .agg(F.collect_list(F.struct("cno", "takers")).alias("offer"))
            .select("list", "count", "weight", "offer.cno", "offer.takers")
        )
        student_candidates = lookup_join(
            student_counts, segment_candidates, ["list", "count"], spread_by="sid"
        )
        choices = union_all(
            [student_candidates.drop("list", "count"), enrolments.toDF("sid", "taken")]
        )
        return reduce_per_key(choices, "sid", _get_top_untaken_classes, *partition_args)

    def most_taken_hits(
        self, enrolments: DataFrame, holdout_df: DataFrame
    ) -> DataFrame:
        """Return students whose held-out class is among their five most popular untaken classes.

        Expects one held-out class per student. Only classes already taken are skipped, so ranks
        beyond the maximum class count per student plus five cannot be hits and are pruned.
        """
        hot_keys = HotKeys.of(enrolments, "sid", "cno")
        (max_classes,) = (
            enrolments.groupBy("sid").count().agg(F.zeroifnull(F.max("count"))).first()
        )
        within_cutoff = F.isnull("community") & (
            F.col("rank") <= max_classes + NUM_RECOMMENDATIONS
        )
        ranks = materialize(self.lists.where(within_cutoff).select("cno", "rank"))
        holdout_ranks = lookup_join(
            holdout_df, ranks, "cno", spread_by="sid", hot=hot_keys
        )
        holdout_ranks = holdout_ranks.select("sid", F.col("rank").alias("goal"))
        taken_ranks = lookup_join(
            enrolments, ranks, "cno", "left", spread_by="sid", hot=hot_keys
        )
        taken_ranks = taken_ranks.select("sid", "rank").distinct()
        return (
            lookup_join(
                taken_ranks, holdout_ranks, "sid", spread_by="rank", hot=hot_keys
            )
            .groupBy("sid", "goal")
            .agg(F.count_if(F.col("rank") < F.col("goal")).alias("passed_over"))
            .where(F.col("goal") - F.col("passed_over") <= NUM_RECOMMENDATIONS)
        )


def _get_top_untaken_classes(choices: DataFrame) -> DataFrame:
    """Return each student's top untaken classes. Each row holds candidates or a ``taken`` class."""
    exploded_candidates = F.inline_outer(F.arrays_zip("cno", "takers"))
    entries = choices.select("sid", "weight", "taken", exploded_candidates)
    untaken_classes = (
        entries.selectExpr(
            "sid", "coalesce(cno, taken) AS cno", "weight * takers AS score"
        )
        .groupBy("sid", "cno")
        .agg(
            F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
        )
        .where("is_new")
    )
    top_classes = get_top_per_group(
        untaken_classes, "sid", NUM_RECOMMENDATIONS, F.desc("score"), "cno"
    )
    return top_classes.select("sid", "position", "cno", "score")


def hold_out_latest_enrolment(class_rows: DataFrame) -> DataFrame:
    """Deduplicate enrolments, and flag the latest as ``withheld`` if a student has at least 3."""
    valid_df = model.filter_valid_person_ids(class_rows, "sid").where(
        F.col("cno").isNotNull()
    )
    valid_df, hot_keys = valid_df.select("sid", "cno", "row_no"), HotKeys.of(
        valid_df, "sid"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("sid", "cno").agg(F.max("row_no").alias("row_no"))

    pairs = reduce_per_key(
        valid_df,
        "sid",
        deduplicate,
        hot_keys,
        estimate_num_partitions(valid_df, _PAIR_SIZE_FACTOR),
    )
    latest_row_no = F.when(
        F.count("*") >= MIN_CLASSES_FOR_HOLDOUT, F.max("row_no")
    ).alias("latest")
    joined_df = lookup_join(
        pairs,
        pairs.groupBy("sid").agg(latest_row_no),
        "sid",
        spread_by="cno",
        hot=hot_keys,
    )
    is_holdout = F.col("row_no").eqNullSafe(F.col("latest")).alias("withheld")
    return joined_df.select("sid", "cno", is_holdout)


def recommend_classes(class_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and store the model, store and return its recommendations, and report hit rates."""
    is_holdout = F.col("withheld")
    enrolments, holdout_count = materialize_with_metric(
        hold_out_latest_enrolment(class_rows), F.count_if(is_holdout)
    )
    train_df = enrolments.where(~is_holdout)
    holdout_df = enrolments.where(is_holdout)
    recommender = ClassRecommender.fit(train_df).store(warehouse)

    def store_and_count_hits() -> int:
        warehouse.commit(Replace("class_suggestions", recommender.suggest(train_df)))
        return holdout_df.join(
            warehouse.table("class_suggestions"), ["sid", "cno"]
        ).count()

    actions = [
        store_and_count_hits,
        recommender.most_taken_hits(train_df, holdout_df).count,
    ]
    hit_rate, baseline_hit_rate = (
        hits / max(holdout_count, 1)
        for hits in run_concurrently(warehouse.spark, actions)
    )
    metrics = {
        "withheld_pairs": holdout_count,
        "hit_rate": hit_rate,
        "most_taken_hit_rate": baseline_hit_rate,
    }
    warehouse.report("class_suggestions", metrics)
    return warehouse.table("class_suggestions")


@query
def class_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five classes per student, with the latest enrolments held out from training."""
    class_rows = read_table(spark, data_dir, "class_rows")
    return recommend_classes(
        class_rows, Warehouse.fresh(spark, "class_recommendations")
    )
