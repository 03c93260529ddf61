"""Count the benchmark items each text matches and find the item with the most hits.

Hits are attributed to classes: sets of items that share a passage. Large classes, such as all items
from one template, are not expanded per text. Instead, texts with the same hits on large classes
share a profile, and the members are expanded once per profile. Results are exact either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.operators.skew import lookup_join, skew_join
from triloom.scratch import materialize, materialize_with_metric

# A class with more members than this is cheaper to expand per profile than per text.
LARGE_CLASS_THRESHOLD = 64


def attribute_hits_to_items(hits: DataFrame, item_passages: DataFrame) -> DataFrame:
    """Return ``n_items`` and the ``item_id`` with the most hits for each ``subject``.

    ``hits`` has a ``subject``, a ``hit`` and the matched ``passage``. ``item_passages`` lists every
    ``item_id`` for each ``passage``. A hit counts once per item, however many passages match.
    Ties are broken by lowest ``item_id``.
    """
    # Use a string join key so that null ids are treated like any other item.
    item_key = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    hits = materialize(hits)
    matched_passages = lookup_join(
        item_passages, hits.select("passage").distinct(), "passage", "semi"
    )
    item_passages = materialize(matched_passages.select("passage", item_key).distinct())
    classes, n_large = materialize_with_metric(
        item_passages.groupBy("passage").agg(
            F.bit_xor(F.xxhash64("item")).alias("class_id"),
            (F.count("*") > LARGE_CLASS_THRESHOLD).alias("is_large"),
        ),
        F.count_if("is_large"),
    )
    members, class_hits = (
        materialize(lookup_join(df, classes, "passage").drop("passage").distinct())
        for df in (item_passages, hits)
    )
    small_members, large_members = (
        members.where(condition).drop("is_large")
        for condition in ("NOT is_large", "is_large")
    )
    small_class_hits = lookup_join(
        class_hits.where("NOT is_large"), small_members, "class_id"
    )
    small_class_hits = small_class_hits.select("subject", "hit", "item").distinct()
    if n_large:
        totals = _add_large_class_counts(
            materialize(small_class_hits), class_hits.where("is_large"), large_members
        )
    else:
        totals = (
            small_class_hits.groupBy("subject", "item")
            .count()
            .withColumn("n_items", F.lit(1))
        )
    return _aggregate_top_item(totals, "subject").select(
        "subject", "n_items", _item_id().alias("item_id")
    )


def _add_large_class_counts(
    small_class_hits: DataFrame, large_class_hits: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each subject's small-class item counts, plus a summary row for its profile."""
    classes = F.sort_array(F.collect_set("class_id")).alias("classes")
    classes_by_hit = materialize(
        large_class_hits.groupBy("subject", "hit").agg(classes)
    )
    profile_entries = F.sort_array(F.collect_list(F.struct("classes", "count"))).alias(
        "parts"
    )
    profile_details = (
        classes_by_hit.groupBy("subject", "classes")
        .count()
        .groupBy("subject")
        .agg(profile_entries)
    )
    profile_details = materialize(
        profile_details.withColumn("profile", F.sha2(F.to_json("parts"), 256))
    )
    profiles = profile_details.drop("parts")

    profile_classes = (
        profile_details.drop("subject").distinct().select("profile", F.inline("parts"))
    )
    profile_classes = profile_classes.withColumn("class_id", F.explode("classes"))
    profile_items = skew_join(
        profile_classes, members, "class_id", spread_by=("profile", "item")
    )
    by_item = profile_items.drop("class_id").distinct().groupBy("profile", "item")
    profile_counts = materialize(by_item.agg(F.sum("count").alias("shared")))

    overlapping_hits = small_class_hits.join(
        classes_by_hit, ["subject", "hit"]
    ).withColumn("class_id", F.explode("classes"))
    already_counted = lookup_join(
        overlapping_hits, members, ["class_id", "item"], "semi"
    )
    extra_counts = (
        small_class_hits.join(already_counted, small_class_hits.columns, "anti")
        .groupBy("subject", "item")
        .count()
    )
    extra_counts = materialize(
        extra_counts.join(profiles, "subject", "left").fillna({"profile": ""})
    )
    combined_counts = lookup_join(
        extra_counts, profile_counts, ["profile", "item"], "left"
    ).select(
        "subject",
        "item",
        (F.col("count") + F.coalesce("shared", F.lit(0))).alias("count"),
        F.col("shared").isNull().cast("int").alias("n_items"),
    )
    profile_totals = profile_counts.withColumns(
        {"count": F.col("shared"), "n_items": F.lit(1)}
    )
    profile_summaries = lookup_join(
        profiles, _aggregate_top_item(profile_totals, "profile"), "profile"
    )
    return combined_counts.unionByName(profile_summaries.drop("profile"))


def _aggregate_top_item(totals: DataFrame, group_key: str) -> DataFrame:
    return totals.groupBy(group_key).agg(
        F.sum("n_items").alias("n_items"),
        F.min_by("item", F.struct(-F.col("count"), _item_id())).alias("item"),
        F.max("count").alias("count"),
    )


def _item_id() -> Column:
    return F.col("item").try_cast("bigint")
