"""Exact set overlap metrics that avoid enumerating pairs within the largest sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.ordering import get_top_per_group
from triloom.operators.rows import union_all
from triloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join, skew_join
from triloom.operators.tallies import aggregate_partial_votes, get_top_vote_totals
from triloom.scratch import materialize, materialize_with_metric

# Sets with more owners than this are expanded once per cohort instead of once per owner.
POPULAR_SET_OWNERS = 16
# Baskets with more items than this are never collected into a single array.
WIDE_BASKET_ITEMS = 256
MASKS_PER_BLOCK = 2_048
_MASK_BITS = 63


def compute_union_sizes(owner_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Count the total and distinct members across each owner's sets.

    ``owner_sets`` holds distinct (``owner``, ``set_id``) pairs and ``members`` holds distinct
    (``set_id``, ``member``) pairs. Both are scanned multiple times. Returns ``owner``,
    ``memberships`` and ``distinct_members`` for each owner with at least one member.

    Each owner's largest set contributes its size directly; only the other sets are expanded into
    member rows. Owners with the same largest set and the same popular sets form a cohort, and
    popular sets are expanded once per cohort. This keeps the cost to a small multiple of the input
    size, unless there are very many distinct combinations of popular sets.
    """
    hot_keys = HotKeys.of(owner_sets, "set_id", "owner")
    set_sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    popularity = owner_sets.groupBy("set_id").agg(
        (F.count("*") > POPULAR_SET_OWNERS).alias("popular")
    )
    set_stats = set_sizes.join(popularity, "set_id")
    enriched = materialize(
        lookup_join(owner_sets, set_stats, "set_id", spread_by="owner", hot=hot_keys)
    )
    largest_set = F.max(F.struct("size", "set_id"))
    popular_set_hashes = (
        F.bit_xor(F.when(F.col("popular"), F.xxhash64(F.lit(seed), "set_id")))
        for seed in range(2)
    )
    owner_stats = materialize(
        enriched.groupBy("owner").agg(
            F.sum("size").alias("memberships"),
            largest_set["size"].alias("size"),
            F.struct(largest_set["set_id"].alias("largest"), *popular_set_hashes).alias(
                "cohort"
            ),
        )
    )
    smaller_sets = (
        lookup_join(
            enriched.drop("size"),
            owner_stats,
            "owner",
            spread_by="set_id",
            hot=hot_keys,
        )
        .where(F.col("set_id") != F.col("cohort.largest"))
        .select(
            "cohort", F.when(~F.col("popular"), F.col("owner")).alias("owner"), "set_id"
        )
        .distinct()
    )
    expanded = skew_join(
        smaller_sets,
        members,
        "set_id",
        spread_by=(["cohort", "owner"], "member"),
        hot=(hot_keys, HotKeys.of(members, "set_id")),
    )
    extra_members = materialize(
        expanded.select(
            "cohort", "owner", F.col("cohort.largest").alias("set_id"), "member"
        )
        .distinct()
        .join(members, ["set_id", "member"], "anti")
    )
    cohort_extras = extra_members.where(F.isnull("owner"))
    owner_extras = extra_members.where(F.isnotnull("owner")).join(
        cohort_extras, ["cohort", "member"], "anti"
    )
    cohort_counts = cohort_extras.groupBy("cohort").agg(F.count("*").alias("common"))
    owner_counts = owner_extras.groupBy("owner").agg(F.count("*").alias("private"))
    distinct_members = F.col("size") + F.zeroifnull("common") + F.zeroifnull("private")
    return (
        lookup_join(owner_stats, cohort_counts, "cohort", "left", spread_by="owner")
        .join(owner_counts, "owner", "left")
        .select("owner", "memberships", distinct_members.alias("distinct_members"))
    )


def find_top_cooccurrences(basket_items: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` co-occurring items for each item, ranked by shared baskets.

    ``basket_items`` holds distinct, non-null (``basket``, ``item``) pairs and is scanned multiple
    times. Returns ``item``, ``partner``, ``shared`` and ``position``, with ties broken by
    ascending ``partner``.

    Each regular basket is collected into a short array and attached to each of its items. The
    widest baskets are instead encoded in a per-item bitmask, so the bits common to two masks count
    how many of those baskets the items share. Partners that share only masked baskets are searched
    for only when they could still rank in the top ``count``.
    """
    wide_baskets = (
        basket_items.groupBy("basket").count().where(F.col("count") > WIDE_BASKET_ITEMS)
    )
    widest = wide_baskets.orderBy(F.desc("count"), "basket").take(_MASK_BITS + 1)
    masked_baskets = [row.basket for row in widest[:_MASK_BITS]]
    if masked_baskets:
        is_masked = F.col("basket").isin(masked_baskets)
        bit_index = (F.array_position(F.lit(masked_baskets), F.col("basket")) - 1).cast(
            "int"
        )
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        masks = materialize(
            basket_items.where(is_masked)
            .groupBy("item")
            .agg(F.bit_or(bit).alias("mask"))
        )
        basket_items = lookup_join(
            basket_items.where(~is_masked), masks, "item", "left", spread_by="basket"
        )
        basket_items = basket_items.fillna({"mask": 0})
    joined = (
        _join_basket_chunks(basket_items, wide_baskets)
        if len(widest) > _MASK_BITS
        else _join_basket_members(basket_items)
    )
    top_partners = get_top_vote_totals(
        aggregate_partial_votes(_build_votes(joined), count), count
    )
    if masked_baskets:
        top_partners = _add_mask_only_partners(materialize(top_partners), masks, count)
    return top_partners.toDF("item", "partner", "shared", "position")


def _join_basket_members(basket_items: DataFrame) -> DataFrame:
    """Attach the basket's ``members`` array to each row. The input must have no wide baskets."""
    members = F.collect_list(F.struct(*basket_items.drop("basket").columns)).alias(
        "members"
    )
    baskets = basket_items.groupBy(F.col("basket").alias("voter")).agg(members)
    return baskets.select("*", F.inline("members"))


def _join_basket_chunks(basket_items: DataFrame, wide_baskets: DataFrame) -> DataFrame:
    """Join each row to every chunk of its basket. Used when wide baskets outnumber mask bits."""
    hot_keys = HotKeys.of(basket_items, "basket")
    num_chunks = F.ceil(F.coalesce("count", F.lit(1)) / WIDE_BASKET_ITEMS)
    chunks = (
        lookup_join(
            basket_items, wide_baskets, "basket", "left", spread_by="item", hot=hot_keys
        )
        .groupBy("basket", F.pmod(F.xxhash64("item"), num_chunks).alias("piece"))
        .agg(F.collect_list(F.struct("item", "mask")).alias("members"))
    )
    joined = skew_join(
        basket_items,
        chunks,
        "basket",
        spread_by=("item", "piece"),
        hot=(hot_keys, NO_HOT_KEYS),
    )
    return joined.withColumn("voter", F.struct("basket", "piece"))


def _build_votes(items_with_members: DataFrame) -> DataFrame:
    """Build partner votes, adding the shared masked basket count as a bonus if masks exist."""
    names = F.array_remove("members.item", F.col("item")).alias("names")
    columns = [F.col("item").alias("owner"), "voter", names]
    if "mask" in items_with_members.columns:
        partners = "filter(members, member -> member.item <> item)"
        columns.append(
            F.expr(f"transform({partners}, p -> bit_count(p.mask & mask)) AS bonuses")
        )
    return items_with_members.select(*columns)


def _add_mask_only_partners(
    top_partners: DataFrame, masks: DataFrame, count: int
) -> DataFrame:
    """Merge partners that share only masked baskets into the top partners.

    An item is skipped if its partner at rank ``count`` already shares more baskets than the item's
    mask has set bits. Items with the same mask are interchangeable: they have the same top matches,
    and only those with the lowest IDs can be selected as partners. ``count + 1`` candidates are
    kept because one may be the item itself.
    """
    cutoffs = top_partners.where(F.col("position") == count).selectExpr(
        "owner AS item", "total AS bar"
    )
    unresolved = masks.join(cutoffs, "item", "left").where(
        F.bit_count("mask") >= F.zeroifnull("bar")
    )
    candidates = get_top_per_group(masks, "mask", count + 1, "item").selectExpr(
        "mask", "item AS name"
    )
    matches = _find_closest_masks(
        unresolved.select("mask").distinct(), candidates, count + 1
    )
    pairs = lookup_join(
        unresolved, matches, "mask", spread_by="item", hot=HotKeys.of(masks, "mask")
    )
    pairs = pairs.where("item <> name").selectExpr("item AS owner", "name", "total")
    totals = (
        union_all([top_partners, pairs])
        .groupBy("owner", "name")
        .agg(F.max("total").alias("total"))
    )
    return get_top_per_group(totals, "owner", count, F.desc("total"), "name")


def _find_closest_masks(
    queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` candidates per query ``mask``, ranked by shared bits (``total``).

    Masks are compared block by block within tasks, and only each block's top matches are emitted.
    """
    queries, num_queries = materialize_with_metric(queries, F.count("*"))
    candidates, num_candidates = materialize_with_metric(candidates, F.count("*"))
    tile_rows, tile_cols = (
        1 + size // MASKS_PER_BLOCK for size in (num_queries, num_candidates)
    )
    tiles = union_all(
        [
            queries.selectExpr(
                "*",
                f"pmod(hash(mask), {tile_rows}) AS tile_row",
                f"explode(sequence(0, {tile_cols - 1})) AS tile_column",
            ),
            candidates.selectExpr(
                "*",
                f"explode(sequence(0, {tile_rows - 1})) AS tile_row",
                f"pmod(hash(name), {tile_cols}) AS tile_column",
            ),
        ]
    )

    def match_tile(tile: pa.Table) -> pa.Table:
        return _get_top_matches_in_tile(tile, count)

    schema = candidates.selectExpr("mask", "name", "bigint(NULL) AS total").schema
    tile_matches = tiles.groupBy("tile_row", "tile_column").applyInArrow(
        match_tile, schema
    )
    return get_top_per_group(tile_matches, "mask", count, F.desc("total"), "name").drop(
        "position"
    )


def _get_top_matches_in_tile(tile: pa.Table, count: int) -> pa.Table:
    queries = tile.filter(tile["name"].is_null())["mask"].to_numpy()
    candidates = tile.filter(tile["name"].is_valid()).sort_by("name")
    shared_bits = np.bitwise_count(queries[:, None] & candidates["mask"].to_numpy())
    top_indices = np.argsort(_MASK_BITS - shared_bits, axis=1, kind="stable")[:, :count]
    row, rank = np.nonzero(np.take_along_axis(shared_bits, top_indices, axis=1))
    column = top_indices[row, rank]
    total = shared_bits[row, column].astype(np.int64)
    return pa.table(
        {"mask": queries[row], "name": candidates["name"].take(column), "total": total}
    )
