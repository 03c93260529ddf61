"""Test the generic operators against plain joins and pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.measuring import rows_moved
from triloom.operators import overlap
from triloom.operators.changes import delete_where, upsert_by_key, update_where
from triloom.operators.communities import detect_item_communities
from triloom.operators.keyed import collect_sorted_values, get_latest_per_key
from triloom.operators.keys import ForeignKey, PrimaryKey
from triloom.operators.ordering import add_global_rank
from triloom.operators.rows import collect_bounded, build_count_table
from triloom.operators.skew import (
    HOT_KEY_ROWS,
    HotKeys,
    lookup_join,
    skew_join,
    with_salt,
)
from triloom.operators.user_logic import (
    GroupAggregator,
    flat_map_rows,
    map_groups,
    reduce_groups,
)
from triloom.session import configured


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") < 30_000, 0).otherwise(F.col("id")).alias("key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, settings):
        yield spark.range(60_000).select("id", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(table, at_scale, how):
    keys = ["hot"] * 20 + ["hot orphan"] * 20 + [None] * 20 + ["a", "b"]
    df = table("id int, key string", *enumerate(keys))
    lookup_df = table(
        "key string, value int", ("hot", 1), ("hot", 2), ("a", 3), (None, 4)
    )
    assert len(HotKeys.of(df, "key").weights) == 3
    joined_df = lookup_join(df, lookup_df, "key", how, spread_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_skew_join_matches_plain_join(table, at_scale):
    left = table(
        "l int, key string", *enumerate(["both"] * 12 + ["left"] * 9 + ["right", None])
    )
    right = table(
        "r int, key string", *enumerate(["both"] * 10 + ["right"] * 9 + ["left", None])
    )
    assert_same_rows(
        skew_join(left, right, "key", spread_by=("l", "r")), left.join(right, "key")
    )


def test_lookup_join_distributes_hot_key_across_partitions(lopsided):
    lookup_df = lopsided.groupBy("key").count()
    assert max_partition_fraction(lopsided.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(lookup_join(lopsided, lookup_df, "key", spread_by="id"))
        < 0.15
    )


def test_salt_replication_scales_with_key_frequency(table):
    lookup_df = table("key string", ["cold"], ["warm"], ["hot"])
    key_hashes = dict(lookup_df.select("key", F.xxhash64("key")).collect())
    weights = {key_hashes["warm"]: HOT_KEY_ROWS, key_hashes["hot"]: 10**9}
    replica_counts_df = (
        with_salt(lookup_df, "key", copied=weights).groupBy("key").count()
    )
    assert_same_rows(replica_counts_df, [("cold", 1), ("warm", 4), ("hot", 64)])


def test_mismatched_join_key_types_raise_type_error(table):
    with pytest.raises(TypeError, match="bigint and int"):
        lookup_join(table("key int"), table("key bigint"), "key")


def test_latest_per_key_returns_entire_row(table):
    latest_rows = [("x", 2, None, 1), (None, 3, 5, 5)]
    df = table("key string, at int, a int, b int", ("x", 1, 9, 9), *latest_rows)
    assert_same_rows(get_latest_per_key(df, "key", "at"), latest_rows)


def test_collect_sorted_values_preserves_duplicates_and_nulls(table):
    df = table("key string, value int", ("x", 2), ("x", None), ("x", 2), ("x", 1))
    assert_same_rows(
        collect_sorted_values(df, "key", "value", "values"), [("x", [None, 1, 2, 2])]
    )


def test_ranks_have_no_gaps_across_partitions(lopsided):
    ranked_df = add_global_rank(lopsided, F.desc("key"), "id")
    expected = F.when(F.col("key") == 0, F.col("id") + 30_001).otherwise(
        60_000 - F.col("id")
    )
    assert ranked_df.where(F.col("position") == expected).count() == 60_000


def test_count_table_distinguishes_empty_from_missing(table):
    two_row_df = table("a int", [1], [1])
    empty_df = table("a int")
    df = build_count_table(
        "name", {"x": {"p": two_row_df, "q": empty_df}, "y": {"q": two_row_df}}
    )
    assert_same_rows(df, [("x", 2, 0), ("y", None, 2)])


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 2 feeds"):
        collect_bounded(spark.range(3), 2, "feeds")


def test_null_condition_neither_updates_nor_deletes(table):
    df = table("a int, b int", (1, 2), (None, 3))
    condition = F.col("a") > 0
    updated_df = update_where(
        df, condition, {"a": F.col("b"), "b": F.col("a"), "c": F.lit(7)}
    )
    assert_same_rows(updated_df, [(2, 1, 7, "updated"), (None, 3, None, None)])
    assert_same_rows(delete_where(df, condition), [(None, 3)])


def test_upsert_labels_each_row_with_its_action(table):
    target_df = table("key int, value string", (1, "a"), (2, "b"), (3, None))
    source_df = table("key int, value string", (2, None), (3, None), (4, None))
    assert_same_rows(
        upsert_by_key(target_df, source_df, "key"),
        [
            (1, "a", "kept"),
            (2, None, "updated"),
            (3, None, "unchanged"),
            (4, None, "inserted"),
        ],
    )


def test_detects_composite_key_violations(table):
    tables = {
        "child": table("a int, b int", (1, 1), (1, 1), (1, 2), (1, None)),
        "parent": table("x int, y int", (1, 1), (None, 2)),
    }
    assert_same_rows(
        PrimaryKey("child", ["a", "b"]).violations(tables),
        [(1, 1, 2, "duplicate_key"), (1, None, 1, "null_key")],
    )
    orphans_df = ForeignKey("child", ["a", "b"], "parent", ["x", "y"]).violations(
        tables
    )
    assert_same_rows(orphans_df, [(1, 2, 1, "missing_parent")])


@pytest.mark.parametrize("popular", [0, 5, 99])
def test_union_sizes_match_python_set_unions(table, at_scale, monkeypatch, popular):
    monkeypatch.setattr(overlap, "POPULAR_SET_OWNERS", popular)
    rng = random.Random(3)
    sets = {
        set_id: set(rng.sample(range(40), rng.randrange(20))) for set_id in range(12)
    }
    owner_set_ids = {
        owner: {0, *rng.sample(range(14), rng.randrange(10))} for owner in range(15)
    }
    owner_rows = [
        (owner, set_id) for owner in owner_set_ids for set_id in owner_set_ids[owner]
    ]
    member_rows = [(set_id, member) for set_id in sets for member in sets[set_id]]
    members_by_owner = defaultdict(list)
    for owner, set_id in owner_rows:
        members_by_owner[owner] += sets.get(set_id, ())
    sizes_df = overlap.compute_union_sizes(
        table("owner int, set_id int", *owner_rows),
        table("set_id int, member int", *member_rows),
    )
    expected = [
        (owner, len(ids), len(set(ids)))
        for owner, ids in members_by_owner.items()
        if ids
    ]
    assert_same_rows(sizes_df, expected)


@pytest.mark.parametrize(
    "wide_baskets", [0, 3, 70], ids=["narrow", "few_wide", "more_than_bits"]
)
def test_top_cooccurrences_match_brute_force_counts(
    table, at_scale, monkeypatch, wide_baskets
):
    monkeypatch.setattr(overlap, "WIDE_BASKET_ITEMS", 6)
    monkeypatch.setattr(overlap, "MASKS_PER_BLOCK", 25)
    rng = random.Random(wide_baskets)
    items = [f"i{number}" for number in range(90)]
    basket_sizes = [rng.randint(1, 6) for _ in range(50)] + [15] * wide_baskets
    baskets = [rng.sample(items, size) for size in basket_sizes]
    cooccurrences = defaultdict(Counter)
    for basket in baskets:
        for item, other in permutations(basket, 2):
            cooccurrences[item][other] += 1
    expected = [
        (item, other, counts[other], rank)
        for item, counts in cooccurrences.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda x: (-counts[x], x))[:3], 1
        )
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        overlap.find_top_cooccurrences(table("basket int, item string", *rows), 3),
        expected,
    )


def test_union_sizes_do_not_expand_large_sets_per_owner(spark):
    owners = spark.range(2_000).selectExpr(
        "id AS owner", "explode(array(-1L, -2L, id)) AS set_id"
    )
    large_sets = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS set_id", "id - id % 4 % 3 AS member"
    )
    members = large_sets.distinct().union(
        spark.range(2_000).selectExpr("id", "-1 - id")
    )
    expected = large_sets.select("member").distinct().count() + 1
    with rows_moved(spark) as metrics:
        sizes = (
            overlap.compute_union_sizes(owners, members)
            .groupBy("distinct_members")
            .count()
            .collect()
        )
    assert_same_rows(sizes, [(expected, 2_000)])
    assert 0 < metrics["made"] < 1_000_000


def test_top_cooccurrences_do_not_explode_wide_baskets_into_pairs(spark):
    grid_df = spark.range(63 * 2_000).selectExpr(
        "id % 63 AS basket", "id div 63 AS item"
    )
    basket_items_df = grid_df.where("xxhash64(basket, item) > 0")
    with rows_moved(spark) as metrics:
        actual = overlap.find_top_cooccurrences(basket_items_df, 5).collect()
    assert 0 < metrics["made"] < 1_000_000

    incidence = np.zeros((63, 2_000), int)
    incidence[tuple(np.array(basket_items_df.collect()).T)] = 1
    cooccurrences = incidence.T @ incidence * (1 - np.eye(2_000, dtype=int))
    top_k = np.argsort(-cooccurrences, axis=1, kind="stable")[:, :5]
    expected = [
        (a, b, cooccurrences[a, b], rank + 1) for (a, rank), b in np.ndenumerate(top_k)
    ]
    assert_same_rows(actual, expected)


def test_communities_group_only_cooccurring_items(table):
    rng = random.Random(8)
    basket_items = [
        (b, 10 * (b % 4) + i) for b in range(200) for i in rng.sample(range(5), 4)
    ]
    rows = detect_item_communities(
        table("basket int, item int", *basket_items), passes=5
    ).collect()
    communities = {row.community for row in rows}
    assert (
        len({(row.item // 10, row.community) for row in rows}) == len(communities) <= 8
    )


def test_flat_map_rows_can_emit_zero_or_multiple_rows(table):
    df = table("n bigint", [None], [0], [2], [2**62 + 1])
    result_df = flat_map_rows(df, lambda row: row["n"] and [row, row], "n bigint")
    assert_same_rows(result_df, [[2], [2], [2**62 + 1], [2**62 + 1]])


def test_group_functions_receive_all_records_in_order(table, at_scale):
    keys = ["hot"] * 200 + [None, None, "b"]
    df = table("at int, key string", *reversed(list(enumerate(keys))))
    expected = [("hot", list(range(200))), (None, [200, 201]), ("b", [202])]
    schema = "key string, seen array<int>"

    aggregator = GroupAggregator(
        summarise=lambda records: [record["at"] for record in records],
        merge=lambda left, right: left + right,
        finish=lambda key, acc: [{**key, "seen": acc}],
    )
    assert_same_rows(reduce_groups(df, "key", "at", aggregator, schema), expected)

    def aggregate_group(key, records):
        return aggregator.finish(key, aggregator.summarise(records))

    assert_same_rows(map_groups(df, "key", "at", aggregate_group, schema), expected)
