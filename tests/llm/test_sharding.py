"""Tests that shard plans match sequential best-fit decreasing bin packing."""

import math
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS
from triloom.llm.balanced_tree import BalancedTree
from triloom.llm.corpus import read_corpus_table
from triloom.llm.queries import shard_assignment
from triloom.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)

hypothesis_settings = settings(deadline=None, database=None)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        free, shard = min(candidates, default=(capacity, len(free_space)))
        free_space[shard : shard + 1] = [free - size]
        assignments.append(shard)
    return assignments


def histogram(sizes: list[int]) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def validate_shards(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@hypothesis_settings
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=200))
def test_tree_matches_sorted_list(operations):
    tree, reference = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert and key not in reference:
            tree.add(key)
            insort(reference, key)
        elif not is_insert:
            index = bisect_left(reference, key)
            assert tree.pop_at_least(key) == (
                reference.pop(index) if index < len(reference) else None
            )


def test_tree_height_stays_logarithmic():
    tree = BalancedTree()
    for key in range(4000):
        tree.add(key)
    assert [tree.pop_at_least(1000) for _ in range(2000)] == list(range(1000, 3000))
    assert tree.height <= 1.45 * math.log2(2000)


@hypothesis_settings
@given(st.lists(st.integers(1, 30)), st.integers(1, 50))
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    runs = best_fit_decreasing(histogram(sizes), capacity)
    assert [run.shard for run in runs for _ in range(run.groups)] == reference_best_fit(
        sizes, capacity
    )


@hypothesis_settings
@given(st.lists(st.integers(1, 1000)), st.integers(1, 6))
def test_min_capacity_respects_shard_limit(sizes, n_shards):
    assert (
        max(
            reference_best_fit(sizes, find_min_capacity(histogram(sizes), n_shards)),
            default=0,
        )
        < n_shards
    )


def test_assigns_shards_by_best_fit_and_writes_in_slot_order(
    spark, table, tmp_path, at_scale
):
    sizes = [1 + i * 37 % 23 for i in range(120)]
    df = table("doc_id int, size int", *enumerate(sizes))
    assigned_df = assign_shards(df, F.col("doc_id"), F.col("size"), capacity=50)
    write_shards(assigned_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    sorted_rows = sorted(stored_df.collect(), key=lambda row: (-row.size, row.doc_id))
    assert [row.shard for row in sorted_rows] == reference_best_fit(sizes, 50)
    for shard, shard_rows in validate_shards(sorted_rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard_rows)))


def test_assign_shards_handles_edge_cases_and_hot_key(corpus, at_scale):
    documents = corpus(*EDGE_CASE_ROWS, *((n, "hot" * 700) for n in range(100, 200)))
    assigned_df = assign_shards(
        documents, F.col("text"), F.octet_length("text"), shards=4
    )
    assert_same_rows(assigned_df.drop("shard", "slot"), documents.drop("shard", "slot"))
    shards = validate_shards(assigned_df.collect())
    assert [row.doc_id for row in shards[0]] == list(range(100, 200))
    texts = [
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    ]
    assert len(shards) == 4 and len(texts) == len(set(texts))


def test_assign_shards_handles_empty_input_and_requires_count_or_capacity(corpus):
    assert assign_shards(corpus(), F.col("text"), F.lit(1), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(corpus(), F.col("text"), F.lit(1))


def test_shards_are_balanced_on_sample_corpus(spark, medium_data):
    documents = read_corpus_table(spark, medium_data).collect()
    texts = {row.doc_id: row.text.encode() for row in documents}
    rows = shard_assignment(spark, medium_data).collect()
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        ],
        [
            (i, len(text) + 16, zlib.crc32(text), "bytes", None)
            for i, text in texts.items()
        ],
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in validate_shards(rows).values()
    ]
    assert len(shard_sizes) == 40 and max(shard_sizes) <= 1.02 * min(shard_sizes)
