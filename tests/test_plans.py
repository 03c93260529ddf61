"""Tests for physical plans: predicate pushdown, column pruning and shuffles."""

import re

import pytest

from triloom.catalog import all_queries
from triloom.graph.adjacency import build_graph_adjacency
from triloom.operators.sizing import estimate_size_bytes, estimate_num_partitions
from triloom.operators.user_logic import map_rows
from triloom.plans.movies.model import read_movie_graph
from triloom.scratch import cached, materialize, get_shared_folder


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("artists_by_nationality", "EqualTo(nationality,American)", "wiki_qid"),
        ("artists_by_lifespan", "LessThanOrEqual(end_date,1900)", "artist_bio"),
        ("artists_gender_or_missing", "IsNull(gender)", "artist_bio"),
        ("graph_directors", "EqualTo(rel_type,DIRECTED)", "roles"),
        ("apps_rating_range_copy", "GreaterThanOrEqual(rating,4.0)", "icon"),
        ("instructor_classes_scan", "EqualTo(tid,staff)", "dept"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan))
    assert unread not in "".join(re.findall(r"ReadSchema: .*", plan))


@pytest.mark.parametrize("name", ["earliest_movies", "artist_latest_prints"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_graph_iteration_shuffles_once_without_reshuffling_edges(spark, small_data):
    graph = read_movie_graph(spark, small_data)
    values_df = graph.node_ids()
    with build_graph_adjacency(graph) as adjacency:
        for _ in range(3):
            values_df = adjacency.send(values_df).groupBy("node_id").count()
        plan_nodes, num_shuffles = [values_df._jdf.queryExecution().executedPlan()], 0
    for node in plan_nodes:
        num_shuffles += node.nodeName() == "Exchange"
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    assert num_shuffles == 1 + 3


def test_partition_estimate_scales_with_weight_for_materialized_table(spark):
    df = materialize(spark.range(100)).where("id > 0")
    weight = 2**30 // estimate_size_bytes(df) + 1
    assert [estimate_num_partitions(df, factor * weight) for factor in (1, 6)] == [
        16,
        96,
    ]
    assert estimate_num_partitions(df.join(df, "id"), weight) <= 4


def test_cache_is_populated_eagerly_and_only_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = map_rows(spark.range(10), lambda row: rows_read.add(1) or row, "id bigint")
    with cached(df) as cached_df:
        assert rows_read.value == 10
        assert len(cached_df.collect()) == rows_read.value == 10


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
