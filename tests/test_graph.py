"""Test graph traversals and metrics against brute-force results on small multigraphs."""

import random
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.measuring import rows_moved
from triloom.graph import traversal
from triloom.graph.adjacency import build_graph_adjacency
from triloom.graph.measures import connected_components, page_rank, estimate_reach
from triloom.graph.model import PropertyGraph
from triloom.graph.storage import delete_nodes, reload_graph, read_stored_graph
from triloom.graph.traversal import (
    compute_distances,
    find_reachable_nodes,
    shortest_path,
)
from triloom.plans.movies import connections, credits
from triloom.plans.movies.model import DISTANT_ACTOR, HUB_ACTOR, read_movie_graph
from triloom.session import configured
from triloom.sources.tables import SCHEMAS

NODE = "node_id"


@dataclass
class PlainGraph:
    """In-memory reference graph: node IDs and a mapping from edge ID to endpoints."""

    nodes: list[int]
    edges: dict[int, tuple[int, int]]

    def __post_init__(self):
        self.exits, node_ids = defaultdict(set), set(self.nodes)
        for edge_id, (src, dst) in self.edges.items():
            if {src, dst} <= node_ids:
                self.exits[src].add((edge_id, dst))
                self.exits[dst].add((edge_id, src))

    @classmethod
    def of(cls, graph: PropertyGraph) -> "PlainGraph":
        edges = {edge.edge_id: (edge.src, edge.dst) for edge in graph.edges.collect()}
        return cls([node.node_id for node in graph.nodes.collect()], edges)

    def on_spark(self, table) -> PropertyGraph:
        return PropertyGraph(
            table(
                "node_id bigint, labels array<string>",
                *((node, []) for node in self.nodes),
            ),
            table(
                "edge_id bigint, src bigint, dst bigint, rel_type string",
                *(
                    (edge_id, *endpoints, "KNOWS")
                    for edge_id, endpoints in self.edges.items()
                ),
            ),
        )

    def hops_from(self, *sources: int) -> dict[int, int]:
        distances = dict.fromkeys(sources, 0)
        queue = list(sources)
        for node in queue:
            for _, neighbour in self.exits[node]:
                if neighbour not in distances:
                    distances[neighbour] = distances[node] + 1
                    queue.append(neighbour)
        return distances

    def trail_ends(self, node: int, max_hops: int, trail: tuple = ()) -> set[int]:
        hops = [
            hop
            for hop in self.exits[node]
            if hop[0] not in trail and len(trail) < max_hops
        ]
        return set().union(
            *({v} | self.trail_ends(v, max_hops, (*trail, e)) for e, v in hops)
        )


@pytest.fixture(scope="module")
def islands() -> PlainGraph:
    """Build 60 random subgraphs with self-loops, parallel and dangling edges; a chain; a star."""
    rng = random.Random(5)
    nodes = list(range(600))
    pairs = []
    for base in range(0, 600, 10):
        members = [*range(base, base + rng.randint(2, 10)), -1]
        pairs += [tuple(rng.choices(members, k=2)) for _ in range(rng.randrange(12))]
    chain = rng.sample(range(1000, 1019), 19)
    star = range(2000, 2030)
    pairs += [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    rng.shuffle(pairs)
    return PlainGraph([*nodes, *star, *chain], dict(enumerate(pairs)))


def assert_is_shortest_path(path_df, reference, source, target):
    steps = sorted(path_df.collect())
    assert [row.step for row in steps] == list(
        range(reference.hops_from(source)[target] + 1)
    )
    assert (steps[0].node_id, steps[0].edge_id, steps[-1].node_id) == (
        source,
        None,
        target,
    )
    for prev_row, row in zip(steps, steps[1:]):
        assert (row.edge_id, row.node_id) in reference.exits[prev_row.node_id]


def assert_components_match(result_df, reference):
    members = {node: reference.hops_from(node) for node in reference.nodes}
    assert_same_rows(
        result_df, [(node, min(ids), len(ids)) for node, ids in members.items()]
    )


def assert_page_ranks_match(result_df, reference):
    index = {node: i for i, node in enumerate(reference.nodes)}
    adjacency = {
        node: {dst for _, dst in reference.exits[node]} - {node} for node in index
    }
    coefficients = np.eye(len(index))
    for node, neighbours in adjacency.items():
        for neighbour in neighbours:
            coefficients[index[neighbour], index[node]] -= 0.85 / len(neighbours)
    exact_ranks = np.linalg.solve(coefficients, np.full(len(index), 0.15))
    rows = result_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], [(n, len(ids)) for n, ids in adjacency.items()]
    )
    assert all(
        abs(row.score / exact_ranks[index[row.node_id]] - 1) <= 0.01 for row in rows
    )


def assert_reach_estimates_match(result_df, reference):
    estimates = dict(result_df.collect())
    assert sorted(estimates) == sorted(reference.nodes)
    for node, estimate in estimates.items():
        reachable_count = sum(hops <= 4 for hops in reference.hops_from(node).values())
        assert estimate == pytest.approx(reachable_count, rel=0.15)


@pytest.mark.parametrize("most", [1, 2, 3, 4, 6])
def test_reachable_nodes_match_trail_enumeration(islands, table, at_scale, most):
    sources = [*range(0, 600, 10), *range(1, 150, 10), 1005, 2001]
    reachable_df = find_reachable_nodes(
        islands.on_spark(table), F.col(NODE).isin(sources), most
    )
    expected = set().union(*(islands.trail_ends(source, most) for source in sources))
    assert_same_rows(reachable_df, [[node] for node in expected])


@pytest.mark.parametrize("some", [True, False], ids=["several_starts", "no_start"])
def test_distances_have_no_depth_limit(islands, table, at_scale, monkeypatch, some):
    monkeypatch.setattr(traversal, "_NARROW", 3)
    sources = [islands.nodes[-1], 2001, 10, 11] if some else []
    expected = islands.hops_from(*sources)
    distances_df = compute_distances(islands.on_spark(table), F.col(NODE).isin(sources))
    assert_same_rows(
        distances_df, [(node, expected.get(node)) for node in islands.nodes]
    )


@pytest.mark.parametrize(
    ("length", "narrow"), [(0, 9), (1, 9), (8, 9), (9, 1), (9, 9), (18, 9)]
)
def test_shortest_path_along_a_chain(
    islands, table, at_scale, monkeypatch, length, narrow
):
    monkeypatch.setattr(traversal, "_NARROW", narrow)
    monkeypatch.setattr(traversal, "_STEPS_PER_STRETCH", 4)
    source = islands.nodes[-1]
    target = islands.nodes[-1 - length]
    path_df = shortest_path(
        islands.on_spark(table), F.col(NODE) == source, F.col(NODE) == target
    )
    assert_is_shortest_path(path_df, islands, source, target)


@pytest.mark.parametrize("target", [2001, -1], ids=["other_island", "missing_node"])
def test_shortest_path_is_empty_for_unreachable_target(islands, table, target):
    path_df = shortest_path(
        islands.on_spark(table), F.col(NODE) == 1000, F.col(NODE) == target
    )
    assert path_df.isEmpty()


def test_shortest_path_avoids_expanding_hub_neighbourhood(spark, table, monkeypatch):
    monkeypatch.setattr(traversal, "_NARROW", 1)
    hub_edges = [(0, neighbour) for neighbour in range(10, 20)]
    fanout_edges = [(10 + leaf % 10, leaf) for leaf in range(100, 5_100)]
    edges = dict(
        enumerate([*hub_edges, *fanout_edges, (10, 1), (1, 2), (2, 3), (3, 4)])
    )
    graph = PlainGraph(
        sorted({node for edge in edges.values() for node in edge}), edges
    )
    shuffle_counts = []
    for target in (0, 4):
        with rows_moved(spark) as metrics:
            path_df = shortest_path(
                graph.on_spark(table), F.col(NODE) == 0, F.col(NODE) == target
            )
        assert_is_shortest_path(path_df, graph, 0, target)
        shuffle_counts.append(metrics["shuffled"])
    assert 0 < shuffle_counts[1] - shuffle_counts[0] < 200


def test_connected_components(islands, table, at_scale):
    assert_components_match(connected_components(islands.on_spark(table)), islands)


def test_connected_components_on_long_chain(table):
    chain = PlainGraph(
        list(range(3000)), {node: (node, node + 1) for node in range(2999)}
    )
    components_df = connected_components(chain.on_spark(table))
    assert_same_rows(components_df, [(node, 0, 3000) for node in chain.nodes])


def test_page_rank_is_within_tolerance(islands, table, at_scale):
    assert_page_ranks_match(page_rank(islands.on_spark(table)), islands)


def test_page_rank_preserves_hub_edges_with_many_shuffle_partitions(
    spark, table, at_scale
):
    star = PlainGraph(list(range(301)), {leaf: (0, leaf) for leaf in range(1, 301)})
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert_page_ranks_match(page_rank(star.on_spark(table)), star)


def test_reach_estimates(islands, table, at_scale):
    assert_reach_estimates_match(estimate_reach(islands.on_spark(table), 4), islands)


def test_reach_estimates_match_hll_baseline_with_fewer_shuffle_bytes(spark, table):
    rng, nodes = random.Random(3), list(range(20_000))
    edges = {edge_id: tuple(rng.sample(nodes, 2)) for edge_id in range(50_000)}
    graph = PlainGraph(nodes, edges).on_spark(table)
    with rows_moved(spark) as baseline_metrics, build_graph_adjacency(
        graph
    ) as adjacency:
        sketch_agg = F.hll_sketch_agg(F.xxhash64("neighbour"), 10).alias("sketch")
        sketches_df, union_agg = adjacency.around_each_node(
            sketch_agg
        ), F.hll_union_agg("sketch")
        for _ in range(3):
            sketches_df = (
                adjacency.send(sketches_df).groupBy(NODE).agg(union_agg.alias("sketch"))
            )
        estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
        expected = sketches_df.select(NODE, estimate).collect()
    with rows_moved(spark) as metrics:
        assert_same_rows(estimate_reach(graph, 4), expected)
    assert metrics["bytes"] < 0.8 * baseline_metrics["bytes"]


def test_reach_estimates_do_not_depend_on_partitioning(spark, medium_data, request):
    expected = connections.approx_reach_sizes(spark, medium_data).collect()
    request.getfixturevalue("at_scale")
    assert_same_rows(connections.approx_reach_sizes(spark, medium_data), expected)


def test_movie_graph_metrics(spark, small_data):
    reference = PlainGraph.of(read_movie_graph(spark, small_data))
    assert_components_match(connections.graph_components(spark, small_data), reference)
    assert_page_ranks_match(
        connections.graph_influence_rank(spark, small_data), reference
    )
    assert_reach_estimates_match(
        connections.approx_reach_sizes(spark, small_data), reference
    )


def test_movie_graph_shortest_path(spark, small_data):
    graph = read_movie_graph(spark, small_data)
    min_id_by_name = dict(graph.nodes.groupBy("name").agg(F.min(NODE)).collect())
    path_df = connections.graph_shortest_path(spark, small_data)
    endpoints = min_id_by_name[HUB_ACTOR], min_id_by_name[DISTANT_ACTOR]
    assert_is_shortest_path(path_df, PlainGraph.of(graph), *endpoints)


def test_pattern_queries_filter_by_name_or_title(table):
    people = [(node, ["Person"], name, None, None) for node, name in enumerate("abc")]
    movies = [(10, ["Movie"], None, "one", 1990), (11, ["Movie"], None, "two", 1991)]
    edges = [
        (0, 10, "ACTED_IN"),
        (0, 10, "DIRECTED"),
        (1, 10, "ACTED_IN"),
        (2, 11, "ACTED_IN"),
    ]
    graph = PropertyGraph(
        table(SCHEMAS["movie_nodes"], *people, *movies),
        table(
            SCHEMAS["movie_edges"], *((i, *edge, None) for i, edge in enumerate(edges))
        ),
    )

    def collect_edge_ids(matches_df):
        return sorted(row.edge_id for row in matches_df.collect())

    assert collect_edge_ids(credits.get_filmographies(graph, "a")) == [0]
    assert collect_edge_ids(credits.find_directors(graph, "one")) == [1]
    assert collect_edge_ids(credits.find_directors(graph, "one", rel_type=None)) == [
        0,
        1,
        2,
    ]
    assert collect_edge_ids(credits.find_movie_people(graph, "one", "ACTED_IN")) == [
        0,
        2,
    ]
    assert_same_rows(
        credits.find_coactors(graph, "a").select("coactor", "title"), [("b", "one")]
    )
    assert_same_rows(
        credits.find_colleagues(graph, "a").select("name"), [["a"], ["a"], ["b"], ["b"]]
    )


def test_stored_graph_updates_are_atomic(table, warehouse, stopping):
    source_graph = PlainGraph([1, 2, 3], {0: (1, 2), 1: (2, 3), 2: (3, 9)}).on_spark(
        table
    )
    reload_graph(PlainGraph([7], {5: (7, 7)}).on_spark(table), warehouse)
    counts = reload_graph(source_graph, warehouse)
    assert_same_rows(counts, [("node", None, 3, 0), ("edge", "KNOWS", 2, 1)])
    assert warehouse.table("rejected_edges").first().reason == "missing_dst"

    with stopping():
        delete_nodes(warehouse, F.col(NODE) == 1)
    warehouse.refresh()
    assert delete_nodes(warehouse, F.col(NODE) == 1) == {
        "removed_nodes": 1,
        "removed_edges": 1,
    }
    assert delete_nodes(warehouse) == {"removed_nodes": 2, "removed_edges": 1}
    assert read_stored_graph(warehouse).nodes.isEmpty()
