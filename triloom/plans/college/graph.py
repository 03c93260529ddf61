"""Build a property graph from the college tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.json import to_json_record
from triloom.graph.model import PropertyGraph
from triloom.graph.storage import store_graph
from triloom.operators.keys import Tables
from triloom.operators.rows import union_all
from triloom.operators.skew import HotKeys, lookup_join
from triloom.plans.college import model
from triloom.sinks.warehouse import Warehouse

# Node label for each key column.
NODE_LABELS = {"sid": "Student", "tid": "Instructor", "cno": "Class"}


def build_college_graph(imported_tables: Tables) -> PropertyGraph:
    """Build a graph of students, instructors and classes with TAKES and TEACHES edges.

    Dangling edges are dropped. All ids derive from natural keys, so they are stable across runs.
    """
    tables = model.drop_header_rows(imported_tables)
    class_rows = tables["class_rows"]
    teaches = tables["teaches"]
    node_sources = {
        "sid": tables["students"],
        "tid": tables["instructors"],
        "cno": class_rows.drop("sid", "grade"),
    }
    nodes = union_all(
        model.get_latest_rows(df, key).select(
            _node_id(key).alias("node_id"),
            F.lit([NODE_LABELS[key]]).alias("labels"),
            "*",
        )
        for key, df in node_sources.items()
    )

    hot_keys = HotKeys(
        [(class_rows.dropna(subset="sid"), "sid"), (teaches, "tid"), (teaches, "cno")]
    )

    def drop_orphans(links: DataFrame, key: str) -> DataFrame:
        node_keys = node_sources[key].select(key).distinct()
        return lookup_join(
            links, node_keys, key, "semi", spread_by=links.columns, hot=hot_keys
        )

    takes = drop_orphans(
        model.get_latest_rows(class_rows.drop("cname", "credits"), "sid", "cno"), "sid"
    )
    assignments = drop_orphans(
        drop_orphans(model.get_distinct_links(teaches, "tid"), "tid"), "cno"
    )
    edges = union_all(
        [
            _build_edges(takes, "sid", "TAKES"),
            _build_edges(assignments, "tid", "TEACHES"),
        ]
    )
    edge_id = F.md5(to_json_record("src", "dst")).alias("edge_id")
    return PropertyGraph(nodes, edges.select(edge_id, "*"))


def _node_id(key: str) -> Column:
    return F.concat(F.lit(f"{NODE_LABELS[key]}:"), F.col(key))


def _build_edges(links: DataFrame, person_col: str, rel_type: str) -> DataFrame:
    endpoints = _node_id(person_col).alias("src"), _node_id("cno").alias("dst")
    return links.select(*endpoints, F.lit(rel_type).alias("rel_type"), "*").drop(
        person_col, "cno"
    )


@query
def college_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the college graph, and return its TAKES and TEACHES edges."""
    graph = build_college_graph(model.read_imported_tables(spark, data_dir))
    return store_graph(graph, Warehouse.fresh(spark, "college_graph_build")).edges.drop(
        "edge_id"
    )
