"""CLI for named queries, loads, cleansing jobs, table updates, word counts and streams."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import all_queries
from triloom.graph.storage import delete_nodes, reload_graph
from triloom.plans.app_store import changes as store_changes
from triloom.plans.app_store import loads as store_loads
from triloom.plans.college import (
    cleansing,
    document_store,
    documents,
    history,
    normalise,
    updates,
)
from triloom.plans.college import loads as college_loads
from triloom.plans.deliveries import discovery
from triloom.plans.movies.model import read_movie_graph
from triloom.plans.museum import loads as museum_loads
from triloom.plans.texts.words import count_words
from triloom.session import build_session
from triloom.sinks.loading import Ledger
from triloom.sinks.warehouse import Replace, Warehouse
from triloom.sources.folders import csv_folder_lines, json_folder_lines
from triloom.sources.tables import read_table_stream
from triloom.streaming import app_store, college, totals


class LoadSpec(NamedTuple):
    """A load job, the ledger name used to skip already loaded files, and its line reader."""

    job: Callable[[DataFrame, Warehouse], DataFrame]
    ledger: str | None
    read_lines: Callable[..., DataFrame] = csv_folder_lines


LOADS = {
    "college-raw": LoadSpec(college_loads.load_raw, "load_raw"),
    "college-clean": LoadSpec(college_loads.load_and_clean, "load_raw"),
    "college-import": LoadSpec(college_loads.import_and_key, "import_and_key"),
    "college-documents": LoadSpec(
        document_store.load_document_store, "load_document_store"
    ),
    "student-reload": LoadSpec(college_loads.reload_students, None),
    "student-merge": LoadSpec(updates.merge_students, "merge_students"),
    "assignments": LoadSpec(updates.insert_assignments, "insert_assignments"),
    "class-catalog": LoadSpec(documents.upsert_catalog, "upsert_catalog"),
    "class-history": LoadSpec(history.update_history, "update_history"),
    "app-store": LoadSpec(store_loads.bulk_load, "bulk_load"),
    "new-apps": LoadSpec(store_changes.add_apps, "add_apps"),
    "inferred": LoadSpec(discovery.load_inferred, None),
    "artists": LoadSpec(museum_loads.load_artists, "load_artists", json_folder_lines),
    "artworks": LoadSpec(
        museum_loads.load_artworks, "load_artworks", json_folder_lines
    ),
}
CLEANSING_JOBS = {
    "instructors": cleansing.clean_instructors,
    "students": cleansing.clean_students,
    "classes": cleansing.clean_classes,
}
# Stream name -> (streaming job, source table).
STREAMS = {
    "class-ingest": (college.ingest_classes, "landing_lines"),
    "instructor-upsert": (college.upsert_instructors, "landing_lines"),
    "enrolment-check": (college.check_enrolments, "landing_lines"),
    "app-plans": (app_store.match_plans, "landing_lines"),
    "daily-deliveries": (totals.watch_deliveries, "landing_lines"),
    "word-count": (totals.count_arriving_words, "documents"),
}

Command = Callable[[argparse.Namespace], None]


def list_queries(_: argparse.Namespace) -> None:
    """List the named queries and what each returns."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a named query over a directory of source tables."""
    _write_or_show(all_queries()[args.name](_get_session(args), args.data), args)


def run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL against a warehouse and optionally save the result as a table."""
    warehouse = _get_warehouse(args)
    warehouse.register_views()
    result_df = warehouse.spark.sql(args.statement)
    if args.into:
        result_df = warehouse.commit(Replace(args.into, result_df))[args.into]
    _write_or_show(result_df, args)


def run_load(args: argparse.Namespace) -> None:
    """Load files from landing directories into a warehouse. Rerun to resume an interrupted load."""
    spec = LOADS[args.job]
    warehouse = _get_warehouse(args)
    loaded_files = (
        Ledger(warehouse, spec.ledger).loaded_files() if spec.ledger else None
    )
    landing_df = spec.read_lines(warehouse.spark, dict(args.feeds), loaded_files)
    _write_or_show(spec.job(landing_df, warehouse), args)


def run_cleansing(args: argparse.Namespace) -> None:
    """Clean a table or query result and append it to the warehouse's clean tables."""
    warehouse = _get_warehouse(args)
    warehouse.register_views()
    job = CLEANSING_JOBS[args.job]
    job(args.source, warehouse, trial=args.trial, run_id=args.run_id)


def run_remodel(args: argparse.Namespace) -> None:
    """Normalise the warehouse's college tables and validate their keys."""
    _write_or_show(normalise.remodel(_get_warehouse(args), F.expr(args.outdated)), args)


def run_price_halving(args: argparse.Namespace) -> None:
    """Halve the price of every paid plan in a warehouse. Idempotent per campaign."""
    store_changes.halve_prices(_get_warehouse(args), args.campaign)


def run_app_removal(args: argparse.Namespace) -> None:
    """Delete matching apps and their related rows from the warehouse's five app store tables."""
    warehouse = _get_warehouse(args)
    counts_df = store_changes.remove_apps(
        warehouse.tables(), F.expr(args.where), warehouse
    )
    _write_or_show(counts_df, args)


def run_graph_reload(args: argparse.Namespace) -> None:
    """Overwrite the warehouse's graph with exported nodes and edges."""
    warehouse = _get_warehouse(args)
    _write_or_show(
        reload_graph(read_movie_graph(warehouse.spark, args.data), warehouse), args
    )


def run_node_deletion(args: argparse.Namespace) -> None:
    """Delete matching nodes and their edges from the warehouse's graph."""
    delete_nodes(_get_warehouse(args), F.expr(args.where))


def run_word_count(args: argparse.Namespace) -> None:
    """Count the words in text files and write one line per word."""
    spark = _get_session(args)
    count_words(spark, spark.read.text(args.input).toDF("text"), args.output)


def run_stream(args: argparse.Namespace) -> None:
    """Stream a source table into a warehouse, resuming from the last checkpoint."""
    job, source_table = STREAMS[args.job]
    warehouse = _get_warehouse(args)
    stream_df = read_table_stream(warehouse.spark, args.data, source_table)
    job(stream_df, warehouse, args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--data": {"required": True, "help": "the folder of source tables"},
        "--warehouse": {"required": True, "help": "the folder of stored tables"},
        "--where": {"required": True, "help": "a SQL condition that picks the rows"},
        "--output": {
            "help": "a new folder for the result as Parquet; else some rows are shown"
        },
    }

    def add_command(
        name: str, handler: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command("list", list_queries)

    query = add_command("query", run_query, "--data", "--output")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="a name from the list"
    )

    sql = add_command("sql", run_sql, "--warehouse", "--output")
    sql.add_argument("statement")
    sql.add_argument(
        "--into", metavar="TABLE", help="create or replace this table from the result"
    )

    load = add_command("load", run_load, "--warehouse", "--output")
    load.add_argument("job", choices=LOADS)
    load.add_argument("feeds", type=_parse_key_value, nargs="+", metavar="FEED=FOLDER")

    clean = add_command("clean", run_cleansing, "--warehouse")
    clean.add_argument("job", choices=CLEANSING_JOBS)
    clean.add_argument(
        "source", help="a table of the warehouse or the catalog, or a SQL query"
    )
    clean.add_argument(
        "--trial", action="store_true", help=f"take {cleansing.TRIAL_ROWS} rows"
    )
    clean.add_argument(
        "--run-id", help="a name for this run; repeating it appends nothing again"
    )

    remodel = add_command("remodel", run_remodel, "--warehouse", "--output")
    remodel.add_argument(
        "--outdated", default="false", help="SQL that picks variants to delete"
    )

    add_command("halve-prices", run_price_halving, "--warehouse").add_argument(
        "campaign"
    )
    add_command("remove-apps", run_app_removal, "--where", "--warehouse", "--output")
    add_command("reload-graph", run_graph_reload, "--data", "--warehouse", "--output")
    add_command("delete-nodes", run_node_deletion, "--where", "--warehouse")

    word_count = add_command("word-count", run_word_count)
    word_count.add_argument("input", help="a text file or a folder of them")
    word_count.add_argument("output", help="a new folder")

    stream = add_command("stream", run_stream, "--data", "--warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep going, such as every '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("triloom").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.run(args)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
