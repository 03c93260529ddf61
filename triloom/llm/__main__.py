"""Run one corpus operator with its production settings, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from triloom.llm.queries import QUERIES
from triloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="triloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data", help="the folder of corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
