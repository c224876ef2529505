"""Run a training data operator on its input table in a corpus directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dinemart.registry import discover_queries
from dinemart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries(["llm"])
    parser = argparse.ArgumentParser(prog="python -m dinemart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--data", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="the new folder for the result"
        )
    arguments = parser.parse_args(argv)
    queries[arguments.name](build_session(), arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
