"""Run one corpus query over a folder of tables and store its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from shoptally.llm import queries
from shoptally.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m shoptally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            subparser.add_argument("--data", required=True, help="the folder of tables")
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("shoptally").setLevel(logging.INFO)
    args.query(session_builder().getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
