"""Run one corpus operator on a folder of tables and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tabcycle.llm import queries
from tabcycle.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabcycle.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if "sf_dir" in inspect.signature(query).parameters and not name.startswith(
            "read_"
        ):
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "input",
                help="the folder that holds documents.parquet and the other tables",
            )
            command.add_argument("output", help="a new folder for the result")
            command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
