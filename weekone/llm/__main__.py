"""Run a text operator over the tables of a corpus folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from weekone.llm import queries
from weekone.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="weekone.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            description = inspect.getdoc(query)
            command = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command.set_defaults(query=query)
            command.add_argument("--data-dir", required=True, help="the corpus folder")
            command.add_argument(
                "--output", help="new Parquet folder; else the result is shown"
            )
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
