"""Run a corpus report on a data directory and show the result or write it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starsift.llm import queries
from starsift.session import get_or_create_session


def find_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public :mod:`starsift.llm.queries` functions that take ``data_dir``, by name."""
    return {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if inspect.getmodule(func) is queries
        and not name.startswith("_")
        and "data_dir" in inspect.signature(func).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m starsift.llm`` CLI."""
    parser = argparse.ArgumentParser(prog="starsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in find_reports().items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="a folder with documents or embeddings as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet instead"
        )
        subparser.set_defaults(report=report)

    args = parser.parse_args(argv)
    result = args.report(get_or_create_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
