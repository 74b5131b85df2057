"""Run a corpus query on the tables in a data directory: ``python -m stockflow.llm NAME --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stockflow.llm import queries
from stockflow.llm.batches import use_small_batches
from stockflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named query's result as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m stockflow.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder that holds the tables as NAME.parquet",
            )
            subparser.add_argument(
                "--out",
                help="new folder for the result; without it, the first rows are shown",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session()
    use_small_batches(spark)
    result = args.query(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
