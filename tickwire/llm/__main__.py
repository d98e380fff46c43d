"""Run one corpus operator on a snapshot, and write its result to a new Parquet folder."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from tickwire.llm import queries
from tickwire.session import build_session

QUERIES = {
    name: function
    for name, function in getmembers(queries, isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="tickwire.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "snapshot", help="a folder that holds one NAME.parquet per table"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.snapshot).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
