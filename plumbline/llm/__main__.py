"""Run a predefined corpus query on a folder of Parquet tables: ``python -m plumbline.llm``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from plumbline.llm import queries
from plumbline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="plumbline.llm", description=__doc__.partition(":")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in queries.QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--input-folder", required=True, help="holds <table>.parquet"
        )
        subparser.add_argument(
            "--output-folder", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"plumbline {args.query.__name__}")
    args.query(spark, args.input_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
