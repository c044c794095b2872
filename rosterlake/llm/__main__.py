"""Run one operator on a corpus: ``python -m rosterlake.llm QUERY CORPUS OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from rosterlake.llm.queries import QUERIES
from rosterlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        "rosterlake.llm", description="Training-data operators on Spark."
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="%(choices)s"
    )
    parser.add_argument("corpus", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result as Parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    args = parser.parse_args(argv)
    spark = build_session(args.query, args.master)
    queries_by_name[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
