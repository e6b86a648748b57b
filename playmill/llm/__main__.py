"""Run one of the corpus queries: ``python -m playmill.llm QUERY INPUT OUTPUT``."""

import argparse

from playmill.llm import queries
from playmill.queries import discover_queries
from playmill.runtime import build_session

QUERIES = discover_queries(queries)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="playmill.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"playmill {args.query}")
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
