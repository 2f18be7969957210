"""Run a ready-made corpus query and write its result as Parquet."""

import argparse

from crowdside.cli import collect_queries
from crowdside.llm import queries
from crowdside.session import build_session

if __name__ == "__main__":
    by_name = collect_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m crowdside.llm", description=__doc__
    )
    parser.add_argument("name", choices=sorted(by_name))
    parser.add_argument(
        "--tables", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write to; it must not exist"
    )
    args = parser.parse_args()
    spark = build_session(f"crowdside {args.name}")
    by_name[args.name](spark, args.tables).write.parquet(args.output)
