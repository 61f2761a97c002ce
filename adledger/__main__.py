"""Run one named query over a folder of tables and write its result as Parquet.

    spark-submit --py-files adledger.zip adledger/__main__.py daily_kpis /data/reporting /data/out/daily_kpis
    python -m adledger --list
"""

from __future__ import annotations

import argparse
import sys

from adledger.catalog import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result (a new folder)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if not (args.query and args.folder and args.output):
        parser.error("query, folder and output are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"adledger-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.folder)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
