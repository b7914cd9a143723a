"""Command line: list the ready-made jobs, or run one over a folder of Parquet tables."""

from __future__ import annotations

import argparse
import sys

from rowtide.jobs import checks, clients, extraction, feed, merging, reconcile, sync

MODULES = (extraction, reconcile, feed, merging, checks, clients, sync)


def available_jobs() -> dict:
    """Every public job function ``(spark, tables_dir) -> DataFrame`` of ``rowtide.jobs``."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rowtide", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:30s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m rowtide list", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rowtide-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    else:
        result.show(args.show, truncate=60)
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
