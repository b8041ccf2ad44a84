"""Run one job from the command line and write its result as Parquet.

    python -m vitrine <job> <tables-folder> <output-folder> [--master local[8]]
        [--state <folder>] [--limit <check>=<count> ...]
    python -m vitrine --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrine import jobs
from vitrine.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description="Run a shop analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--state", help="folder in which backfills and streams keep their progress between runs")
    parser.add_argument("--limit", action="append", help="check=count: fail the data quality report above this count")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs.all_jobs()
    if args.list:
        for name, job in sorted(registry.items()):
            print(f"{name:40s} {(job.__doc__ or '').strip().splitlines()[0] if job.__doc__ else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    limits = {name: int(count) for name, _, count in (limit.rpartition("=") for limit in args.limit or [])}
    options = {name: value for name, value in (("state", args.state), ("limits", limits)) if value}
    unknown = options.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    registry[args.job](spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
