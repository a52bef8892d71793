"""Run one job from the command line.

    python -m shelfwise inventory_mart_publish --sources s3://lake/erp --as-of 2025-06-01
    python -m shelfwise list

The job's result is stored under ``--output`` (default: the job's own
table, or ``<warehouse>/shelfwise/<source folder>/results/<job>``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from shelfwise.jobs import registry
from shelfwise.tables import output_root


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--sources", help="folder holding <name>.parquet for each raw source")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (default: day after the last invoice)")
    parser.add_argument("--output", help="folder for stored tables and results")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.sources:
        parser.error("give a job name from 'list' and --sources")
    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "as_of" in params and args.as_of:
        kwargs["as_of"] = args.as_of
    if "output_dir" in params and args.output:
        kwargs["output_dir"] = args.output
    result = fn(spark, args.sources, **kwargs)
    if "output_dir" not in params:
        target = f"{output_root(spark, args.output, args.sources)}/results/{args.job}"
        result.write.mode("overwrite").parquet(target)
        print(f"{args.job}: stored at {target}")
    else:
        print(f"{args.job}: {result.count()} rows stored")
    return 0


if __name__ == "__main__":
    sys.exit(main())
