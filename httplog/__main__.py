"""Run one job over a data folder from the command line.

    python -m httplog JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]

JOB is a function name in ``httplog.plans.jobs`` (``python -m httplog --list``
prints them).  With ``--out`` the result is written there (overwriting);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from httplog.plans import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m httplog", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"httplog-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
