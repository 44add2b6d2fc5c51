"""Run one job from the command line.

    python -m orderlake daily_sales /data/shop /lake/gold/daily_sales
    python -m orderlake --list

Without an output path the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlake import jobs


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description="Run an orderlake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data", nargs="?", help="folder holding the shop tables as Parquet")
    parser.add_argument("output", nargs="?", help="where to write the result; prints rows when absent")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without an output path")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data:
        parser.error("give a job from --list and a data folder")
    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
