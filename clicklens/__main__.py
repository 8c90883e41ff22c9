"""Run one job from the command line and save its result as Parquet.

    spark-submit --py-files clicklens.zip clicklens/__main__.py JOB FOLDER OUTPUT
    python -m clicklens --list

``FOLDER`` holds the raw tables as ``<name>.parquet``; the job's result
rows are written to ``OUTPUT``, replacing earlier output there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clicklens.jobs import registry


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="clicklens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.folder and args.output):
        parser.error("JOB needs FOLDER and OUTPUT")
    spark = SparkSession.builder.appName(f"clicklens-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
