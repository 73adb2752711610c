"""Run one job from the command line.

    python -m vitalake <job> <source_folder> [--subject ID --stay ID] [--output PATH] [--format parquet|csv] [--show N]
    spark-submit vitalake/__main__.py <job> <source_folder> ...

``<job>`` is a job of :mod:`vitalake.plans.jobs` without its ``_job`` suffix,
for example ``blood_pressure_report`` or ``lakehouse_batch_refresh``. The
result is written to ``--output`` if given, else its first ``--show`` rows are
printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import logging
import sys


def job_names() -> list[str]:
    from vitalake.plans import jobs

    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitalake", description="Run one lakehouse job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. blood_pressure_report")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--subject", type=int, help="patient of a one-stay report")
    parser.add_argument("--stay", type=int, help="ICU stay of a one-stay report")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the job names and stop")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source:
        parser.error(f"unknown job or missing source folder; jobs: {', '.join(job_names())}")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from pyspark.sql import SparkSession

    from vitalake.plans import jobs

    spark = SparkSession.builder.appName(f"vitalake-{args.job}").getOrCreate()
    chosen = {name: value for name, value in (("subject", args.subject), ("stay", args.stay)) if value is not None}
    result = getattr(jobs, f"{args.job}_job")(spark, args.source, **chosen)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
