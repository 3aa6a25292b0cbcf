"""Run one job from the command line and store its result.

    python -m segwatch JOB FOLDER OUT [--csv]

FOLDER holds scoring_orders.parquet, financial_risk.parquet and
ae_weights.parquet; the job's result is written to OUT (Parquet, or
';'-separated text with --csv).  ``python -m segwatch --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from segwatch.plans import detectors, increments, jobs


def available_jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    out = {}
    for name, fn in [(name, fn) for module in (jobs, increments, detectors) for name, fn in vars(module).items()]:
        if name.startswith("_") or not callable(fn) or not getattr(fn, "__module__", "").startswith("segwatch.plans."):
            continue
        params = list(inspect.signature(fn).parameters.values())
        rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "folder"] and rest_defaulted:
            out[name[: -len("_job")] if name.endswith("_job") else name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m segwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--csv", action="store_true", help="write ';'-separated text instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name in sorted(table):
            print(f"{name:28s} {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.folder and args.out):
        parser.error("JOB, FOLDER and OUT are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"segwatch-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.csv:
        from segwatch.sources.sinks import write_csv

        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
