"""Run one job from the command line.

    python -m contrail JOB WAREHOUSE [--out PATH] [--format parquet|json|csv] [--show N]

JOB is a function of ``contrail.jobs`` (``python -m contrail --list`` prints them) and
WAREHOUSE the folder holding the tables as ``<name>.parquet``. With ``--out`` the
result is written there; otherwise its first rows are printed. The quality gate
exits non-zero when a check fails, after printing all ten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contrail import jobs
from contrail.plans.checks import QualityGateFailed, enforce_quality_gate
from contrail.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("warehouse", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.warehouse:
        parser.error(f"unknown job {args.job!r} or missing warehouse folder")
    spark = build_session(f"contrail-{args.job}")
    result = getattr(jobs, args.job)(spark, args.warehouse)
    if args.job == "quality_gate":
        try:
            for row in enforce_quality_gate(result):
                print(row.check_no, row.observed, row.status)
        except QualityGateFailed as failure:
            result.orderBy("check_no").show(10, truncate=False)
            print(failure, file=sys.stderr)
            return 1
        return 0
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
