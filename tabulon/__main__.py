"""Command line: list reports, run one report, or run a scheduled bundle.

    python -m tabulon list
    python -m tabulon run REPORT --root TABLES --out FOLDER [--master local[8]]
    python -m tabulon bundle --root TABLES --out FOLDER [--only hr] [--run-id ID]
    python -m tabulon explain REPORT --root TABLES
"""

from __future__ import annotations

import argparse
import sys

from tabulon.plans.catalog import ALL_REPORTS, HR_REPORTS
from tabulon.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabulon", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch reports")
    run = sub.add_parser("run", help="compute one report and write it as Parquet")
    run.add_argument("report", choices=sorted(ALL_REPORTS))
    explain = sub.add_parser("explain", help="print the formatted physical plan of one report")
    explain.add_argument("report", choices=sorted(ALL_REPORTS))
    explain.add_argument("--root", required=True, help="folder holding <table>.parquet")
    explain.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    explain.add_argument("--large-input", action="store_true",
                         help="shuffle and split settings for inputs of many terabytes")
    bundle = sub.add_parser("bundle", help="compute a set of reports, resumable by run id")
    bundle.add_argument("--only", choices=["hr", "all"], default="all")
    bundle.add_argument("--run-id")
    bundle.add_argument("--parallelism", type=int, default=8)
    for command in (run, bundle):
        command.add_argument("--root", required=True, help="folder holding <table>.parquet")
        command.add_argument("--out", required=True, help="folder for the results")
        command.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
        command.add_argument("--large-input", action="store_true",
                             help="shuffle and split settings for inputs of many terabytes")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(ALL_REPORTS):
            summary = (ALL_REPORTS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name}\t{summary}")
        return 0
    spark = build_session(master=args.master, large_input=args.large_input)
    if args.command == "explain":
        ALL_REPORTS[args.report](spark, args.root).explain("formatted")
        return 0
    if args.command == "run":
        ALL_REPORTS[args.report](spark, args.root).write.parquet(f"{args.out.rstrip('/')}/{args.report}")
        return 0
    from tabulon.plans.bundle import run_reports
    reports = HR_REPORTS if args.only == "hr" else ALL_REPORTS
    log = run_reports(spark, args.root, reports, args.out, run_id=args.run_id,
                      parallelism=args.parallelism)
    for row in log.orderBy("report").collect():
        print(f"{row['report']}\t{row['rows']}\t{row['path']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
