"""Command line: run one report over a folder of raw tables, or stage a delivery of CSV files.

    python -m outbreak_lens REPORT RAW_ROOT [--write PATH] [--show N] [--cores N]
    python -m outbreak_lens stage-csv CSV_ROOT --staged FOLDER [--write PATH]
    python -m outbreak_lens refresh RAW_ROOT --publish FOLDER

REPORT is any function of :mod:`outbreak_lens.reports`, e.g. ``continent_death_pct`` or
``publish_all_reports``.  ``stage-csv`` writes the staged tables to FOLDER.  ``refresh`` brings the
standard reports in FOLDER up to date and computes only those whose raw tables have changed.
Without ``--write`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from outbreak_lens import reports
from outbreak_lens.plans.jobs import refresh_reports
from outbreak_lens.session import local_session, run_root
from outbreak_lens.sources.csv_files import stage_csv_delivery


def available_reports() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                  if fn.__module__ == reports.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m outbreak_lens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=[*available_reports(), "stage-csv", "refresh"])
    parser.add_argument("raw_root", help="folder holding <table>.parquet datasets, or the CSV files")
    parser.add_argument("--staged", help="where stage-csv writes the staged tables")
    parser.add_argument("--publish", help="the folder in which refresh keeps the standard reports")
    parser.add_argument("--write", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", default="*", help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    if args.report == "stage-csv" and not args.staged:
        parser.error("stage-csv needs --staged")
    if args.report == "refresh" and not args.publish:
        parser.error("refresh needs --publish")

    spark = local_session(cores=args.cores)
    if args.report == "stage-csv":
        df = stage_csv_delivery(spark, args.raw_root, args.staged)
    elif args.report == "refresh":
        df = refresh_reports(spark, args.raw_root, run_root(spark, args.raw_root), args.publish)
    else:
        df = getattr(reports, args.report)(spark, args.raw_root)
    if args.write:
        df.write.mode("overwrite").parquet(args.write)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
