"""Command line: run a report over a folder of tables and write the result table.

    python -m tidemark list
    python -m tidemark run transit_area_growth --tables /data/tables --out /data/reports/transit
    python -m tidemark ingest --files /data/downloads --out /data/workbooks
    python -m tidemark merge --tables /data/tables --out /data/merged/parcel_facts.parquet

``run`` writes the report as Parquet to ``--out``; an existing table there
is replaced only with ``--overwrite``.  The
session comes from ``spark-submit`` or, without one, a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark import jobs
from tidemark.plans import feed, quality
from tidemark.session import local_session
from tidemark.sources import parcel_store, workbooks
from tidemark.sources.tables import Tables, read_table, table_path

# Options of ``run`` that go to the report, where it has a parameter of that name.
RUN_OPTIONS = ("years", "class_column", "dec", "state", "live", "store")


def report_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write its table")
    run.add_argument("report", choices=report_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--overwrite", action="store_true", help="replace an existing result table")
    run.add_argument("--years", type=int, nargs="+", help="years of the report, where it has a choice of years")
    run.add_argument("--class-column", help="parcel class to split by, where the report has a choice")
    run.add_argument("--state", help="folder of a streaming report's progress, to go on where the last run ended")
    run.add_argument("--store", help="name of the bucketed parcel tables to read instead, where the report can")
    run.add_argument("--live", help="stored result of live_totals, for the impact of a delivery")
    run.add_argument("--dec", type=int, help="decimals to round to, where the report has a choice")
    ingest = sub.add_parser("ingest", help="parse the workbooks into a cell table and a quarantine table")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding workbook_files.parquet")
    source.add_argument("--files", help="folder of downloaded workbooks, subfolders included")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--overwrite", action="store_true", help="replace existing tables")
    validate = sub.add_parser("validate", help="split the parcel estimates into clean rows and rejected rows with a reason")
    merge = sub.add_parser("merge", help="write the parcel estimates with all delivered updates applied")
    for writer in (validate, merge):
        writer.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        writer.add_argument("--out", required=True)
        writer.add_argument("--overwrite", action="store_true", help="replace existing tables")
    load = sub.add_parser("load-vintages", help="load newly delivered releases as partitions of an estimates store")
    load.add_argument("--tables", required=True, help="folder holding parcel_facts.parquet and parcel_fact_updates.parquet")
    load.add_argument("--store", required=True, help="folder of the store, partitioned by release")
    bucket = sub.add_parser("bucket", help="store parcel estimates and snapshots as catalog tables that join without a shuffle")
    bucket.add_argument("--tables", required=True, help="folder holding parcel_facts.parquet and parcel_dim.parquet")
    bucket.add_argument("--name", required=True, help="start of the table names, with a database if wanted")
    bucket.add_argument("--buckets", type=int, default=parcel_store.BUCKETS)
    bucket.add_argument("--overwrite", action="store_true", help="replace existing tables")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = _session()
    mode = "overwrite" if getattr(args, "overwrite", False) else "errorifexists"
    if args.command == "run":
        report = getattr(jobs, args.report)
        chosen = {k: v for k in RUN_OPTIONS if (v := getattr(args, k)) is not None}
        if unknown := sorted(set(chosen) - set(inspect.signature(report).parameters)):
            parser.error(f"{args.report} has no choice of {', '.join(unknown)}")
        report(spark, args.tables, **chosen).write.mode(mode).parquet(args.out)
    elif args.command == "ingest":
        if args.files:
            files = workbooks.read_folder(spark, args.files)
            files.write.mode(mode).parquet(table_path(args.out, "workbook_files"))
            files = read_table(spark, args.out, "workbook_files")
        else:
            files = read_table(spark, args.tables, "workbook_files")
        workbooks.write_ingest(files, f"{args.out}/cells", f"{args.out}/quarantine", mode)
    else:
        t = Tables(spark, args.tables)
        if args.command == "validate":
            quality.write_validated(t.parcel_facts, f"{args.out}/clean", f"{args.out}/rejected", mode).show()
        elif args.command == "merge":
            feed.write_merged_facts(t.parcel_facts, t.parcel_fact_updates, args.out, mode)
        elif args.command == "load-vintages":
            feed.load_new_vintages(t.parcel_facts, t.parcel_fact_updates, args.store)
        else:
            parcel_store.write_parcel_store(t.parcel_facts, t.parcel_dim, args.name, args.buckets, mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
