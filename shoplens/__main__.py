"""Command line: list the jobs, or run one and write its result.

    python -m shoplens list
    python -m shoplens run conversion_report --data /data/clickstream --out /out/report --format csv
    python -m shoplens explain conversion_report --data /data/clickstream
    python -m shoplens client-reports --data /data/clickstream --table clients --out /out/reports

``client-reports`` replaces the client table and, if that succeeds, writes every client's report. ``run`` uses the active cluster configuration when launched with
spark-submit; otherwise it starts a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.jobs import describe, jobs
from shoplens.plans.client_reports import client_report_run


def _session(local_cores: int | None) -> SparkSession:
    if local_cores:
        from shoplens.session import local_session

        return local_session(cores=local_cores)
    return SparkSession.builder.appName("shoplens").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for command in ("run", "explain"):
        p = sub.add_parser(command, help=f"{command} one job")
        p.add_argument("name", choices=sorted(jobs()))
        p.add_argument("--data", required=True, help="folder holding the input tables (<table>.parquet)")
        p.add_argument("--local", type=int, default=None, metavar="CORES", help="run on a local session")
        if command == "run":
            p.add_argument("--out", required=True, help="output folder (replaced)")
            p.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    reports = sub.add_parser("client-reports", help="load the client table, then write every client's conversion report")
    reports.add_argument("--data", required=True, help="folder holding the input tables (<table>.parquet)")
    reports.add_argument("--table", required=True, help="client table (replaced once the new rows are checked)")
    reports.add_argument("--out", required=True, help="folder for the reports")
    reports.add_argument("--local", type=int, default=None, metavar="CORES", help="run on a local session")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in jobs():
            print(f"{name:34s} {describe(name)}")
        return 0
    spark = _session(args.local)
    if args.command == "client-reports":
        client_report_run(spark, args.data, args.table, args.out)
        return 0
    df = jobs()[args.name](spark, args.data)
    if args.command == "explain":
        df.explain("formatted")
        return 0
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        from shoplens.sources.files import CSV_OPTIONS

        writer.options(**CSV_OPTIONS).csv(args.out)
    else:
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
