"""The client table rebuilt, then a conversion report for every client in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.conversion import conversion_report_all_clients
from shoplens.plans.dimension import run_client_dimension
from shoplens.session import run_folder
from shoplens.sources.files import csv_sink_of_many


def write_client_reports(report: DataFrame, clients: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``report`` for ``clients`` (column ``client``) as CSV, a folder for each client, and list what each client got.

    Names must be equal to the letter. A client without rows has no folder but is listed with 0 rows. Folders of earlier runs go.
    """
    clients = clients.distinct()
    staged = run_folder(report.sparkSession, "client-reports")
    report.join(clients, "client", "left_semi").write.parquet(staged)
    rows = report.sparkSession.read.parquet(staged)
    # Ranges keep a client's rows in few files, and split a client that has very many.
    order = ["client", "date", "total_currency"]
    csv_sink_of_many(rows.repartitionByRange(*order).sortWithinPartitions(*order), path, "client")
    written = rows.groupBy("client").agg(F.count("*").alias("report_rows"), F.count_distinct("date").alias("days"),
                                         F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return clients.join(written, "client", "left").select(
        "client", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("report_rows", "days")], "first_date", "last_date")


def client_report_run(spark: SparkSession, data_dir: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Replace the client table, write every client's conversion report, and list the reports.

    A load that fails raises before any report is written. ``out`` gets the folders ``missing_sites``, by day of the run, and
    ``conversion``, by client. Without names, the run makes a new table and a new folder under the session's shared one.
    """
    table, out = table or f"clients_{uuid.uuid4().hex[:12]}", out or run_folder(spark, "client-report-run")
    run_client_dimension(spark, data_dir, table, f"{out}/missing_sites")
    clients = spark.table(table).select(F.col("name").alias("client"))
    return write_client_reports(conversion_report_all_clients(spark, data_dir), clients, f"{out}/conversion")
