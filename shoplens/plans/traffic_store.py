"""Page views and order events kept in tables by event day, so that a report reads only the days and clients it asks for."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_folder
from shoplens.sources.tables import read_table

EVENT_IDS = {"page_views": "view_id", "order_events": "txn_id"}


def keyed_events(events: DataFrame) -> DataFrame:
    """``events`` with ``client_key``, the lower-cased client, and ``date``, the calendar day of the event, not of its arrival."""
    return events.withColumn("client_key", F.lower("client")).withColumn("date", F.to_date("ts"))


def stored_events(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None before the first load."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_events(events: DataFrame, path: str, event_id: str) -> None:
    """Add ``events`` to the table at ``path``, each ``event_id`` once, and replace only the days that they fall on.

    Events stored on these days before are kept, so late ones join their own day and a rerun changes nothing. The new days are written in
    full to the session's shared folder first; a failure up to then leaves the table as it was. Rows are sorted by client within each day.
    """
    spark = events.sparkSession
    loaded = keyed_events(events)
    stored = stored_events(spark, path)
    if stored is not None:
        loaded = loaded.unionByName(stored.join(loaded.select("date").distinct(), "date", "left_semi"))
    staged = run_folder(spark, "traffic-store")
    loaded.dropDuplicates([event_id]).write.parquet(staged)
    (spark.read.parquet(staged).repartitionByRange("date", "client_key").sortWithinPartitions("date", "client_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def load_report(events: DataFrame, table: str) -> DataFrame:
    """Per event day: distinct events, further copies of them, and clients."""
    once = keyed_events(events).groupBy(EVENT_IDS[table], "date", "client_key").agg(F.count("*").alias("rows"))
    per_client = once.groupBy("date", "client_key").agg(F.count("*").alias("events"), F.sum("rows").alias("rows"))
    return (per_client.groupBy("date").agg(F.sum("events").alias("events"), F.sum(F.col("rows") - F.col("events")).alias("copies"), F.count("client_key").alias("clients"))
            .select(F.lit(table).alias("table_name"), "date", "events", "copies", "clients"))


def traffic_store_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load page views and order events into day-partitioned tables under ``store``, and report what each day got.

    Without a ``store``, the tables go to a new folder under the session's shared one.
    """
    store = store or run_folder(spark, "traffic")
    tables = {name: read_table(spark, data_dir, name) for name in EVENT_IDS}
    for name, events in tables.items():
        store_events(events, f"{store}/{name}", EVENT_IDS[name])
    reports = [load_report(events, name) for name, events in tables.items()]
    return reports[0].unionByName(reports[1])
