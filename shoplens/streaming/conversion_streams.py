"""Conversion metrics kept up to date as page views and order events arrive.

No event is ever dropped as late: a view or order that arrives days after it
happened revises its own day. State lives in the query checkpoint and in
landing tables under the same run folder, so a restarted query resumes where
it stopped without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import in_whole_days
from shoplens.plans.conversion import PRODUCT, SPAN_END, SPAN_START, Attribution
from shoplens.session import run_folder
from shoplens.sources.tables import stream_table
from shoplens.streaming import sinks


def _finish(query: StreamingQuery, timeout_seconds: float | None) -> None:
    """Wait for an available-now query to drain its input, or stop it after ``timeout_seconds``."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# --------------------------------------------------------------------------- daily visitors

VISITORS_SCHEMA = "client string, date date, total_visitors bigint"


def start_daily_visitors(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str, landing: str,
                         product: str = PRODUCT, once: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct visitors who saw the feature per client and day, kept up to date in ``out_path``.

    Streaming deduplication state keeps every (client, day, visitor) seen, so
    a redelivered or replayed view adds nothing. Each micro-batch lands only
    its new visitor-days and recounts the days it touched from the landed
    rows, replacing those days in the output: the output is a function of the
    landed rows, so a batch replayed after a crash repairs it. Without a
    watermark the state keeps every visitor-day, which is what "never drop a
    late row" costs; a RocksDB state store keeps it off the heap.
    """
    views = stream_table(spark, data_dir, "page_views", files_per_trigger).where(
        F.lower("product") == F.lit(product.lower()))
    keyed = views.select(F.lower("client").alias("client"), F.to_date("ts").alias("date"), "visitor_id")
    fresh = keyed.dropDuplicates(["client", "date", "visitor_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with sinks.held(batch) as rows_in:
            days = sinks.land(rows_in, batch_id, landing)
            if days:
                counts = sinks.landed(rows_in.sparkSession, landing, days).groupBy("client", "date").agg(
                    F.count_distinct("visitor_id").alias("total_visitors"))
                sinks.replace_days(counts, out_path)

    writer = fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def page_view_stream_daily_visitors(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None
                                    ) -> DataFrame:
    """Run the daily-visitors stream over everything available and return the maintained table."""
    run = run_folder(spark, "page_view_stream_daily_visitors")
    _finish(start_daily_visitors(spark, data_dir, f"{run}/out", f"{run}/checkpoint", f"{run}/landing"),
            timeout_seconds)
    return sinks.read_result(spark, f"{run}/out", VISITORS_SCHEMA).select("client", "date", "total_visitors")


# --------------------------------------------------------------------------- daily revenue

REVENUE_SCHEMA = "client string, date date, currency string, events bigint, orders bigint, revenue decimal(28,2)"


def _revenue_rows(events: DataFrame) -> DataFrame:
    once = events.dropDuplicates(["txn_id"])
    return once.groupBy("client", "date", "currency").agg(
        F.count("*").alias("events"), F.count_distinct("order_id").alias("orders"),
        F.sum("order_total").cast("decimal(28,2)").alias("revenue"))


def start_daily_revenue(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str, landing: str,
                        once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Revenue per client, day and currency, redeliveries counted once, kept up to date in ``out_path``.

    Redelivered events are dropped by streaming deduplication on ``txn_id``.
    Distinct order counts are not a streaming aggregate, so each micro-batch
    lands its events by day and recomputes only the days it touched, in full.
    """
    events = stream_table(spark, data_dir, "order_events", files_per_trigger).dropDuplicates(["txn_id"]).select(
        "txn_id", F.lower("client").alias("client"), F.to_date("ts").alias("date"), "currency", "order_id",
        "order_total")

    def write(batch: DataFrame, batch_id: int) -> None:
        with sinks.held(batch) as rows_in:
            session = rows_in.sparkSession
            days = sinks.land(rows_in, batch_id, landing)
            if days:
                sinks.replace_days(_revenue_rows(sinks.landed(session, landing, days)), out_path)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def order_stream_daily_revenue(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None
                               ) -> DataFrame:
    """Run the revenue stream over everything available and return the maintained table."""
    run = run_folder(spark, "order_stream_daily_revenue")
    _finish(start_daily_revenue(spark, data_dir, f"{run}/out", f"{run}/checkpoint", f"{run}/landing"),
            timeout_seconds)
    return sinks.read_result(spark, f"{run}/out", REVENUE_SCHEMA).select(
        "client", "date", "currency", "events", "orders", "revenue")


# --------------------------------------------------------------------------- conversion report

REPORT_SCHEMA = ("client string, date date, total_visitors bigint, total_orders bigint, "
                 "total_revenue decimal(28,2), total_currency string")
_EVENT_COLUMNS = ("kind", "client", "client_key", "date", "visitor_id", "order_id", "order_total", "currency")


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    cols = {
        "kind": F.lit(kind), "client": F.col("client"), "client_key": F.lower("client"), "date": F.to_date("ts"),
        "visitor_id": F.col("visitor_id"),
        "order_id": F.col("order_id") if kind == "order" else F.lit(None).cast("string"),
        "order_total": F.col("order_total") if kind == "order" else F.lit(None).cast("decimal(18,2)"),
        "currency": F.col("currency") if kind == "order" else F.lit(None).cast("string"),
    }
    return df.select(*[cols[c].alias(c) for c in _EVENT_COLUMNS])


def start_conversion_report(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str, landing: str,
                            product: str = PRODUCT, start=SPAN_START, end=SPAN_END, once: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """The all-client conversion report, with every changed client-day replaced as events arrive.

    Page views (of the product) and order events in the range are unioned
    into one stream and landed by day. Each micro-batch recomputes the report
    of the days it touched from the landed rows of those days only, with
    exactly the batch definition of exposure and attribution, and replaces
    those days in the output; every changed client-day is replaced with them.
    """
    views = stream_table(spark, data_dir, "page_views", files_per_trigger).where(
        in_whole_days(F.col("ts"), start, end) & (F.lower("product") == F.lit(product.lower())))
    orders = stream_table(spark, data_dir, "order_events", files_per_trigger).where(
        in_whole_days(F.col("ts"), start, end))
    events = _as_events(views, "view").unionByName(_as_events(orders, "order"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with sinks.held(batch) as rows_in:
            session = rows_in.sparkSession
            days = sinks.land(rows_in, batch_id, landing)
            if days:
                rows = sinks.landed(session, landing, days)
                views, orders = rows.where(F.col("kind") == "view"), rows.where(F.col("kind") == "order")
                sinks.replace_days(Attribution(views, orders).report(), out_path)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def conversion_stream_report(spark: SparkSession, data_dir: str, timeout_seconds: float | None = None
                             ) -> DataFrame:
    """Run the conversion-report stream over everything available and return the maintained report."""
    run = run_folder(spark, "conversion_stream_report")
    _finish(start_conversion_report(spark, data_dir, f"{run}/out", f"{run}/checkpoint", f"{run}/landing"),
            timeout_seconds)
    return sinks.read_result(spark, f"{run}/out", REPORT_SCHEMA).select(
        "client", "date", "total_visitors", "total_orders", "total_revenue", "total_currency")
