"""Reports on visitors' journeys: the feature that led to an order, and visits per client and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, in_whole_days
from shoplens.operators.filters import event_scope
from shoplens.operators.journeys import latest_touch, visits
from shoplens.plans.conversion import PRODUCT, SPAN_END, SPAN_START
from shoplens.sources.tables import read_table

TOUCH_WINDOW = dt.timedelta(days=7)
VISIT_GAP = dt.timedelta(minutes=30)


def revenue_by_last_touch(page_views: DataFrame, order_events: DataFrame, start=SPAN_START, end=SPAN_END,
                          within: dt.timedelta = TOUCH_WINDOW) -> DataFrame:
    """Orders and revenue per client, currency and the feature that each buyer last saw on the client's site, at most ``within`` before.

    Every order event is credited once; ``feature`` is NULL for those without such a view. Redelivered events change nothing.
    """
    orders = event_scope(order_events, start, end).dropDuplicates(["txn_id"]).select(
        "txn_id", "client_key", "visitor_id", "ts", "order_id", "order_total", "currency")
    views = event_scope(page_views, as_date(start) - within, end).where("product is not null").select(
        "client_key", "visitor_id", "ts", "view_id", F.lower("product").alias("feature"))
    credited = latest_touch(orders, views, ["client_key", "visitor_id"], within, value="feature", tie="view_id")
    # Sums per order first: distinct orders then need no second copy of the rows.
    groups = ["client_key", "feature", "currency"]
    return (credited.groupBy(*groups, "order_id").agg(F.sum("order_total").alias("total"))
            .groupBy(*groups).agg(F.count("order_id").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("revenue"))
            .withColumnRenamed("client_key", "client"))


def visits_by_day(page_views: DataFrame, order_events: DataFrame, product: str = PRODUCT, start=SPAN_START, end=SPAN_END,
                  gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """Per client and day of their first view: visits, their views, single-page visits, those that saw the feature and those that led to an order."""
    views = event_scope(page_views, start, end)
    # The last visits may go on to an order on the following day.
    orders = order_events.where(in_whole_days(F.col("ts"), start, as_date(end) + dt.timedelta(days=1))).withColumn("client_key", F.lower("client"))
    found = visits(views, orders, ["client_key", "visitor_id"], gap, "view_id", F.lower("product") == product.lower())
    return (found.groupBy(F.col("client_key").alias("client"), F.to_date("first_ts").alias("date"))
            .agg(F.count("*").alias("sessions"), F.sum("views").alias("views"), F.count_if(F.col("views") == 1).alias("single_view"),
                 F.count_if("flagged").alias("feature_sessions"), F.count_if("ordered").alias("order_sessions")))


def last_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the product feature that the buyer last saw in the week before."""
    return revenue_by_last_touch(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "order_events"))


def client_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every client's site per day."""
    return visits_by_day(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "order_events"))
