"""Conversion reporting over clickstream page views and order events.

A visitor is *exposed* on a client's site on a day when they saw the product
feature there. Their order events of the same client and calendar day are
*attributed*. The daily report joins three metrics on (client, day): exposed
visitors, distinct attributed orders and attributed revenue per currency.

One lazy plan covers every day of the range and, when no client is given,
every client: the day and the client are grouping and join keys, never loop
variables. The visitor set is defined once and feeds both the visitor count
and the attribution join, so its exchange is reused.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import aggregates as agg
from shoplens.operators.filters import event_scope, fill_zero
from shoplens.operators.joins import exposure_semi_join, merge_metrics
from shoplens.sources.files import csv_sink, keyed_csv_sink
from shoplens.sources.tables import read_table

PRODUCT = "curations"
SPAN_START = "2024-01-01"
SPAN_END = "2024-03-31"
REPORT_CLIENT = "kestrelhome"

REPORT_COLUMNS = ("client", "date", "total_visitors", "total_orders", "total_revenue", "total_currency")


class Attribution:
    """The shared pieces of the conversion metrics for one scope.

    ``views`` are qualifying page views with ``client_key``, ``date`` and
    ``visitor_id``; ``orders`` are in-scope order events that also keep the
    raw ``client`` and the order columns.
    """

    def __init__(self, views: DataFrame, orders: DataFrame):
        self.days = agg.visitor_days(views)
        self.exposed = agg.exposed_visitors(self.days)
        self.attributed = exposure_semi_join(orders, self.days)
        self.lines = agg.attributed_lines(self.attributed)

    @classmethod
    def from_events(cls, page_views: DataFrame, order_events: DataFrame, product: str = PRODUCT,
                    start=SPAN_START, end=SPAN_END, client: str | None = None) -> "Attribution":
        """Scope raw events: whole days ``start``..``end``, the product on views, optionally one client."""
        views = event_scope(page_views, start, end, client=client, product=product)
        orders = event_scope(order_events, start, end, client=client)
        return cls(views, orders)

    def visitors(self) -> DataFrame:
        return agg.daily_visitors(self.days)

    def orders(self) -> DataFrame:
        return agg.daily_orders(self.lines)

    def order_lines(self) -> DataFrame:
        return self.lines.select("client", "date", "order_id", "order_total", "currency")

    def revenue(self) -> DataFrame:
        return agg.daily_revenue(self.lines)

    def report(self) -> DataFrame:
        """Visitors as the spine; orders and revenue left-joined on (client, day).

        Visitors and orders repeat on each currency row, so they must not be
        summed across currencies. A day without revenue keeps one row with
        revenue 0 and a NULL currency.
        """
        merged = merge_metrics(self.visitors(), [self.orders(), self.revenue()])
        merged = fill_zero(merged, ["total_orders", "total_revenue"])
        return merged.select(
            "client", "date", "total_visitors", "total_orders",
            F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"), "total_currency")


def _attribution(spark: SparkSession, data_dir: str, **scope) -> Attribution:
    return Attribution.from_events(read_table(spark, data_dir, "page_views"),
                                   read_table(spark, data_dir, "order_events"), **scope)


def sort_report(df: DataFrame) -> DataFrame:
    """Ascending by client, date and currency, NULL currency last."""
    return df.orderBy(F.asc("client"), F.asc("date"), F.asc_nulls_last("total_currency"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """One CSV folder with a header, sorted by client, date and currency, replacing earlier output."""
    csv_sink(sort_report(report), path)


def write_report_by_client(report: DataFrame, path: str) -> None:
    """One folder partitioned by client; a rerun for some clients replaces only their folders."""
    keyed_csv_sink(report, path, ["client"])


def write_metric_extracts(extracts: DataFrame, path: str) -> None:
    """CSV folders partitioned by client and metric; a rerun replaces only the keys it writes."""
    keyed_csv_sink(extracts, path, ["client", "metric"])


def conversion_report(spark: SparkSession, data_dir: str, client: str = REPORT_CLIENT, product: str = PRODUCT,
                      start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Daily exposed visitors, their orders and revenue per currency for one client."""
    return _attribution(spark, data_dir, product=product, start=start, end=end, client=client).report()


def conversion_report_all_clients(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                                  start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The daily conversion report for every client in one plan."""
    return _attribution(spark, data_dir, product=product, start=start, end=end).report()


def exposed_visitors(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                     start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Distinct (client, day, visitor) of visitors who saw the feature."""
    a = _attribution(spark, data_dir, product=product, start=start, end=end)
    return a.exposed.select(F.col("client_key").alias("client"), "date", "visitor_id")


def daily_visitors(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                   start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Exact distinct visitors who saw the feature, per client and day (0 when all lack a visitor id)."""
    return _attribution(spark, data_dir, product=product, start=start, end=end).visitors()


def daily_orders(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                 start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Distinct order ids of exposed visitors' order events, per client and day."""
    return _attribution(spark, data_dir, product=product, start=start, end=end).orders()


def exposed_order_lines(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                        start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Distinct attributed order lines on the raw client: day, order id, total and currency."""
    return _attribution(spark, data_dir, product=product, start=start, end=end).order_lines()


def daily_revenue(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                  start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Sum of attributed order lines per client, day and currency (NULL currency is a group)."""
    return _attribution(spark, data_dir, product=product, start=start, end=end).revenue().select(
        "client", "date", "total_currency", "total_revenue")


def conversion_metric_extracts(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                               start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The three metrics in long form: one row per client, metric, day (and currency for revenue).

    Each metric keeps exactly the groups its own aggregate yields; nothing is
    zero-filled.
    """
    a = _attribution(spark, data_dir, product=product, start=start, end=end)
    value_type = "decimal(28,2)"
    visitors = a.visitors().select("client", F.lit("total_visitors").alias("metric"), "date",
                                   F.lit(None).cast("string").alias("currency"),
                                   F.col("total_visitors").cast(value_type).alias("value"))
    orders = a.orders().select("client", F.lit("total_orders").alias("metric"), "date",
                               F.lit(None).cast("string").alias("currency"),
                               F.col("total_orders").cast(value_type).alias("value"))
    revenue = a.revenue().select("client", F.lit("total_revenue").alias("metric"), "date",
                                 F.col("total_currency").alias("currency"),
                                 F.col("total_revenue").cast(value_type).alias("value"))
    return visitors.unionByName(orders).unionByName(revenue)


def conversion_by_product_feature(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per client, day and feature: visitors who saw it, those who bought that day, their distinct orders.

    One left join of (client, day, feature, visitor) to that day's orders of
    the same visitor. These are numbered, so that visitors and buyers are
    counted on their first row and only orders need a distinct count.
    """
    views = event_scope(read_table(spark, data_dir, "page_views"), start, end).where(F.col("product").isNotNull())
    seen = views.select("client_key", "date", F.lower("product").alias("feature"), "visitor_id").distinct()
    visitor_day = ["client_key", "date", "visitor_id"]
    orders = (event_scope(read_table(spark, data_dir, "order_events"), start, end)
              .select(*visitor_day, "order_id").distinct()
              .withColumn("number", F.row_number().over(Window.partitionBy(*visitor_day).orderBy("order_id"))))
    joined = seen.join(orders, visitor_day, "left")
    first_row = F.col("number").isNull() | (F.col("number") == 1)
    return (joined.groupBy(F.col("client_key").alias("client"), "date", "feature")
            .agg(F.count(F.when(first_row, F.col("visitor_id"))).alias("visitors"),
                 F.count_if(F.col("number") == 1).alias("buyers"),
                 F.count_distinct("order_id").alias("orders")))


def order_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and currency over all order events: distinct orders and revenue, own and reporting currency.

    Redelivered events (same ``txn_id``) count once. The rate table is joined
    after aggregation, so it meets one row per client and currency.
    """
    from shoplens.operators.joins import currency_convert

    events = read_table(spark, data_dir, "order_events").dropDuplicates(["txn_id"])
    mix = (events.groupBy(F.lower("client").alias("client"), "currency")
           .agg(F.count_distinct("order_id").alias("orders"), F.sum("order_total").alias("revenue")))
    return currency_convert(mix, "revenue", "currency", read_table(spark, data_dir, "fx_rates"),
                            "revenue_base", out_type="decimal(38,2)").select(
        "client", "currency", "orders", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "revenue_base")


def approx_daily_visitors(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                          start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Sketch-estimated distinct exposed visitors per client and day, exact for small days."""
    views = event_scope(read_table(spark, data_dir, "page_views"), start, end, product=product)
    return agg.approx_distinct(views, ["client_key", "date"], "visitor_id", "approx_visitors").select(
        F.col("client_key").alias("client"), "date", "approx_visitors")


def approx_client_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client over all time: exact deduplicated views and sketch-estimated distinct visitors."""
    views = read_table(spark, data_dir, "page_views").withColumn("client_key", F.lower("client"))
    counts = (views.select("client_key", "view_id").distinct()
              .groupBy("client_key").agg(F.count("*").alias("views")))
    reach = agg.approx_distinct(views, ["client_key"], "visitor_id", "approx_visitors")
    return counts.join(reach, ["client_key"]).select(
        F.col("client_key").alias("client"), "views", "approx_visitors")


def late_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the view: views, views that arrived more than a day late, and the largest delay."""
    views = read_table(spark, data_dir, "page_views").select("view_id", "ts", "received_at").dropDuplicates(["view_id"])
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (views.groupBy(F.to_date("ts").alias("date"))
            .agg(F.count("*").alias("views"),
                 F.count_if(delay > F.lit(86_400_000_000)).alias("late"),
                 F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered more than once with different totals or client spellings."""
    events = read_table(spark, data_dir, "order_events").where(F.col("order_id").isNotNull())
    per_order = events.groupBy("order_id").agg(
        F.count_distinct("txn_id").alias("events"),
        F.count_distinct("order_total").alias("totals"),
        F.count_distinct("client").alias("spellings"))
    return per_order.where((F.col("totals") > 1) | (F.col("spellings") > 1))


def named_metric_set(spark: SparkSession, data_dir: str, metrics: Mapping[str, str | Callable] | None = None,
                     client: str = REPORT_CLIENT, product: str = PRODUCT, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Evaluate named metrics for a client and date range and merge them on (client, date).

    A metric is either SQL text over the views ``page_views`` and
    ``order_events`` with bound parameters ``:client``, ``:product``,
    ``:start`` and ``:end_excl`` (the day after the range), or a function
    ``(page_views, order_events, params) -> DataFrame``. Each must return
    ``client``, ``date`` and its value columns. The first metric is the spine;
    the others are left-joined onto it in order. Parameters are bound, never
    pasted into the text, and the client is lower-cased before binding.
    """
    from shoplens.plans.metric_sets import run_metric_set, DEFAULT_METRICS

    return run_metric_set(spark, data_dir, metrics or DEFAULT_METRICS,
                          client=client, product=product, start=start, end=end)


def client_conversion_summary(spark: SparkSession, data_dir: str, product: str = PRODUCT,
                              start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per client over the range: active days, exposed and buying visitor-days, orders and converted revenue.

    ``visitor_days`` counts (day, visitor) pairs with a qualifying view;
    ``buyer_days`` those with an attributed order event; ``conversion_rate``
    is their ratio. ``orders`` counts distinct order ids over the whole range.
    Revenue sums the attributed order lines, each converted to the reporting
    currency and rounded to cents; lines without a total or a rate are
    counted in ``unconverted_lines``.
    """
    from shoplens.operators.joins import currency_convert

    a = _attribution(spark, data_dir, product=product, start=start, end=end)
    exposure = a.days.groupBy("client_key").agg(
        F.count_distinct("date").alias("active_days"), F.count("visitor_id").alias("visitor_days"))
    buyers = (a.attributed.select("client_key", "date", "visitor_id").distinct()
              .groupBy("client_key").agg(F.count("*").alias("buyer_days")))
    lines = currency_convert(a.lines, "order_total", "currency", read_table(spark, data_dir, "fx_rates"),
                             "total_base", out_type="decimal(38,2)")
    money = lines.groupBy("client_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_base").cast("decimal(38,2)").alias("revenue_base"),
        F.count_if(F.col("total_base").isNull()).alias("unconverted_lines"))
    out = exposure.join(buyers, "client_key", "left").join(money, "client_key", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("client_key").alias("client"), "active_days", "visitor_days",
        F.coalesce("buyer_days", zero).alias("buyer_days"), F.coalesce("orders", zero).alias("orders"),
        "revenue_base", F.coalesce("unconverted_lines", zero).alias("unconverted_lines"),
        F.try_divide(F.coalesce("buyer_days", zero), F.col("visitor_days")).cast("double").alias("conversion_rate"))
