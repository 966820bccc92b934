"""What a product feature does on clients' sites: whether visitors who see it buy more often, and which syndicated content never shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.stats import normal_quantile
from shoplens.operators.filters import event_scope
from shoplens.plans.conversion import PRODUCT, SPAN_END, SPAN_START
from shoplens.plans.dimension import active_clients, site_records
from shoplens.sources.tables import read_table

# Syndicated content by the product name of its page views, with the site flag that lets a client receive it.
SYNDICATED = {"curations": "receive_curations", "qa": "receive_qa", "reviews": "receive_reviews"}


def lift_by_client(page_views: DataFrame, order_events: DataFrame, product: str = PRODUCT, start=SPAN_START, end=SPAN_END,
                   level: float = 0.95) -> DataFrame:
    """Per client, the share of buyers among visitor-days that saw ``product`` and among all others, and the interval of their difference.

    Views and orders are stacked and reduced to one row per visitor-day in a single aggregate, so that no join meets a busy client.
    A rate without visitor-days is NULL, and so are then the lift and its interval.
    """
    keys = ["client_key", "date", "visitor_id"]
    views = event_scope(page_views, start, end).select(*keys, F.lit(True).alias("viewed"), (F.lower("product") == product.lower()).alias("saw"), F.lit(False).alias("bought"))
    orders = event_scope(order_events, start, end).select(*keys, F.lit(False).alias("viewed"), F.lit(False).alias("saw"), F.lit(True).alias("bought"))
    days = (views.unionByName(orders).where("visitor_id is not null").groupBy(*keys)
            .agg(F.bool_or("viewed").alias("viewed"), F.coalesce(F.bool_or("saw"), F.lit(False)).alias("saw"), F.bool_or("bought").alias("bought"))
            .where("viewed"))
    counts = days.groupBy(F.col("client_key").alias("client")).agg(
        F.count_if("saw").alias("exposed"), F.count_if(F.expr("saw and bought")).alias("exposed_buyers"),
        F.count_if(F.expr("not saw")).alias("unexposed"), F.count_if(F.expr("not saw and bought")).alias("unexposed_buyers"))
    rates = counts.withColumns({"exposed_rate": F.try_divide("exposed_buyers", "exposed"), "unexposed_rate": F.try_divide("unexposed_buyers", "unexposed")})
    variance = sum(F.try_divide(F.col(f"{group}_rate") * (1 - F.col(f"{group}_rate")), F.col(group)) for group in ("exposed", "unexposed"))
    margin = F.lit(round(normal_quantile((1 + level) / 2), 6)) * F.sqrt(variance)
    return (rates.withColumn("lift", F.col("exposed_rate") - F.col("unexposed_rate"))
            .withColumns({"ci_low": F.col("lift") - margin, "ci_high": F.col("lift") + margin}))


def received_kinds(clients: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per client name and kind of syndicated content that any of its site records is set to receive."""
    kinds = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(kind)) for kind, flag in SYNDICATED.items()]))
    received = sites.select(F.col("name_key").alias("client"), F.explode(kinds).alias("kind")).distinct()
    return received.join(clients.select(F.col("name").alias("client")), "client", "left_semi")


def kinds_without_views(received: DataFrame, page_views: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The rows of ``received`` whose client has no view of that kind, with the client's views of anything and the day of the last one."""
    product = F.lower("product")
    traffic = (event_scope(page_views, start, end).groupBy(F.col("client_key").alias("client"))
               .agg(F.count_distinct("view_id").alias("client_views"), F.max("date").alias("last_date"),
                    *[F.bool_or(product == kind).alias(kind) for kind in SYNDICATED]))
    seen = F.lit(False)
    for kind in SYNDICATED:
        seen |= (F.col("kind") == kind) & F.coalesce(kind, F.lit(False))
    return received.join(traffic, "client", "left").where(~seen).select("client", "kind", F.coalesce("client_views", F.lit(0)).alias("client_views"), "last_date")


def feature_exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often visitors buy on days on which they saw the feature, per client."""
    return lift_by_client(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "order_events"))


def unseen_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active clients set up to receive syndicated content of a kind that none of their page views showed."""
    received = received_kinds(active_clients(read_table(spark, data_dir, "shard_clients")), site_records(read_table(spark, data_dir, "crm_site_pages")))
    return kinds_without_views(received, read_table(spark, data_dir, "page_views"))
