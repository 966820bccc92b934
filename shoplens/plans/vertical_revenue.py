"""Attributed revenue rolled up by the account vertical of each client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import currency_convert
from shoplens.plans import conversion, dimension
from shoplens.sources.tables import read_table


def client_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded client name: the smallest non-NULL vertical of its rows in the client table."""
    loaded = dimension.client_dimension_load(spark, data_dir)
    return (loaded.where(F.col("vertical").isNotNull()).groupBy("name")
            .agg(F.min("vertical").alias("vertical")))


def conversion_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attributed revenue in the reporting currency per client vertical.

    Each revenue row (client, day, currency) is converted and rounded to
    cents before summing; rows with NULL revenue or without a rate are
    counted as ``unconverted`` and left out of the sum. Clients without a
    vertical fall under a NULL vertical.
    """
    revenue = conversion.daily_revenue(spark, data_dir)
    verticals = client_verticals(spark, data_dir)
    joined = revenue.join(verticals, revenue["client"] == verticals["name"], "left").drop("name")
    converted = currency_convert(joined, "total_revenue", "total_currency", read_table(spark, data_dir, "fx_rates"),
                                 "revenue_base_row", out_type="decimal(38,2)")
    return converted.groupBy("vertical", "date").agg(
        F.count_distinct("client").alias("clients"),
        F.sum("revenue_base_row").cast("decimal(38,2)").alias("revenue_base"),
        F.count_if(F.col("revenue_base_row").isNull()).alias("unconverted"))
