"""Profiles of the monthly product statistics behind the orders model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.mathx import is_defined, nan_to_null, safe_ln
from shoplens.operators import profiling
from shoplens.plans.orders_model import CATEGORY, base_rows
from shoplens.sources.tables import read_table

NUMERIC = ("orders", "avg_rating", "review_count", "avg_price", "revenue", "sessions", "product_views")
TEXT = ("retailer", "category")


def product_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of every numeric column, repeated rows counted."""
    return profiling.numeric_summary(read_table(spark, data_dir, "product_stats"), NUMERIC)


def approx_product_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric column from mergeable summaries, with exact present counts."""
    return profiling.approx_quartiles(read_table(spark, data_dir, "product_stats"), NUMERIC)


def product_category_summary(spark: SparkSession, data_dir: str, top: int = 6) -> DataFrame:
    """Counts of the commonest retailer and category values, the rest pooled as (Other)."""
    return profiling.category_summary(read_table(spark, data_dir, "product_stats"), TEXT, top)


def _model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_rows(read_table(spark, data_dir, "product_stats"), CATEGORY)


def product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts of seven raw or logged variables of the model rows."""
    variables = {
        "avg_rating": nan_to_null(F.col("avg_rating")),
        "review_count": nan_to_null(F.col("review_count")),
        "ln(avg_price)": safe_ln(F.col("avg_price")),
        "orders": nan_to_null(F.col("orders")),
        "ln(review_count)": safe_ln(F.col("review_count")),
        "ln(revenue)": safe_ln(F.col("revenue")),
        "ln(orders)": safe_ln(F.col("orders")),
    }
    long = profiling.long_values(_model_base(spark, data_dir), variables, "variable").where(F.col("value").isNotNull())
    return profiling.histogram(long, "variable")


def orders_scatter_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts and mean log orders on a grid of log orders against six predictors."""
    predictors = {
        "ln(sessions)": safe_ln(F.col("sessions")),
        "ln(avg_price)": safe_ln(F.col("avg_price")),
        "ln(review_count)": safe_ln(F.col("review_count")),
        "avg_rating": nan_to_null(F.col("avg_rating")),
        "ln(revenue)": safe_ln(F.col("revenue")),
        "ln(product_views)": safe_ln(F.col("product_views")),
    }
    y = safe_ln(F.col("orders"))
    long = _model_base(spark, data_dir).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("variable"), v.alias("x"), y.alias("y")) for k, v in predictors.items()])))
    long = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return profiling.scatter_grid(long, bins, "variable")


def product_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, correlation and slope for every pair of the five model variables."""
    variables = {
        "log_orders": safe_ln(F.col("orders")),
        "log_product_views": safe_ln(F.col("product_views")),
        "log_review_count": safe_ln(F.col("review_count")),
        "avg_rating": nan_to_null(F.col("avg_rating")),
        "log_avg_price": safe_ln(F.col("avg_price")),
    }
    return profiling.pair_matrix(_model_base(spark, data_dir), variables)


def product_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer and month: products, with orders, with reviews, usable by the model, and total orders."""
    rows = read_table(spark, data_dir, "product_stats").dropDuplicates(["product_id", "month"])
    modelable = ((F.col("orders") > 0) & (F.col("product_views") > 0) & (F.col("review_count") > 0)
                 & is_defined(F.col("avg_price")) & (F.col("avg_price") > 0) & is_defined(F.col("avg_rating")))
    return rows.groupBy("retailer", "month").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("orders") > 0).alias("with_orders"),
        F.count_if(F.col("review_count") > 0).alias("with_reviews"),
        F.count_if(F.coalesce(modelable, F.lit(False))).alias("modelable"),
        F.sum("orders").cast("bigint").alias("orders_total"))
