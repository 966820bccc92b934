"""The orders model: a log-log regression of monthly orders on traffic, reviews, rating and price.

ln(orders) = b0 + b1 ln(product_views) + b2 ln(review_count) + b3 avg_rating + b4 ln(avg_price)

Model rows are product statistics of one category with positive orders,
each (product, month) once. A row whose predictors are undefined (NULL,
NaN, or a log of a value <= 0) is left out and counted, not silently lost.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.mathx import nan_to_null, safe_ln
from shoplens.functions.stats import normal_quantile
from shoplens.operators.profiling import correlation_test
from shoplens.operators.quantiles import exact_quantiles
from shoplens.operators.filters import model_subset
from shoplens.operators.regression import (CollinearError, LinearFit, centred_cross_products, centred_moments,
                                           fit_from_raw_row, ols_from_moments, raw_moment_columns, simple_regression)
from shoplens.sources.tables import read_table

log = logging.getLogger(__name__)

CATEGORY = "Men"
RESPONSE = "log_orders"
# Model terms, in order.
TERM_NAMES = ("log_product_views", "log_review_count", "avg_rating", "log_avg_price")


def terms() -> dict[str, Column]:
    """The model terms as expressions of the product statistics (or of rows to score)."""
    return {
        "log_product_views": safe_ln(F.col("product_views")),
        "log_review_count": safe_ln(F.col("review_count")),
        "avg_rating": nan_to_null(F.col("avg_rating")),
        "log_avg_price": safe_ln(F.col("avg_price")),
    }
MIN_GROUP_ROWS = 10
RATING_GRID = [1.0 + 0.5 * i for i in range(9)]

COEF_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def base_rows(product_stats: DataFrame, category: str | None = CATEGORY) -> DataFrame:
    """Rows of one category (exact match) with orders > 0, each (product_id, month) once.

    Rows equal in (product_id, month) are copies, so keeping any one is exact.
    """
    return model_subset(product_stats, category).dropDuplicates(["product_id", "month"])


def with_terms(rows: DataFrame) -> DataFrame:
    """Append the response and the terms; the ``avg_rating`` term replaces the raw column (NaN as NULL)."""
    return rows.withColumns({RESPONSE: F.ln(F.col("orders").cast("double")), **terms()})


def all_terms_defined() -> Column:
    cond = F.lit(True)
    for name in TERM_NAMES:
        cond = cond & F.col(name).isNotNull()
    return cond


def model_rows(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Model rows with the response and the four terms, all defined."""
    return with_terms(base_rows(read_table(spark, data_dir, "product_stats"), category)).where(all_terms_defined())


def fit_orders_model(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> tuple[LinearFit, DataFrame]:
    """Fit the model; returns the fit and the model rows it used (a lazy frame).

    Two aggregate passes over the rows (means with the count of rows left out
    as undefined, then centred cross-products); nothing is cached, so no state
    outlives the call. Fails when the predictors are collinear.
    """
    base = with_terms(base_rows(read_table(spark, data_dir, "product_stats"), category))
    defined = all_terms_defined()
    cols = list(TERM_NAMES) + [RESPONSE]
    first = base.agg(F.count("*").alias("all"), F.count_if(defined).alias("used"),
                     *[F.avg(F.when(defined, F.col(c))).alias(c) for c in cols]).first()
    if not first["used"]:
        raise CollinearError("no model rows with every predictor defined")
    rows = base.where(defined)
    means = np.array([float(first[c]) for c in cols])
    cross = centred_cross_products(rows, cols, means)
    fit = ols_from_moments(list(TERM_NAMES), int(first["used"]), means, cross)
    fit.left_out = int(first["all"] - first["used"])
    log.info("orders model: %d rows used, %d left out as undefined", fit.n, fit.left_out)
    return fit, rows


def orders_model_fit(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Each coefficient with its standard error, t value and two-sided p-value."""
    fit, _ = fit_orders_model(spark, data_dir, category)
    return spark.createDataFrame(fit.coefficient_rows(), COEF_SCHEMA)


def _residual_frame(fit: LinearFit, rows: DataFrame) -> DataFrame:
    fitted = fit.fitted()
    lev = fit.leverage()
    sigma = F.lit(fit.sigma)
    p = F.lit(float(fit.k + 1))
    out = rows.select("product_id", "month", fitted.alias("fitted"),
                      (F.col(RESPONSE) - fitted).alias("residual"), lev.alias("leverage"))
    std = F.col("residual") / (sigma * F.sqrt(F.lit(1.0) - F.col("leverage")))
    out = out.withColumn("std_residual", std)
    return out.select(
        "product_id", "month", "fitted", "residual", "std_residual",
        F.sqrt(F.abs("std_residual")).alias("scale_location"), "leverage",
        (F.col("std_residual") * F.col("std_residual") * F.col("leverage")
         / (p * (F.lit(1.0) - F.col("leverage")))).alias("cooks_distance"))


def orders_model_fit_stats(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """R², adjusted R², residual standard error, F test and residual quartiles, in one row."""
    fit, rows = fit_orders_model(spark, data_dir, category)
    resid = _residual_frame(fit, rows)
    q = exact_quantiles(resid, "residual", [0.0, 0.25, 0.5, 0.75, 1.0]).first()["quantiles"]
    row = (fit.n, fit.df_resid, fit.r2, fit.adj_r2, fit.sigma, fit.f_stat, fit.f_p_value, *[float(v) for v in q])
    return spark.createDataFrame([row], "n bigint, df_resid bigint, r2 double, adj_r2 double, sigma double, "
                                        "f_stat double, f_p_value double, resid_min double, resid_q1 double, "
                                        "resid_median double, resid_q3 double, resid_max double")


def orders_model_diagnostics(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Per model row: fitted value, residual, standardized residual, scale-location, leverage, Cook's distance."""
    fit, rows = fit_orders_model(spark, data_dir, category)
    return _residual_frame(fit, rows)


def orders_model_qq(spark: SparkSession, data_dir: str, category: str = CATEGORY, points: int = 99) -> DataFrame:
    """Standardized-residual quantiles against standard normal quantiles at k/(points+1)."""
    fit, rows = fit_orders_model(spark, data_dir, category)
    probs = [k / (points + 1) for k in range(1, points + 1)]
    q = exact_quantiles(_residual_frame(fit, rows), "std_residual", probs)
    theory = F.array(*[F.lit(normal_quantile(p)) for p in probs])
    out = q.select(F.posexplode("quantiles").alias("i", "sample")).select(
        (F.col("i") + 1).cast("int").alias("k"),
        ((F.col("i") + 1) / F.lit(float(points + 1))).alias("prob"),
        F.element_at(theory, F.col("i") + 1).alias("theoretical"), "sample")
    return out


def orders_simple_regressions(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """ln(orders) on ln(product_views), and ln(orders) on unlogged average price, in one aggregate pass."""
    rows = base_rows(read_table(spark, data_dir, "product_stats"), category)
    y = safe_ln(F.col("orders"))
    specs = {"log_views": safe_ln(F.col("product_views")), "price": nan_to_null(F.col("avg_price"))}
    out = []
    for name, x in specs.items():
        fit = simple_regression(rows, y, x)
        out.append((name, fit["n"], fit["intercept"], fit["slope"], fit["r2"], fit["slope_p_value"]))
    return spark.createDataFrame(out, "model string, n bigint, intercept double, slope double, r2 double, "
                                      "slope_p_value double")


# Candidate term sets compared on the same rows.
CANDIDATES: dict[str, list[str]] = {
    "views": ["log_product_views"],
    "price": ["avg_price_raw"],
    "full": list(TERM_NAMES),
}


def orders_model_comparison(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Fit every candidate on the same rows from one set of moments and rank them by R²."""
    rows = model_rows(spark, data_dir, category).withColumn("avg_price_raw", F.col("avg_price"))
    cols = ["log_product_views", "log_review_count", "avg_rating", "log_avg_price", "avg_price_raw", RESPONSE]
    n, means, cross = centred_moments(rows, cols)
    out = []
    for model, names in CANDIDATES.items():
        idx = [cols.index(c) for c in names] + [len(cols) - 1]
        fit = ols_from_moments(names, n, means[idx], cross[np.ix_(idx, idx)])
        out.append((model, fit.n, fit.k, fit.r2, fit.adj_r2, fit.sigma))
    r2s = sorted((r[3] for r in out), reverse=True)
    ranked = [r + (1 + sum(1 for v in r2s if v > r[3]),) for r in out]
    return spark.createDataFrame(ranked, "model string, n bigint, k int, r2 double, adj_r2 double, "
                                         "sigma double, rank int")


def predict(fit: LinearFit, df: DataFrame) -> DataFrame:
    """Append ``log_pred`` and ``pred_orders`` = exp(log_pred) (no bias correction).

    The model's term expressions are applied to the new rows, so an undefined
    input (NULL, NaN, log of a value <= 0) gives NULL predictions.
    """
    exprs = terms()
    term_exprs = [exprs[name] for name in fit.names]
    log_pred = F.lit(float(fit.coef[0]))
    for i, expr in enumerate(term_exprs):
        log_pred = log_pred + F.lit(float(fit.coef[i + 1])) * expr
    return df.withColumn("log_pred", log_pred).withColumn("pred_orders", F.exp("log_pred"))


def orders_forecast(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Score every request with the fitted model."""
    fit, _ = fit_orders_model(spark, data_dir, category)
    requests = read_table(spark, data_dir, "score_requests")
    return predict(fit, requests).select("request_id", "scenario", "product_views", "review_count", "avg_rating",
                                         "avg_price", "log_pred", "pred_orders")


def orders_scenario_scoring(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    """Hold views, reviews and price at their medians, vary the rating over 1.0..5.0, and score."""
    fit, rows = fit_orders_model(spark, data_dir, category)
    inputs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
        for c in ("product_views", "review_count", "avg_price")])))
    medians = exact_quantiles(inputs, "value", [0.5], ["variable"]).select(
        "variable", F.element_at("quantiles", 1).alias("median"))
    wide = medians.groupBy().pivot("variable", ["product_views", "review_count", "avg_price"]).agg(F.first("median"))
    grid = wide.select("*", F.explode(F.array(*[F.lit(v) for v in RATING_GRID])).alias("avg_rating"))
    return predict(fit, grid).select("avg_rating", "product_views", "review_count", "avg_price",
                                     "log_pred", "pred_orders")


# --------------------------------------------------------------------------- per group

GROUP_KEYS = ("retailer", "category")
GROUP_SCHEMA = ("retailer string, category string, term string, n bigint, estimate double, std_error double, "
                "t_value double, p_value double")


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (retailer, category): raw moments of the terms and the response, in one pass."""
    rows = with_terms(base_rows(read_table(spark, data_dir, "product_stats"), None)).where(all_terms_defined())
    return rows.groupBy(*GROUP_KEYS).agg(*raw_moment_columns(list(TERM_NAMES) + [RESPONSE]))


def _fit_groups(batches):
    names = list(TERM_NAMES)
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            if row["__n"] < MIN_GROUP_ROWS:
                continue
            try:
                fit = fit_from_raw_row(row, names)
            except CollinearError:
                continue
            for term, est, se, t, p in fit.coefficient_rows():
                out.append((row["retailer"], row["category"], term, fit.n, est, se, t, p))
        yield pd.DataFrame(out, columns=["retailer", "category", "term", "n", "estimate", "std_error",
                                         "t_value", "p_value"])


def orders_model_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders model fitted separately for every retailer and category with enough full-rank rows.

    Each group's rows are reduced to one moments row by a partially
    aggregated ``groupBy``; the small solves then run in Arrow batches over
    the moments table, never over a group's raw rows.
    """
    return group_moments(spark, data_dir).mapInPandas(_fit_groups, GROUP_SCHEMA)


def orders_forecast_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the coefficients of its own (retailer, category) model."""
    coefs = orders_model_by_group(spark, data_dir)
    term_cols = ["intercept"] + list(TERM_NAMES)
    wide = coefs.groupBy(*GROUP_KEYS).pivot("term", term_cols).agg(F.first("estimate"))
    wide = wide.select(*GROUP_KEYS, *[F.col(t).alias(f"b_{t}") for t in term_cols])
    requests = read_table(spark, data_dir, "score_requests")
    scored = requests.join(wide, list(GROUP_KEYS), "left")
    log_pred = F.col("b_intercept")
    for name, expr in terms().items():
        log_pred = log_pred + F.col(f"b_{name}") * expr
    return scored.select("request_id", "retailer", "category", log_pred.alias("log_pred")).withColumn(
        "pred_orders", F.exp("log_pred"))


def views_orders_correlation(spark: SparkSession, data_dir: str, category: str = CATEGORY,
                             level: float = 0.95) -> DataFrame:
    """Pearson correlation test of unlogged product views and orders on the model's base rows.

    r comes from the centred moments (NULL when either column is constant);
    t = r sqrt((n - 2) / (1 - r²)) with n - 2 degrees of freedom; the interval
    is Fisher's z interval.
    """
    rows = base_rows(read_table(spark, data_dir, "product_stats"), category)
    res = correlation_test(rows, F.col("product_views"), F.col("orders"), level)
    n, r, t, p, lo, hi = res["n"], res["r"], res["t_stat"], res["p_value"], res["conf_low"], res["conf_high"]
    return spark.createDataFrame([(n, r, n - 2, t, p, lo, hi)],
                                 "n bigint, r double, df bigint, t double, p_value double, ci_low double, ci_high double")


def write_forecast_csv(scored: DataFrame, path: str) -> None:
    """Scored rows as CSV with a header, no index column and empty fields for NULL."""
    from shoplens.sources.files import csv_sink

    csv_sink(scored, path)
