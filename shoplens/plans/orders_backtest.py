"""The orders model tested on months that it has not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.regression import CollinearError, ols_from_moments
from shoplens.plans.orders_model import MIN_GROUP_ROWS, RESPONSE, TERM_NAMES, model_rows

COLUMNS = [*TERM_NAMES, RESPONSE]
PAIRS = [(i, j) for i in range(len(COLUMNS)) for j in range(i, len(COLUMNS))]


def monthly_moments(rows: DataFrame) -> list[tuple]:
    """Per month, in order: the month, its row count, and the means and centred cross-products of the model's columns."""
    means = F.array(*[F.avg(name) for name in COLUMNS]).alias("means")
    products = F.array(*[F.covar_pop(COLUMNS[i], COLUMNS[j]) * F.count("*") for i, j in PAIRS]).alias("products")
    found = []
    for row in rows.groupBy("month").agg(F.count("*").alias("n"), means, products).orderBy("month").collect():
        cross = np.zeros((len(COLUMNS), len(COLUMNS)))
        for (i, j), value in zip(PAIRS, row["products"]):
            cross[i, j] = cross[j, i] = value
        found.append((row["month"], row["n"], np.array(row["means"]), cross))
    return found


def fits_before_each_month(moments: list[tuple]) -> list[tuple]:
    """For every month but the first: the month, the rows before it, their mean response, and the coefficients fitted on them.

    The moments of one month after the other are added up, so no row is read again for a longer training span. Coefficients are None
    with too few rows or collinear predictors.
    """
    found = []
    _, n, means, cross = moments[0] if moments else (None, 0, None, None)
    for month, more, more_means, more_cross in moments[1:]:
        try:
            coefficients = ols_from_moments(TERM_NAMES, n, means, cross).coef.tolist() if n >= MIN_GROUP_ROWS else None
        except CollinearError:
            coefficients = None
        found.append((month, n, float(means[-1]), coefficients))
        shift = more_means - means
        cross = cross + more_cross + np.outer(shift, shift) * (n * more / (n + more))
        means = means + shift * (more / (n + more))
        n += more
    return found


def backtest(rows: DataFrame) -> DataFrame:
    """Fit the model on all earlier months and predict each month's orders; ``rows`` are model rows with their terms.

    The fits, one row per month, are joined to the rows as a small table. Errors are on the log scale, predicted minus actual.
    """
    fits = rows.sparkSession.createDataFrame(fits_before_each_month(monthly_moments(rows)),
                                             "month date, n_train bigint, naive double, coefficients array<double>")
    predicted = F.col("coefficients")[0]
    for i, name in enumerate(TERM_NAMES, 1):
        predicted += F.col("coefficients")[i] * F.col(name)
    scored = rows.join(F.broadcast(fits), "month").withColumn("predicted", predicted).withColumn("error", F.col("predicted") - F.col(RESPONSE))
    naive_error = F.col("naive") - F.col(RESPONSE)
    return scored.groupBy("month", "n_train").agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("bias"),
        F.sqrt(F.avg(naive_error * naive_error)).alias("naive_rmse"), F.sum("orders").alias("orders_actual"),
        F.sum(F.exp("predicted")).alias("orders_predicted"))


def orders_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's orders as predicted by the orders model fitted on all earlier months."""
    return backtest(model_rows(spark, data_dir))
