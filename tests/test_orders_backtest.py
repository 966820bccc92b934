"""The backtest against a separate least-squares fit for every month."""

import datetime as dt

import numpy as np
import pytest

from shoplens.plans import orders_backtest
from shoplens.plans.orders_model import RESPONSE, TERM_NAMES
from tests.test_orders_model import model_frame


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_each_month_equals_its_own_fit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows, x, y = model_frame(data_dir)
    months = sorted(rows.month.unique())
    found = {row.month: row for row in orders_backtest.orders_model_backtest(spark, data_dir).collect()}
    assert sorted(found) == months[1:]
    for month in months[1:]:
        before, now, row = (rows.month < month).to_numpy(), (rows.month == month).to_numpy(), found[month]
        assert (row.n_train, row.n_test, row.orders_actual) == (before.sum(), now.sum(), rows.orders[now].sum())
        assert row.naive_rmse == pytest.approx(np.sqrt(np.mean((y[before].mean() - y[now]) ** 2)))
        if before.sum() < 10 or np.linalg.matrix_rank(x[before]) < x.shape[1]:
            assert row.rmse is row.bias is row.orders_predicted is None
            continue
        predicted = x[now] @ np.linalg.lstsq(x[before], y[before])[0]
        assert row.rmse == pytest.approx(np.sqrt(np.mean((predicted - y[now]) ** 2)), rel=1e-8)
        assert row.bias == pytest.approx(np.mean(predicted - y[now]), rel=1e-7, abs=1e-9)
        assert row.orders_predicted == pytest.approx(np.exp(predicted).sum(), rel=1e-8)


def test_months_without_a_fit_keep_their_row(spark):
    """Made-up rows: nine in the first month, then a constant rating, then enough to fit."""
    draw = np.random.default_rng(5)
    rows = []
    for month, count in ((1, 9), (2, 9), (3, 9), (4, 1)):
        for _ in range(count):
            rating = 4.0 if month < 3 else float(draw.uniform(1, 5))
            rows.append((dt.date(2024, month, 1), 2, *draw.uniform(1, 9, 2).tolist(), rating, *draw.uniform(1, 9, 2).tolist()))
    frame = spark.createDataFrame(rows, ", ".join(["month date", "orders bigint", *[f"{name} double" for name in (*TERM_NAMES, RESPONSE)]]))
    found = sorted(orders_backtest.backtest(frame).collect())
    assert [(row.month.month, row.n_train, row.n_test, row.rmse is None, row.orders_predicted is None) for row in found] == [
        (2, 9, 9, True, True), (3, 18, 9, True, True), (4, 27, 1, False, False)]
    assert all(row.naive_rmse > 0 for row in found)
    assert orders_backtest.backtest(frame.where("false")).count() == 0
