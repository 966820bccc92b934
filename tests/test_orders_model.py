import math
import os

import numpy as np
import pandas as pd
import pytest

from shoplens.operators.regression import CollinearError, ols_fit
from shoplens.plans import orders_model, product_profile
from shoplens.plans.sql import reference_sql
from tests.oracle import assert_same, duck

PROFILE_QUERIES = ["product_numeric_summary", "product_category_summary", "product_histograms",
                   "orders_scatter_grid", "product_pair_matrix", "product_month_coverage"]


@pytest.mark.parametrize("name", PROFILE_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(product_profile, name)(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql(name))


def model_frame(data_dir, category="Men"):
    """The model rows, built with pandas as an independent reference."""
    p = pd.read_parquet(os.path.join(data_dir, "product_stats.parquet"))
    p = p[(p.category == category) & (p.orders > 0)].drop_duplicates(["product_id", "month"])
    ok = (p.product_views > 0) & (p.review_count > 0) & (p.avg_price > 0) & p.avg_rating.notna()
    p = p[ok]
    x = np.column_stack([np.ones(len(p)), np.log(p.product_views), np.log(p.review_count), p.avg_rating,
                         np.log(p.avg_price)])
    return p, x, np.log(p.orders.to_numpy(dtype=float))


def test_fit_matches_numpy(spark, sf001):
    p, x, y = model_frame(sf001)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = x.shape
    sigma2 = resid @ resid / (n - k)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    got = {r.term: r for r in orders_model.orders_model_fit(spark, sf001).collect()}
    for i, term in enumerate(["intercept", *orders_model.TERM_NAMES]):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-9, abs=1e-10)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-8)
        assert got[term].t_value == pytest.approx(beta[i] / se[i], rel=1e-8)
        assert 0.0 <= got[term].p_value <= 1.0
    stats = orders_model.orders_model_fit_stats(spark, sf001).first()
    assert stats.n == n and stats.df_resid == n - 5
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert stats.r2 == pytest.approx(r2, rel=1e-9)
    assert stats.sigma == pytest.approx(math.sqrt(sigma2), rel=1e-9)
    q = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
    assert [stats.resid_min, stats.resid_q1, stats.resid_median, stats.resid_q3, stats.resid_max] == pytest.approx(
        list(q), abs=1e-9)


def test_diagnostics_laws_and_hat_matrix(spark, sf001):
    p, x, y = model_frame(sf001)
    hat = np.diag(x @ np.linalg.inv(x.T @ x) @ x.T)
    d = orders_model.orders_model_diagnostics(spark, sf001).toPandas()
    assert d.residual.sum() == pytest.approx(0.0, abs=1e-8)
    assert d.leverage.sum() == pytest.approx(5.0, rel=1e-9)
    merged = p.assign(h=hat)[["product_id", "month", "h"]].merge(
        d.assign(month=pd.to_datetime(d.month)).rename(columns={"leverage": "lev"}).assign(
            month=lambda f: f.month.dt.date), on=["product_id", "month"])
    assert len(merged) == len(p)
    assert np.allclose(merged.h, merged.lev, atol=1e-10)


def test_qq_is_monotone(spark, sf001):
    qq = orders_model.orders_model_qq(spark, sf001).orderBy("k").toPandas()
    assert list(qq.k) == list(range(1, 100))
    assert qq["sample"].is_monotonic_increasing and qq.theoretical.is_monotonic_increasing
    assert qq.theoretical.iloc[49] == pytest.approx(0.0, abs=1e-12)


def test_forecast_scores_like_the_formula(spark, sf001):
    coef = {r.term: r.estimate for r in orders_model.orders_model_fit(spark, sf001).collect()}
    out = orders_model.orders_forecast(spark, sf001).toPandas()
    for r in out.itertuples():
        defined = (r.product_views > 0 and r.review_count > 0 and r.avg_price > 0
                   and r.avg_rating is not None and not math.isnan(r.avg_rating))
        if not defined:
            assert pd.isna(r.log_pred) and pd.isna(r.pred_orders)
            continue
        want = (coef["intercept"] + coef["log_product_views"] * math.log(r.product_views)
                + coef["log_review_count"] * math.log(r.review_count) + coef["avg_rating"] * r.avg_rating
                + coef["log_avg_price"] * math.log(r.avg_price))
        assert r.log_pred == pytest.approx(want, rel=1e-9)
        assert r.pred_orders == pytest.approx(math.exp(want), rel=1e-9)


def test_group_fits_match_numpy(spark, sf001):
    fits = orders_model.orders_model_by_group(spark, sf001).toPandas()
    p = pd.read_parquet(os.path.join(sf001, "product_stats.parquet"))
    p = p[p.category.notna() & (p.orders > 0)].drop_duplicates(["product_id", "month"])
    p = p[(p.product_views > 0) & (p.review_count > 0) & (p.avg_price > 0) & p.avg_rating.notna()]
    checked = 0
    for (retailer, category), g in p.groupby(["retailer", "category"]):
        x = np.column_stack([np.ones(len(g)), np.log(g.product_views), np.log(g.review_count), g.avg_rating,
                             np.log(g.avg_price)])
        got = fits[(fits.retailer == retailer) & (fits.category == category)]
        if len(g) < 10 or np.linalg.matrix_rank(x) < 5:
            assert got.empty
            continue
        beta, *_ = np.linalg.lstsq(x, np.log(g.orders.to_numpy(dtype=float)), rcond=None)
        est = got.set_index("term").estimate
        assert est["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
        assert est["log_avg_price"] == pytest.approx(beta[4], rel=1e-6, abs=1e-8)
        checked += 1
    assert checked > 0


def test_comparison_ranks_full_model_first(spark, sf001):
    rows = {r.model: r for r in orders_model.orders_model_comparison(spark, sf001).collect()}
    assert rows["full"].r2 >= rows["views"].r2 and rows["full"].rank == 1
    assert len({r.n for r in rows.values()}) == 1


def test_collinear_predictors_raise(spark):
    # A made-up design where one predictor is twice another.
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3), float(i) + (i % 2)) for i in range(20)],
                               "a double, b double, c double, y double")
    with pytest.raises(CollinearError):
        ols_fit(df, "y", ["a", "b", "c"])


def test_noise_free_line(spark):
    df = spark.createDataFrame([(float(i), float(i * i % 7), 3.0 + 2.0 * i - 0.5 * (i * i % 7)) for i in range(30)],
                               "x1 double, x2 double, y double")
    fit = ols_fit(df, "y", ["x1", "x2"])
    assert list(fit.coef) == pytest.approx([3.0, 2.0, -0.5], abs=1e-9)
    assert fit.r2 == pytest.approx(1.0)
