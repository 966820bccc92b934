"""Queries whose result SQL cannot state exactly, checked against brute-force computations."""

import math
import os
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pytest

from shoplens.plans import conversion, orders_model, product_profile
from tests.test_orders_model import model_frame


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_daily_visitors_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r.client, r.date): r.total_visitors for r in conversion.daily_visitors(spark, data_dir).collect()}
    approx = {(r.client, r.date): r.approx_visitors for r in conversion.approx_daily_visitors(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.1 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_client_reach_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pv = os.path.join(data_dir, "page_views.parquet")
    want = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        f"SELECT lower(client), count(DISTINCT view_id), count(DISTINCT visitor_id) FROM '{pv}' GROUP BY 1").fetchall()}
    got = {r.client: (r.views, r.approx_visitors) for r in conversion.approx_client_reach(spark, data_dir).collect()}
    assert set(got) == set(want)
    for client, (views, visitors) in want.items():
        assert got[client][0] == views
        assert got[client][1] == visitors if visitors < 100 else abs(got[client][1] - visitors) <= 0.1 * visitors


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quartiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    p = pd.read_parquet(os.path.join(data_dir, "product_stats.parquet"))
    for r in product_profile.approx_product_quartiles(spark, data_dir).collect():
        x = np.sort(p[r.column_name].astype(float).dropna().to_numpy())
        m = x.size
        assert r.present == m
        for prob, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert v in x
            assert lo - 0.001 * m - 1 <= prob * m <= hi + 0.001 * m + 1


def test_qq_matches_numpy(spark, sf001):
    p, x, y = model_frame(sf001)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    h = np.diag(x @ np.linalg.inv(x.T @ x) @ x.T)
    sigma = math.sqrt(resid @ resid / (len(y) - 5))
    z = resid / (sigma * np.sqrt(1 - h))
    qq = orders_model.orders_model_qq(spark, sf001).orderBy("k").toPandas()
    probs = np.arange(1, 100) / 100
    assert qq["sample"].to_numpy() == pytest.approx(np.quantile(z, probs), abs=1e-8)
    assert qq.theoretical.to_numpy() == pytest.approx([NormalDist().inv_cdf(q) for q in probs], abs=1e-12)


def test_simple_regressions_match_numpy(spark, sf001):
    p = pd.read_parquet(os.path.join(sf001, "product_stats.parquet"))
    p = p[(p.category == "Men") & (p.orders > 0)].drop_duplicates(["product_id", "month"])
    got = {r.model: r for r in orders_model.orders_simple_regressions(spark, sf001).collect()}
    for name, frame, x in (("log_views", p[p.product_views > 0], lambda f: np.log(f.product_views)),
                           ("price", p[p.avg_price.notna()], lambda f: f.avg_price)):
        xs, ys = x(frame).to_numpy(dtype=float), np.log(frame.orders.to_numpy(dtype=float))
        slope, intercept = np.polyfit(xs, ys, 1)
        r2 = np.corrcoef(xs, ys)[0, 1] ** 2
        assert got[name].n == len(xs)
        assert got[name].slope == pytest.approx(slope, rel=1e-9) and got[name].intercept == pytest.approx(intercept, rel=1e-9)
        assert got[name].r2 == pytest.approx(r2, rel=1e-9) and 0 <= got[name].slope_p_value <= 1


def test_comparison_matches_numpy(spark, sf001):
    p, x, y = model_frame(sf001)
    got = {r.model: r for r in orders_model.orders_model_comparison(spark, sf001).collect()}
    designs = {"views": x[:, [0, 1]], "price": np.column_stack([x[:, 0], p.avg_price]), "full": x}
    for name, d in designs.items():
        beta, *_ = np.linalg.lstsq(d, y, rcond=None)
        rss = float(((y - d @ beta) ** 2).sum())
        r2 = 1 - rss / float(((y - y.mean()) ** 2).sum())
        assert got[name].r2 == pytest.approx(r2, rel=1e-9)
        assert got[name].sigma == pytest.approx(math.sqrt(rss / (len(y) - d.shape[1])), rel=1e-9)


def test_scenarios_use_interpolated_medians(spark, sf001):
    p, x, y = model_frame(sf001)
    coef = {r.term: r.estimate for r in orders_model.orders_model_fit(spark, sf001).collect()}
    rows = orders_model.orders_scenario_scoring(spark, sf001).orderBy("avg_rating").collect()
    assert [r.avg_rating for r in rows] == [1.0 + 0.5 * i for i in range(9)]
    med = {c: float(np.median(p[c].astype(float))) for c in ("product_views", "review_count", "avg_price")}
    for r in rows:
        assert r.product_views == pytest.approx(med["product_views"]) and r.avg_price == pytest.approx(med["avg_price"])
        want = (coef["intercept"] + coef["log_product_views"] * math.log(med["product_views"])
                + coef["log_review_count"] * math.log(med["review_count"]) + coef["avg_rating"] * r.avg_rating
                + coef["log_avg_price"] * math.log(med["avg_price"]))
        assert r.log_pred == pytest.approx(want, rel=1e-9) and r.pred_orders == pytest.approx(math.exp(want), rel=1e-9)


def test_group_forecast_uses_its_own_group(spark, sf001):
    fits = orders_model.orders_model_by_group(spark, sf001).toPandas()
    coef = {(r.retailer, r.category, r.term): r.estimate for r in fits.itertuples()}
    req = pd.read_parquet(os.path.join(sf001, "score_requests.parquet")).set_index("request_id")
    for r in orders_model.orders_forecast_by_group(spark, sf001).collect():
        q = req.loc[r.request_id]
        key = (q.retailer, q.category)
        ok = ((*key, "intercept") in coef and q.product_views > 0 and q.review_count > 0 and q.avg_price > 0
              and not pd.isna(q.avg_rating))
        if not ok:
            assert r.log_pred is None
            continue
        want = (coef[(*key, "intercept")] + coef[(*key, "log_product_views")] * math.log(q.product_views)
                + coef[(*key, "log_review_count")] * math.log(q.review_count)
                + coef[(*key, "avg_rating")] * q.avg_rating + coef[(*key, "log_avg_price")] * math.log(q.avg_price))
        assert r.log_pred == pytest.approx(want, rel=1e-9)


def test_views_orders_correlation_matches_numpy(spark, sf001):
    p = pd.read_parquet(os.path.join(sf001, "product_stats.parquet"))
    p = p[(p.category == "Men") & (p.orders > 0)].drop_duplicates(["product_id", "month"])
    r = np.corrcoef(p.product_views.astype(float), p.orders.astype(float))[0, 1]
    n = len(p)
    got = orders_model.views_orders_correlation(spark, sf001).first()
    assert got.n == n and got.r == pytest.approx(r, rel=1e-10)
    assert got.t == pytest.approx(r * math.sqrt((n - 2) / (1 - r * r)), rel=1e-9)
    half = NormalDist().inv_cdf(0.975) / math.sqrt(n - 3)
    assert got.ci_low == pytest.approx(math.tanh(math.atanh(r) - half), rel=1e-9)
