"""Least squares from distributed moments.

Executors reduce the model rows to a (k+1) x (k+1) cross-product matrix of
the predictors and the response; the driver solves that small system.
Nothing proportional to the row count ever leaves the executors, and
per-row outputs (fitted values, residuals, leverage, predictions) are plain
projections with the coefficients inlined as literals, so they stay in
whole-stage codegen.

Single fits use two passes (means, then centred cross-products) for
accuracy. Per-group fits use one pass of raw moments per group, centred
on the driver side in float64, so that no group is ever joined back to its
rows (a hot group would otherwise become a skewed join key).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.stats import f_upper_p, t_two_sided_p


class CollinearError(ValueError):
    """The predictors are linearly dependent (or one is constant), so the fit is not identified."""


@dataclass
class LinearFit:
    """A fitted linear model ``y = b0 + sum(b_i x_i)`` with its classical inference."""

    names: list[str]
    n: int
    means: np.ndarray
    y_mean: float
    coef: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: list
    rss: float
    tss: float
    s_inv: np.ndarray
    left_out: int = 0
    info: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.names)

    @property
    def df_resid(self) -> int:
        return self.n - self.k - 1

    @property
    def sigma(self) -> float:
        return math.sqrt(self.rss / self.df_resid) if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def f_stat(self) -> float:
        if self.df_resid <= 0 or self.r2 >= 1.0:
            return float("inf")
        return (self.r2 / self.k) / ((1.0 - self.r2) / self.df_resid)

    @property
    def f_p_value(self) -> float | None:
        return f_upper_p(self.f_stat, self.k, self.df_resid)

    def coefficient_rows(self, intercept: str = "intercept") -> list[tuple]:
        """(term, estimate, std_error, t_value, p_value), intercept first."""
        terms = [intercept] + list(self.names)
        return [(t, float(self.coef[i]), float(self.std_error[i]), float(self.t_value[i]),
                 None if self.p_value[i] is None else float(self.p_value[i])) for i, t in enumerate(terms)]

    # Per-row expressions over columns named like the predictors.
    def fitted(self) -> Column:
        expr = F.lit(float(self.coef[0]))
        for i, name in enumerate(self.names):
            expr = expr + F.lit(float(self.coef[i + 1])) * F.col(name)
        return expr

    def leverage(self) -> Column:
        """Hat-matrix diagonal: 1/n + (x - mean)' S^-1 (x - mean), S the centred cross-product matrix."""
        d = [F.col(name) - F.lit(float(self.means[i])) for i, name in enumerate(self.names)]
        expr = F.lit(1.0 / self.n)
        for i in range(self.k):
            for j in range(self.k):
                w = float(self.s_inv[i, j])
                if w != 0.0:
                    expr = expr + F.lit(w) * d[i] * d[j]
        return expr


def solve_centered(names: Sequence[str], n: int, means: np.ndarray, y_mean: float,
                   sxx: np.ndarray, sxy: np.ndarray, syy: float, tol: float = 1e-10) -> LinearFit:
    """Solve least squares from centred moments; raise ``CollinearError`` when not identified."""
    k = len(names)
    if n <= k + 1:
        raise CollinearError(f"{n} rows cannot identify {k + 1} coefficients")
    diag = np.diag(sxx).copy()
    # Rounding leaves a constant predictor a tiny sum of squares.
    if np.any(diag <= 1e-13 * n * np.square(np.asarray(means, float))):
        raise CollinearError("a predictor is constant")
    scale = 1.0 / np.sqrt(diag)
    corr = sxx * np.outer(scale, scale)
    eig = np.linalg.eigvalsh(corr)
    if eig.min() <= tol * max(eig.max(), 1.0):
        raise CollinearError(f"predictors {list(names)} are collinear")
    s_inv = np.linalg.inv(sxx)
    slopes = s_inv @ sxy
    b0 = y_mean - float(slopes @ means)
    rss = max(float(syy - slopes @ sxy), 0.0)
    df_resid = n - k - 1
    sigma2 = rss / df_resid
    cov_slopes = sigma2 * s_inv
    var_b0 = sigma2 * (1.0 / n + float(means @ s_inv @ means))
    se = np.concatenate([[math.sqrt(max(var_b0, 0.0))], np.sqrt(np.maximum(np.diag(cov_slopes), 0.0))])
    coef = np.concatenate([[b0], slopes])
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(se > 0, coef / se, np.sign(coef) * np.inf)
    p = [t_two_sided_p(float(v), df_resid) for v in t]
    return LinearFit(list(names), int(n), np.asarray(means, float), float(y_mean), coef, se, t, p, rss,
                     float(syy), s_inv)


def centred_moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and centred cross-product matrix of ``cols`` (two aggregate passes)."""
    first = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    if n == 0:
        raise CollinearError("no rows to fit")
    means = np.array([float(first[f"m{i}"]) for i in range(len(cols))])
    return n, means, centred_cross_products(df, cols, means)


def centred_cross_products(df: DataFrame, cols: Sequence[str], means: np.ndarray) -> np.ndarray:
    """Sums of products of deviations from the given means, one aggregate pass."""
    d = [F.col(c) - F.lit(float(means[i])) for i, c in enumerate(cols)]
    sums = [F.sum(d[i] * d[j]).alias(f"s{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    second = df.agg(*sums).first()
    cross = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cross[i, j] = cross[j, i] = float(second[f"s{i}_{j}"])
    return cross


def ols_fit(df: DataFrame, y: str, xs: Sequence[str]) -> LinearFit:
    """Least squares with an intercept of ``y`` on ``xs``; rows must already have every column defined."""
    cols = list(xs) + [y]
    n, means, cross = centred_moments(df, cols)
    k = len(xs)
    return solve_centered(xs, n, means[:k], float(means[k]), cross[:k, :k], cross[:k, k], float(cross[k, k]))


def ols_from_moments(names: Sequence[str], n: int, means: np.ndarray, cross: np.ndarray) -> LinearFit:
    """Fit on a subset of precomputed moments (the response is the last column)."""
    k = len(names)
    return solve_centered(names, n, means[:k], float(means[-1]), cross[:k, :k], cross[:k, -1], float(cross[-1, -1]))


def raw_moment_columns(cols: Sequence[str]) -> list[Column]:
    """Aggregates for per-group fits: count, sums and sums of products of ``cols``."""
    out = [F.count("*").alias("__n")]
    out += [F.sum(F.col(c)).alias(f"__s{i}") for i, c in enumerate(cols)]
    out += [F.sum(F.col(a) * F.col(b)).alias(f"__p{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    return out


def fit_from_raw_row(row: Mapping, names: Sequence[str]) -> LinearFit:
    """Centre one group's raw moments (response last) and solve."""
    m = len(names) + 1
    n = int(row["__n"])
    sums = np.array([float(row[f"__s{i}"]) for i in range(m)])
    prods = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            prods[i, j] = prods[j, i] = float(row[f"__p{i}_{j}"])
    means = sums / n
    cross = prods - n * np.outer(means, means)
    return ols_from_moments(names, n, means, cross)


def simple_regression(df: DataFrame, y: Column, x: Column) -> dict:
    """Least squares of ``y`` on one predictor over rows where both are defined, in one aggregate pass.

    Returns n, intercept, slope, r2 and the slope's two-sided p-value (t on
    n - 2 degrees of freedom); values that cannot be computed are None.
    """
    from shoplens.functions.mathx import nan_to_null

    ys, xs = nan_to_null(y), nan_to_null(x)
    got = df.agg(F.regr_count(ys, xs).alias("n"), F.regr_intercept(ys, xs).alias("b0"),
                 F.regr_slope(ys, xs).alias("b1"), F.regr_r2(ys, xs).alias("r2"),
                 F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy")).first()
    n, b1, r2 = int(got["n"] or 0), got["b1"], got["r2"]
    p = None
    if n > 2 and b1 is not None and got["sxx"]:
        rss = max(got["syy"] * (1.0 - (r2 if r2 is not None else 0.0)), 0.0)
        se = math.sqrt(rss / (n - 2) / got["sxx"])
        p = t_two_sided_p(b1 / se if se > 0 else math.copysign(math.inf, b1), n - 2)
    return {"n": n, "intercept": got["b0"], "slope": b1, "r2": r2, "slope_p_value": p}
