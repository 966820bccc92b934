"""Column profiling: numeric summaries, value counts, histograms, grids and pairwise moments.

Each profile is one or two aggregate passes. Wide inputs are unpivoted to
(column, value) pairs so that one ``groupBy`` profiles every column at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.mathx import nan_to_null
from shoplens.functions.stats import normal_quantile, t_two_sided_p
from shoplens.operators.quantiles import exact_quantiles
from shoplens.session import checkpoint_root

OTHER = "(Other)"


def long_values(df: DataFrame, exprs: Mapping[str, Column], name: str = "column_name") -> DataFrame:
    """Unpivot named expressions to (name, value double); NaN becomes NULL."""
    pairs = [F.struct(F.lit(k).alias(name), nan_to_null(v).alias("value")) for k, v in exprs.items()]
    return df.select(F.inline(F.array(*pairs)))


def numeric_summary(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Per column: min, interpolated quartiles, mean, max of present values, and the missing count."""
    long = long_values(df, {c: F.col(c) for c in cols}, name)
    basic = long.groupBy(name).agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], [name])
    out = basic.join(quart, name, "left")
    q = F.col("quantiles")
    return out.select(name, "min", F.element_at(q, 1).alias("q1"), F.element_at(q, 2).alias("median"), "mean",
                      F.element_at(q, 3).alias("q3"), "max", "missing")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000,
                     name: str = "column_name") -> DataFrame:
    """Per column: approximate quartiles (rank error at most present/accuracy) and the exact present count."""
    long = long_values(df, {c: F.col(c) for c in cols}, name).where(F.col("value").isNotNull())
    q = long.groupBy(name).agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
                               F.count("*").alias("present"))
    return q.select(name, F.element_at("q", 1).alias("q1"), F.element_at("q", 2).alias("median"),
                    F.element_at("q", 3).alias("q3"), "present")


def category_summary(df: DataFrame, cols: Sequence[str], top: int = 6, name: str = "column_name") -> DataFrame:
    """Per text column: counts of the ``top`` commonest non-NULL values (ties by value), the rest pooled as
    ``(Other)``, and one row for NULL.

    The ``row_number <= top`` filter plans as a per-column group limit, so only
    a few candidates per task reach the final sort.
    """
    checkpoint_root(df.sparkSession)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value"))
                                        for c in cols])))
    # One row per distinct value: checkpointed, since three branches read it.
    counts = long.groupBy(name, "value").agg(F.count("*").alias("rows")).checkpoint()
    present = counts.where(F.col("value").isNotNull())
    order = Window.partitionBy(name).orderBy(F.desc("rows"), F.asc("value"))
    kept = present.withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= top).drop("__r")
    totals = present.groupBy(name).agg(F.sum("rows").alias("__all"))
    kept_totals = kept.groupBy(name).agg(F.sum("rows").alias("__kept"))
    other = (totals.join(kept_totals, name).where(F.col("__all") > F.col("__kept"))
             .select(name, F.lit(OTHER).alias("value"), (F.col("__all") - F.col("__kept")).alias("rows")))
    nulls = counts.where(F.col("value").isNull())
    return kept.unionByName(other).unionByName(nulls)


def nice_width(raw: Column) -> Column:
    """The smallest 1, 2 or 5 times a power of ten that is >= raw (raw > 0)."""
    e = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    return (F.when(e >= raw, e).when(2 * e >= raw, 2 * e).when(5 * e >= raw, 5 * e).otherwise(10 * e))


def histogram(long: DataFrame, name: str = "variable") -> DataFrame:
    """Bin counts per variable over (name, value) rows with NULL values already removed.

    k = ceil(log2(m) + 1) bins of a 1-2-5 width w, starting at lo = floor(min/w) w;
    bins are closed on the right and the lowest value goes to bin 1. Every bin
    from 1 to the highest occupied one is reported, empty ones included.
    """
    checkpoint_root(long.sparkSession)
    stats = long.groupBy(name).agg(F.count("*").alias("__m"), F.min("value").alias("__min"),
                                   F.max("value").alias("__max"))
    k = F.ceil(F.log2(F.col("__m").cast("double")) + 1)
    raw = (F.col("__max") - F.col("__min")) / k
    width = F.when(F.col("__max") == F.col("__min"), F.lit(1.0)).otherwise(nice_width(raw))
    stats = stats.withColumn("__w", width).withColumn("__lo", F.floor(F.col("__min") / F.col("__w")) * F.col("__w"))
    # A few rows per variable, read by two branches: checkpoint instead of recomputing the pass over the data.
    edges = stats.select(name, "__w", "__lo").checkpoint()
    placed = long.join(F.broadcast(edges), name)
    b = F.greatest(F.ceil((F.col("value") - F.col("__lo")) / F.col("__w")), F.lit(1))
    # Guard against a quotient rounded just above an integer: a value on an edge belongs to the lower bin.
    b = F.when((b > 1) & (F.col("value") <= F.col("__lo") + (b - 1) * F.col("__w")), b - 1).otherwise(b)
    counts = placed.groupBy(name, b.cast("int").alias("bin")).agg(F.count("*").alias("rows")).checkpoint()
    top = counts.groupBy(name).agg(F.max("bin").alias("__top"))
    grid = (top.join(F.broadcast(edges), name)
            .select(name, "__w", "__lo", F.explode(F.sequence(F.lit(1), F.col("__top"))).alias("bin")))
    return (grid.join(counts, [name, "bin"], "left")
            .select(name, "bin", (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
                    (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def scatter_grid(long: DataFrame, bins: int = 20, name: str = "variable") -> DataFrame:
    """Counts and mean y on a bins x bins grid per variable, over (name, x, y) rows with x and y defined."""
    checkpoint_root(long.sparkSession)
    stats = long.groupBy(name).agg(F.min("x").alias("__x0"), F.max("x").alias("__x1"),
                                   F.min("y").alias("__y0"), F.max("y").alias("__y1")).checkpoint()
    placed = long.join(F.broadcast(stats), name)

    def cut(v, lo, hi):
        span = F.col(hi) - F.col(lo)
        return F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor(F.lit(float(bins)) * (F.col(v) - F.col(lo)) / span), F.lit(bins - 1))).cast("int")

    return placed.groupBy(name, cut("x", "__x0", "__x1").alias("x_bin"), cut("y", "__y0", "__y1").alias("y_bin")).agg(
        F.count("*").alias("rows"), F.avg("y").alias("mean_y"))


def pair_matrix(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Count, Pearson correlation and slope of b on a for every ordered pair (a before b), in one pass.

    Each pair uses the rows where both are defined. Correlation is NULL when
    either is constant or n < 2; the slope is NULL when a is constant.
    """
    names = list(exprs)
    cols = df.select(*[nan_to_null(e).alias(n) for n, e in exprs.items()])
    aggs, pairs = [], []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            tag = f"{a}__{b}"
            ya, xa = F.col(b), F.col(a)
            aggs += [F.regr_count(ya, xa).alias(f"n_{tag}"), F.regr_sxx(ya, xa).alias(f"xx_{tag}"),
                     F.regr_syy(ya, xa).alias(f"yy_{tag}"), F.regr_sxy(ya, xa).alias(f"xy_{tag}")]
            pairs.append((a, b, tag))
    wide = cols.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n, xx, yy, xy = (F.col(f"{p}_{tag}") for p in ("n", "xx", "yy", "xy"))
        corr = F.when((n >= 2) & (xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))
        slope = F.when(xx > 0, xy / xx)
        rows.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), n.cast("bigint").alias("n"),
                             corr.alias("correlation"), slope.alias("slope")))
    return wide.select(F.inline(F.array(*rows)))


def sturges_bins(m: int) -> int:
    return int(math.ceil(math.log2(m) + 1)) if m > 0 else 0


def correlation_test(df: DataFrame, x: Column, y: Column, level: float = 0.95) -> dict:
    """Pearson correlation test of two columns over rows where both are defined.

    The moments come from one aggregate pass; the test itself is a handful of
    scalars on the driver. r is NULL when either column is constant or n < 2;
    t = r sqrt((n - 2) / (1 - r^2)) on n - 2 degrees of freedom, with a
    two-sided p-value; the interval is Fisher's z interval at ``level``.
    """
    xs, ys = nan_to_null(x), nan_to_null(y)
    m = df.agg(F.regr_count(ys, xs).alias("n"), F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy"),
               F.regr_sxy(ys, xs).alias("sxy")).first()
    n = int(m["n"] or 0)
    out = {"n": n, "r": None, "t_stat": None, "df": n - 2, "p_value": None, "conf_low": None, "conf_high": None}
    if n < 2 or not m["sxx"] or not m["syy"]:
        return out
    r = max(-1.0, min(1.0, m["sxy"] / math.sqrt(m["sxx"] * m["syy"])))
    out["r"] = r
    if n > 2:
        t = math.copysign(math.inf, r) if abs(r) >= 1 else r * math.sqrt((n - 2) / (1 - r * r))
        out["t_stat"], out["p_value"] = t, t_two_sided_p(t, n - 2)
    if n > 3 and abs(r) < 1:
        half = normal_quantile(0.5 + level / 2) / math.sqrt(n - 3)
        out["conf_low"], out["conf_high"] = math.tanh(math.atanh(r) - half), math.tanh(math.atanh(r) + half)
    return out
