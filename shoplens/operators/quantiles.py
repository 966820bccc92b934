"""Exact, linearly interpolated quantiles without holding a whole group in one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into one buffer, which does not survive a group holding a third of 100 TB.
Here each wanted rank is first bracketed by ``percentile_approx`` (a
mergeable summary with rank error at most m/accuracy). One more pass then
counts, exactly, the values below each bracket and gathers only the distinct values
inside it with their numbers of rows, about 6 m/accuracy per bracket at most, however often
a value is repeated; the accuracy is raised for very
large groups so that a bracket stays within a fixed size. The wanted order statistics are
read from the sorted bracket by running sums of these numbers, and any bracket that turns out not
to contain its rank is retried with a finer summary.

Interpolation follows position (m - 1) p in sorted order, the usual
"type 7" definition (R's default, DuckDB's ``quantile_cont``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.mathx import is_defined
from shoplens.session import checkpoint_root


# Bracket tables with at most this many groups (one small row each) are broadcast to the rows.
BROADCAST_GROUPS = 100_000


def counted_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``__vals``, the distinct values in order, each with its number of rows, and ``__n``, the number of all rows."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("__rows"))
    return counts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("x"), F.col("__rows").alias("n")))).alias("__vals"),
                                     F.sum("__rows").alias("__n"))


def _value_at(values: Column, place: Column) -> Column:
    """The value at a place, from 1 on, of the rows that ``counted_values`` counted."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("x"))
    return F.aggregate(values, start, lambda held, item: F.struct(
        (held["seen"] + item["n"]).alias("seen"),
        F.when(held["seen"] < place, item["x"]).otherwise(held["x"]).alias("x")), lambda held: held["x"])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    accuracy: int = 20_000, max_rounds: int = 4, max_bracket: int = 2_000_000,
                    max_accuracy: int = 2_000_000) -> DataFrame:
    """Per group: ``present`` (non-NULL, non-NaN count) and ``quantiles``, one per prob, in order.

    Groups without any present value do not appear; callers that need them
    join from their own list of groups.
    """
    probs = [float(p) for p in probs]
    if not probs or any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    checkpoint_root(df.sparkSession)
    n_probs = len(probs)
    key = list(groups) or ["__all"]
    rows = df.select(*groups, F.col(value).cast("double").alias("__x")).where(is_defined(F.col("__x")))
    if not groups:
        rows = rows.withColumn("__all", F.lit(0))
    prob_array = F.array(*[F.lit(p) for p in probs])
    idx = F.sequence(F.lit(0), F.lit(n_probs - 1))

    for _ in range(max_rounds):
        # Brackets at several widths from one summary; each group takes the narrowest that is
        # safe for its size (the rank error is m/accuracy, and ranks are 1/m apart).
        margins = [3.0 / accuracy, 1e-3, 1e-2, 1e-1, 1.0]
        percents = []
        for margin in margins:
            percents += [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
        approx = rows.groupBy(*key).agg(
            F.count("*").alias("__m"), F.percentile_approx("__x", percents, accuracy).alias("__b"))
        need = F.lit(3.0 / accuracy) + F.lit(2.0) / F.col("__m")
        level = F.lit(len(margins) - 1)
        for i in reversed(range(len(margins) - 1)):
            level = F.when(need <= F.lit(margins[i]), F.lit(i)).otherwise(level)
        start = level * (2 * n_probs) + 1
        brackets = approx.select(
            *key, "__m", F.slice("__b", start, n_probs).alias("__lo"),
            F.slice("__b", start + n_probs, n_probs).alias("__hi")).checkpoint()
        # Each bracket holds about 6 m / accuracy values; refine the summary when the largest group
        # would make one task gather more than ``max_bracket`` of them.
        sizes = brackets.agg(F.max("__m").alias("largest"), F.count("*").alias("groups")).first()
        largest = sizes["largest"] or 0
        if 6 * largest > max_bracket * accuracy and accuracy < max_accuracy:
            accuracy = min(max_accuracy, -(-6 * largest // max_bracket))
            continue
        if sizes["groups"] <= BROADCAST_GROUPS:
            brackets = F.broadcast(brackets)
        placed = rows.join(brackets, key)
        below = placed.groupBy(*key).agg(F.array(*[
            F.count_if(F.col("__x") < F.element_at("__lo", i + 1)) for i in range(n_probs)]).alias("__below"))
        below = below.select(*key, F.posexplode("__below").alias("__j", "__c"))
        inside = counted_values(placed.select(*key, "__x", F.explode(F.filter(idx, lambda i: (
            (F.col("__x") >= F.element_at("__lo", i + 1)) & (F.col("__x") <= F.element_at("__hi", i + 1))
        ))).alias("__j")), [*key, "__j"], "__x")

        h = (F.col("__m") - 1) * F.element_at(prob_array, F.col("__j") + 1)
        r = F.floor(h)
        frac = h - r
        first = r - F.col("__c") + 1
        size = F.coalesce(F.col("__n"), F.lit(0))
        ok = (first >= 1) & (first <= size) & ((frac == 0) | (first + 1 <= size))
        v0 = _value_at(F.col("__vals"), first)
        v1 = _value_at(F.col("__vals"), F.when(frac > 0, first + 1).otherwise(first))
        combined = (below.join(brackets.select(*key, "__m"), key)
                    .join(inside, key + ["__j"], "left")
                    .select(*key, "__j", "__m", ok.alias("__ok"), (v0 + frac * (v1 - v0)).alias("__q"))
                    .checkpoint())
        if combined.where(~F.col("__ok")).isEmpty():
            out = combined.groupBy(*key).agg(
                F.first("__m").alias("present"),
                F.transform(F.array_sort(F.collect_list(F.struct("__j", "__q"))),
                            lambda item: item["__q"]).alias("quantiles"))
            return out.drop("__all") if not groups else out
        accuracy *= 10
    raise RuntimeError("quantile brackets did not converge")
