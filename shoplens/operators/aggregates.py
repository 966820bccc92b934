"""Grouped metrics: distinct visitors, orders and revenue, and sketch-backed counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def visitor_days(views: DataFrame) -> DataFrame:
    """Distinct (client_key, date, visitor_id) of scoped views, NULL visitors included.

    The NULL row keeps a day whose views all lack a visitor, so that it still
    gets a row with 0 visitors.
    """
    return views.select("client_key", "date", "visitor_id").distinct()


def exposed_visitors(days: DataFrame) -> DataFrame:
    """Distinct visitors who saw the feature, per client and day."""
    return days.where(F.col("visitor_id").isNotNull())


def daily_visitors(days: DataFrame) -> DataFrame:
    """Exact distinct non-NULL visitors per client and day (``count`` skips the NULL row)."""
    return (days.groupBy("client_key", "date")
            .agg(F.count("visitor_id").alias("total_visitors"))
            .withColumnRenamed("client_key", "client"))


def attributed_lines(attributed: DataFrame) -> DataFrame:
    """Distinct attributed order lines: raw client, day, order id, total and currency (NULLs are values).

    ``client_key`` is carried along; it is a function of the raw client, so
    it does not change which lines are distinct.
    """
    return attributed.select("client", "client_key", "date", "order_id", "order_total", "currency").distinct()


def daily_orders(attributed: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids among attributed events (or their lines), per client and day."""
    return (attributed.groupBy("client_key", "date")
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .withColumnRenamed("client_key", "client"))


def dedup_orders(attributed: DataFrame) -> DataFrame:
    """One row per raw client, day, order id, total and currency (NULLs are values)."""
    return attributed.select("client", "date", "order_id", "order_total", "currency").distinct()


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Sum of deduplicated totals per lower-cased client, day and currency."""
    return (lines.groupBy(F.col("client_key").alias("client"), "date", F.col("currency").alias("total_currency"))
            .agg(F.sum("order_total").alias("total_revenue")))


def sketch_lg_k(rsd: float) -> int:
    """log2 of the HLL register count whose relative standard error (1.04 / sqrt(K)) is at most ``rsd``."""
    return max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str,
                    rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """Distinct non-NULL ``col`` per group: an HLL sketch estimate, made exact for small groups.

    Every group gets a DataSketches HLL estimate with relative standard error
    at most ``rsd``; partial sketches are merged map-side, and a small group
    is kept as a compact list of hashed values rather than a full register
    array, so many small groups stay cheap while a hot group costs one
    fixed-size sketch per task. Groups whose estimate lies below twice
    ``exact_below`` are recounted exactly, touching only their own rows, so
    small counts come back exact while big groups never materialise their
    distinct sets. The list of small groups is broadcast when it is within
    bound, so the recount never shuffles the rows of a hot group.
    """
    from shoplens.operators.joins import bounded_broadcast

    keys = list(keys)
    sketch = F.hll_sketch_agg(F.col(col), sketch_lg_k(rsd))
    est = df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias("__est"))
    small = bounded_broadcast(est.where(F.col("__est") < 2 * exact_below).select(*keys), max_rows=500_000)
    exact = (df.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(col).alias("__exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce("__exact", "__est").cast("bigint").alias(out)))


def stage_counts(df: DataFrame, rules: Sequence[tuple[str, Column]], passed: str = "passed",
                 total: str = "total") -> DataFrame:
    """Rows per stage in one pass: each row counts against the first rule it fails, else ``passed``.

    ``rules`` is an ordered list of (stage name, predicate that is true when
    the row fails the rule). Returns long rows (stage, rows): ``total``, one
    per rule in order, then ``passed``; their counts add up to ``total``.
    """
    stage = F.lit(passed)
    for name, fails in reversed(list(rules)):
        stage = F.when(F.coalesce(fails, F.lit(False)), F.lit(name)).otherwise(stage)
    names = [name for name, _ in rules] + [passed]
    staged = df.select(stage.alias("__stage"))
    wide = staged.agg(F.count("*").alias(total), *[F.count_if(F.col("__stage") == n).alias(n) for n in names])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows"))
                                          for n in [total] + names])))
