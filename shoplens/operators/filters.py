"""Row filters and value rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, in_whole_days


def event_scope(df: DataFrame, start, end, client: str | None = None, product: str | None = None,
                ts: str = "ts") -> DataFrame:
    """Events in the whole days ``start``..``end``, optionally of one client and product.

    Client and product compare lower-cased and untrimmed, so ``'ACME'`` and
    ``'acme'`` are one client while ``'acme '`` is another. Adds ``client_key``
    (lower-cased client) and ``date`` (calendar day of ``ts``). A table that
    already stores ``client_key`` is filtered on that column, which Parquet
    statistics and partitioning can prune, instead of on ``lower(client)``.
    Likewise, a stored ``date`` lets the scan skip the partitions of other days.
    """
    first, last = as_date(start), as_date(end)
    key = F.col("client_key") if "client_key" in df.columns else F.lower("client")
    out = df.where(in_whole_days(F.col(ts), start, end))
    if "date" in df.columns:
        out = out.where(F.col("date").between(F.lit(first), F.lit(last)))
    if client is not None:
        out = out.where(key == F.lit(client.lower()))
    if product is not None:
        out = out.where(F.lower("product") == F.lit(product.lower()))
    return out.withColumn("client_key", key).withColumn("date", F.to_date(ts))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose ``col`` equals ``value``; NULL values stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def conditional_override(df: DataFrame, cond: Column, col: str, value) -> DataFrame:
    """Set ``col`` to ``value`` on rows where ``cond`` holds."""
    return df.withColumn(col, F.when(cond, F.lit(value)).otherwise(F.col(col)))


def eligible_accounts(df: DataFrame, type_col: str, types: Iterable[str], id_col: str,
                      always_keep: Sequence[str] = ()) -> DataFrame:
    """Rows of an eligible account type, or of an account that is always kept."""
    keep = F.col(type_col).isin(list(types))
    if always_keep:
        keep = keep | F.col(id_col).isin(list(always_keep))
    return df.where(F.coalesce(keep, F.lit(False)))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing metrics become 0, keeping each column's type."""
    types = dict(df.dtypes)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def all_null(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def missing_match_report(df: DataFrame, right_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose enrichment columns are all NULL, projected to ``keep``."""
    return df.where(all_null(right_cols)).select(*keep)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN in a float or double column becomes a real NULL; other columns pass through."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            c = F.col(field.name)
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def conform_schema(df: DataFrame, mapping: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """Project to a target schema by name: ``(target, source or None for a constant 0, type)`` per column.

    Columns are bound by name, never by position, and cast to the target
    type; a bad cast raises under ANSI mode instead of loading garbage.
    """
    return df.select(*[(F.lit(0) if source is None else F.col(source)).cast(kind).alias(target)
                       for target, source, kind in mapping])


def model_subset(df: DataFrame, category: str | None, positive: str = "orders",
                 category_col: str = "category") -> DataFrame:
    """Rows of one category (exact match; any non-NULL category when ``category`` is None) with ``positive`` > 0."""
    rows = df.where(F.col(positive) > 0)
    cat = F.col(category_col)
    return rows.where(cat == F.lit(category)) if category is not None else rows.where(cat.isNotNull())
