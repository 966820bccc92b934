"""Join operators: enrichment, exposure, membership and currency conversion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.mathx import round_half_up


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Lookup tables such as currency rates are small by nature, but nothing
    guarantees it; above the bound the plain DataFrame is returned and the
    planner is left to pick a shuffled join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def enrich_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     null_safe: bool = False) -> DataFrame:
    """Left join on one key. Duplicate keys on the right multiply rows.

    NULL keys match nothing unless ``null_safe`` is set.
    """
    cond = left[left_key].eqNullSafe(right[right_key]) if null_safe else left[left_key] == right[right_key]
    return left.join(right, cond, "left")


def blocklist_entries(blocklist: DataFrame, list_key: str = "name") -> DataFrame:
    """The non-NULL entries of a blocklist as column ``__entry``, after checking the list is not empty.

    An empty list almost always means the list failed to load, and loading
    everything would then be wrong, so it raises instead.
    """
    if blocklist.isEmpty():
        raise ValueError("the blocklist is empty; refusing to continue")
    return blocklist.select(F.col(list_key).alias("__entry")).where(F.col("__entry").isNotNull())


def blocklist_anti_join(df: DataFrame, blocklist: DataFrame, key: str, list_key: str = "name") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no list entry exactly; NULL keys stay. Raises on an empty list."""
    entries = blocklist_entries(blocklist, list_key)
    return df.join(entries, df[key] == entries["__entry"], "left_anti")


def blocklist_semi_join(df: DataFrame, blocklist: DataFrame, key: str, list_key: str = "name") -> DataFrame:
    """Rows of ``df`` that the blocklist removes (the complement of ``blocklist_anti_join``)."""
    entries = blocklist_entries(blocklist, list_key)
    return df.join(entries, df[key] == entries["__entry"], "left_semi")


def exposure_semi_join(events: DataFrame, exposed: DataFrame,
                       keys: Sequence[str] = ("client_key", "date", "visitor_id")) -> DataFrame:
    """Events whose visitor was exposed on the same client and calendar day.

    ``exposed`` holds one row per (client, day, visitor), possibly with a
    NULL visitor; events with a NULL key never match. The semi join never
    multiplies events and hashes on the full key, visitor included, so one
    busy client does not land in a single task. The keys compare null-safely
    after NULL-keyed events are dropped: the result is that of plain
    equality, but no NULL filter is pushed into ``exposed``, which keeps its
    plan identical to other uses of the same visitor set and lets the
    planner reuse that exchange instead of scanning the views again.
    """
    right = exposed.select(*[F.col(k).alias(f"__x_{k}") for k in keys])
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__x_{k}")) for k in keys])
    return events.where(not_null).join(right, cond, "left_semi")


def merge_metrics(spine: DataFrame, others: Sequence[DataFrame], keys: Sequence[str] = ("client", "date")) -> DataFrame:
    """Left-join metric tables onto the spine table, in order."""
    return reduce(lambda acc, m: acc.join(m, list(keys), "left"), others, spine)


def currency_convert(df: DataFrame, amount: str, currency: str, rates: DataFrame, out: str,
                     scale: int = 2, out_type: str = "decimal(18,2)") -> DataFrame:
    """Append ``out`` = amount x rate of its currency, rounded half up once; NULL without a rate.

    Amounts have two decimals, so that the product with a rate fits a decimal exactly.

    ``rates`` has columns ``currency`` and ``to_base``; it is broadcast when its
    size is within bound.
    """
    r = bounded_broadcast(rates.select(F.col("currency").alias("__fx_currency"), F.col("to_base").alias("__fx_rate")))
    joined = df.join(r, df[currency] == r["__fx_currency"], "left")
    value: Column = round_half_up(F.col(amount).cast("decimal(25,2)") * F.col("__fx_rate"), scale).cast(out_type)
    return joined.withColumn(out, value).drop("__fx_currency", "__fx_rate")


def keep_list_candidates(entries: DataFrame, keep: DataFrame, max_position: int = 1000,
                         status: str = "Following") -> DataFrame:
    """Entries among the first ``max_position`` with ``status`` whose name is not on the owner's keep list.

    The keep-list test is exact and case-sensitive; repeated keep entries change nothing.
    """
    kept = keep.select("owner_id", "user_name")
    return (entries.where((F.col("position") <= max_position) & (F.col("status") == status))
            .join(kept, ["owner_id", "user_name"], "left_anti"))


def relationship_lookup(df: DataFrame, lookups: Sequence[tuple[str, DataFrame, str, Sequence[str], str]]) -> DataFrame:
    """Follow optional foreign keys with chained left joins.

    Each lookup is ``(foreign_key_column, table, key_column, fields, prefix)``:
    ``df[foreign_key_column]`` is matched to ``table[key_column]`` and the
    table's ``fields`` are added as ``prefix + field``. A lookup may use a
    column added by an earlier one (site -> account -> parent account), and a
    table may be joined to itself. A missing or NULL key gives NULL fields;
    the key column of each table must be unique, so rows never multiply.
    """
    out = df
    for fk, table, key, fields, prefix in lookups:
        right = table.select(F.col(key).alias(f"{prefix}__key"), *[F.col(f).alias(f"{prefix}{f}") for f in fields])
        out = out.join(right, out[fk] == right[f"{prefix}__key"], "left").drop(f"{prefix}__key")
    return out
