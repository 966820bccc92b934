"""Visitors' journeys: the latest earlier event of another table, and visits separated by gaps in time.

Both sort a visitor's events once and look back from each, without a join on time ranges. A visitor whose events
make up a good part of all rows doesn't fill one task: touches are looked up within blocks of time, and views are merged to one row for
each gap length before visits are formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_block(ts: Column, length: dt.timedelta) -> Column:
    """Number of the block of ``length`` that a zone-less time falls into, counted from 1970."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.floor(micros / F.lit(length // dt.timedelta(microseconds=1)))


def latest_touch(events: DataFrame, touches: DataFrame, keys: list[str], within: dt.timedelta, value: str, tie: str) -> DataFrame:
    """``events`` with the ``value`` of the latest of ``touches`` of the same ``keys`` that is no later and at most ``within`` earlier.

    Both have a ``ts``; events need a column that tells them apart. Of touches at the same time, the one with the highest ``tie`` counts. Every event
    stays once; one without a touch, or with a NULL key, gets NULL. Each event looks into its own block of ``within`` and the one before: older touches
    are out of reach. So only events, usually the fewer, are copied, and touches are shuffled once.
    """
    known = F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    block = time_block(F.col("ts"), within)
    asked = events.where(known).select(*keys, F.explode(F.array(block, block - 1)).alias("block"), "ts", F.struct(*events.columns).alias("event"))
    touched = touches.where(known).select(*keys, block.alias("block"), "ts", F.col(tie).alias("tie"), F.struct("ts", F.col(value).alias("value")).alias("touch"))
    looked_up = asked.unionByName(touched, allowMissingColumns=True)
    # Touches have no event, so they come before events of the same time.
    before = Window.partitionBy(*keys, "block").orderBy("ts", "event", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (looked_up.withColumn("touch", F.last("touch", ignorenulls=True).over(before)).where("event is not null")
             .groupBy("event").agg(F.max("touch").alias("touch")))
    reached = F.when(F.col("event.ts") <= F.col("touch.ts") + F.lit(within), F.col("touch.value"))
    return found.select("event.*", reached.alias(value)).unionByName(events.where(~known), allowMissingColumns=True)


def visits(views: DataFrame, orders: DataFrame, keys: list[str], gap: dt.timedelta, view_id: str, flag: Column) -> DataFrame:
    """One row per visit: ``keys``, ``first_ts``, ``views``, ``flagged`` (a view has ``flag``) and ``ordered``.

    A visit is a run of views of the same ``keys`` with at most ``gap`` between one and the next. It is ``ordered`` if one of ``orders`` falls between
    its first view and ``gap`` after its last. Views that repeat a ``view_id`` count once. Rows with a NULL key belong to no visit.
    """
    # Views within one block of this length can't be further apart than the gap, so a row for each block is enough.
    slots = (views.dropna(subset=keys).groupBy(*keys, time_block(F.col("ts"), gap).alias("slot"))
             .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_ts"), F.count_distinct(view_id).alias("views"), F.max(F.coalesce(flag, F.lit(False))).alias("flagged"))
             .drop("slot"))
    moments = orders.dropna(subset=keys).select(*keys, "ts").distinct()
    timeline = Window.partitionBy(*keys).orderBy("ts", F.col("views").isNull())
    last_view = F.last("last_ts", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    events = slots.unionByName(moments, allowMissingColumns=True).withColumn("previous", last_view)
    near = F.coalesce(F.col("ts") <= F.col("previous") + F.lit(gap), F.lit(False))
    events = events.withColumn("near", near).withColumn("visit", F.count_if(F.col("views").isNotNull() & ~F.col("near")).over(timeline))
    return (events.where("views is not null or near").groupBy(*keys, "visit")
            .agg(F.min(F.when(F.col("views").isNotNull(), F.col("ts"))).alias("first_ts"), F.sum("views").alias("views"),
                 F.max("flagged").alias("flagged"), F.max(F.col("views").isNull()).alias("ordered"))
            .drop("visit"))
