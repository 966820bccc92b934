"""Follow-list clean-up: which followed accounts are not on the owner's keep list.

Saved "following" pages are parsed into entries (position, user name,
button status); candidates are followed accounts among the first positions
that the owner's keep list does not name exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.html_lists import html_list_extract
from shoplens.operators.joins import keep_list_candidates
from shoplens.sources.tables import read_table

MAX_POSITION = 1000
FOLLOWING = "Following"


def follow_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, user name and button status of every entry of the saved follow-list pages."""
    return html_list_extract(read_table(spark, data_dir, "follow_pages"))


def unfollow_candidates(spark: SparkSession, data_dir: str, max_position: int = MAX_POSITION) -> DataFrame:
    """Followed accounts among each list's first ``max_position`` entries that are not on the keep list."""
    entries = follow_list_entries(spark, data_dir)
    return keep_list_candidates(entries, read_table(spark, data_dir, "keep_list"), max_position, FOLLOWING).select(
        "owner_id", "position", "user_name")


def follow_list_summary(spark: SparkSession, data_dir: str, max_position: int = MAX_POSITION) -> DataFrame:
    """Per page owner: entries, followed, without a button, kept, and unfollow candidates; zeros for an empty list."""
    entries = follow_list_entries(spark, data_dir)
    owners = read_table(spark, data_dir, "follow_pages").select("owner_id").distinct()
    keep = read_table(spark, data_dir, "keep_list").distinct().withColumn("__kept", F.lit(True))
    flagged = entries.join(keep, ["owner_id", "user_name"], "left")
    kept = F.coalesce(F.col("__kept"), F.lit(False))
    following = F.coalesce(F.col("status") == FOLLOWING, F.lit(False))
    candidate = following & ~kept & (F.col("position") <= max_position)
    counts = flagged.groupBy("owner_id").agg(
        F.count("*").alias("entries"),
        F.count_if(following).alias("following"),
        F.count_if(F.col("status").isNull()).alias("no_button"),
        F.count_if(kept).alias("kept"),
        F.count_if(candidate).alias("candidates"))
    return owners.join(counts, "owner_id", "left").fillna(0, counts.columns[1:])


def keep_list_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-list entries that name no account on the owner's saved list (exact, case-sensitive)."""
    entries = follow_list_entries(spark, data_dir).select("owner_id", "user_name")
    keep = read_table(spark, data_dir, "keep_list").select("owner_id", "user_name").distinct()
    return keep.join(entries, ["owner_id", "user_name"], "left_anti")
