"""Root of a parent chain by pointer jumping.

Each row points to its parent within the same group (a client to the client
it syndicates from, on the same shard). Every round joins each unresolved
row with the current state of the row it points to and doubles the distance
it has covered, so a chain of length L resolves in about log2(L) rounds of
one distributed join each. A round that resolves nothing leaves only rows
that lead into cycles. The state is checkpointed to the session's
checkpoint folder every round, which keeps the lineage one round long and
lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

_OPEN, _ROOT, _BROKEN = "open", "root", "broken"


def root_parents(nodes: DataFrame, group: str = "cluster", key: str = "client_id",
                 parent: str = "parent_client_id", max_rounds: int = 64) -> DataFrame:
    """Per node: ``root_id``, ``depth`` (links followed) and ``broken``.

    A link to an id absent from the group stops the chain at the last existing
    node and marks it broken. Nodes on or leading into a cycle get NULL root and
    depth and are marked broken.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    base = nodes.select(group, key, parent).dropDuplicates([group, key])
    known = base.select(F.col(group).alias("__kg"), F.col(key).alias("__pid"), F.lit(True).alias("__exists"))
    state = (base.join(known, (F.col(group) == F.col("__kg")) & (F.col(parent) == F.col("__pid")), "left")
             .select(group, key, parent, "__exists"))
    status = (F.when(F.col(parent).isNull(), F.lit(_ROOT))
              .when(F.col("__exists").isNull(), F.lit(_BROKEN)).otherwise(F.lit(_OPEN)))
    state = state.select(
        group, key, status.alias("status"),
        F.when(status == _OPEN, F.col(parent)).alias("jump"),
        F.when(status == _OPEN, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(status != _OPEN, F.col(key)).alias("root")).checkpoint()

    open_count = state.where(F.col("status") == _OPEN).count()
    for _ in range(max_rounds):
        if open_count == 0:
            break
        targets = state.select(F.col(group).alias("__g"), F.col(key).alias("__t"),
                               F.col("status").alias("t_status"), F.col("jump").alias("t_jump"),
                               F.col("dist").alias("t_dist"), F.col("root").alias("t_root"))
        opened = state.where(F.col("status") == _OPEN)
        stepped = opened.join(targets, (F.col(group) == F.col("__g")) & (F.col("jump") == F.col("__t")), "inner")
        done_target = F.col("t_status") != _OPEN
        stepped = stepped.select(
            group, key,
            F.col("t_status").alias("status"),
            F.when(done_target, F.lit(None)).otherwise(F.col("t_jump"))
            .cast(state.schema["jump"].dataType).alias("jump"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_root").alias("root"))
        state = state.where(F.col("status") != _OPEN).unionByName(stepped).checkpoint()
        still_open = state.where(F.col("status") == _OPEN).count()
        if still_open == open_count:
            break
        open_count = still_open

    is_open = F.col("status") == _OPEN
    return state.select(
        group, key,
        F.when(is_open, F.lit(None)).otherwise(F.col("root")).cast("bigint").alias("root_id"),
        F.when(is_open, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        (F.col("status") != _ROOT).alias("broken"))
