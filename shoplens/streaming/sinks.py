"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure, so every
write here is keyed by the batch or by the output key and can be repeated
without changing the result:

* ``land`` appends a batch's rows under ``date=<day>``, tagged with the batch
  id; readers deduplicate, so a replayed batch adds nothing;
* ``replace_days`` rewrites whole day partitions recomputed from landed rows;
* ``upsert`` replaces the rows of the keys a batch changed (for state-store
  updates that carry only changed keys), rewriting only their day partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch cached while ``foreachBatch`` runs several actions on it.

    Without it every action would recompute the batch from the source,
    stateful operators included. The cache is dropped when the batch is done;
    if an executor is lost, Spark recomputes the lost blocks from the batch.
    """
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether an output folder has been written (listing only; no file is read)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise
    return True


def land(batch: DataFrame, batch_id: int, path: str, partition: str = "date",
         rows_per_file: int = 1_000_000) -> list:
    """Append a micro-batch's rows to a landing table by day; returns the batch's days.

    A batch replayed after a failure lands its rows again. Every recompute
    over landed rows deduplicates them (distinct visitor-days, event ids,
    line numbers), so a second copy changes no result.

    Each day's rows are spread over ceil(rows / ``rows_per_file``) hash
    buckets, so a quiet day lands as one file while a busy day (a backfill,
    or one day holding most of the batch) is still written by many tasks.
    """
    per_day = {r[0]: r[1] for r in batch.groupBy(partition).count().collect()}
    if not per_day:
        return []
    files = F.lit(1)
    for day, rows in per_day.items():
        n = max(1, -(-rows // rows_per_file))
        if n > 1:
            files = F.when(F.col(partition) == F.lit(day), F.lit(n)).otherwise(files)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in batch.columns]), files)
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .repartition(F.col(partition), bucket)
     .write.mode("append").partitionBy(partition).parquet(path))
    return list(per_day)


def landed(spark: SparkSession, path: str, days: Sequence) -> DataFrame:
    """Landed rows of the given days only (partition pruning on ``date``)."""
    return spark.read.parquet(path).where(F.col("date").isin(list(days))).drop("batch_id")


def touched_days(batch: DataFrame, partition: str = "date") -> list:
    """Distinct days in a micro-batch: a handful per batch, whatever the batch size."""
    return [r[0] for r in batch.select(partition).distinct().collect()]


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], partition: str = "date") -> None:
    """Replace the rows of every key present in ``updates``; other rows stay.

    Only the day partitions holding changed keys are read and rewritten. The
    merged partitions are checkpointed first, so the write never reads the
    files it replaces.
    """
    updates = updates.checkpoint()
    if not path_exists(spark, path):
        _write_days(updates, path, partition)
        return
    days = touched_days(updates, partition)
    if not days:
        return
    old = spark.read.parquet(path).where(F.col(partition).isin(days))
    changed = updates.select(*keys).distinct()
    merged = old.join(changed, list(keys), "left_anti").unionByName(updates, allowMissingColumns=True).checkpoint()
    _write_days(merged, path, partition)


def _write_days(df: DataFrame, path: str, partition: str) -> None:
    """Rewrite the day partitions present in ``df``, one file per day.

    The rows are aggregated report rows (a few per key and day), so one task
    per day is small; it keeps the table from filling with tiny files.
    """
    (df.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def replace_days(rows: DataFrame, path: str, partition: str = "date") -> None:
    """Replace every day partition present in ``rows`` with exactly these rows.

    Used when each touched day is recomputed in full from landed data: the
    output day is then a function of the landed rows alone, so a batch that
    is replayed after a crash (even one in the middle of the commit) rewrites
    the same days with the same rows.
    """
    _write_days(rows, path, partition)


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The output table, or an empty frame of ``schema`` when nothing was written."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
