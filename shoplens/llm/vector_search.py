"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns a unit vector, and
the signed axis nearest to the result is its hash: near vectors tend to share it. Two such hashes, the
second over as many axes as the number of vectors calls for, make a bucket. Every vector is stored in one bucket of each table.
A query also probes the buckets of the axes next in line, and every candidate's exact distance is computed.
How many it needs is read off the exact neighbours of a few queries. Queries with fewer answers than asked for go on, up to all buckets.

Vectors and probes of a bucket meet in one run of a sorted partition: probes come first and are held, vectors stream past
them, so memory doesn't grow with a bucket, and each run gives no more than the nearest few for each probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplens.session import checkpoint_root

TABLES = 8
#: Buckets a query looks into, of each table, at least.
PROBES = 32
#: Share of the exact neighbours of so many sampled queries that the probes must reach.
RECALL, SAMPLE = 0.95, 100
#: Vectors that a bucket holds on average.
BUCKET_SIZE = 64


def _rotations(dimension: int, table: int, part: int) -> np.ndarray:
    """The random signs of the three rounds."""
    return np.random.default_rng((table, part)).choice([-1.0, 1.0], (3, dimension))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, in place; the width is a power of two."""
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        left = pairs[:, :, 0].copy()
        pairs[:, :, 0] += pairs[:, :, 1]
        pairs[:, :, 1] = left - pairs[:, :, 1]
        step *= 2
    return rows / math.sqrt(rows.shape[1])


def rotate(vectors: np.ndarray, table: int, part: int) -> np.ndarray:
    """The pseudo-rotation of each vector, padded to a power of two."""
    dimension = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rows = np.zeros((len(vectors), dimension))
    rows[:, :vectors.shape[1]] = vectors
    for signs in _rotations(dimension, table, part):
        rows = _hadamard(rows * signs)
    return rows


def _sides(units: np.ndarray, table: int, axes: int) -> list[np.ndarray]:
    """How far each unit vector reaches along the signed axes of both hashes."""
    first, second = rotate(units, table, 0), rotate(units, table, 1)[:, :axes]
    return [np.concatenate([side, -side], axis=1) for side in (first, second)]


def bucket_probes(units: np.ndarray, table: int, axes: int, probes: int) -> np.ndarray:
    """The ``probes`` most likely buckets of each unit vector, the own one first: pairs of signed axes with the largest sums."""
    sides = _sides(units, table, axes)
    best = [np.argsort(-side, axis=1, kind="stable")[:, :probes] for side in sides]
    heights = [np.take_along_axis(side, top, 1) for side, top in zip(sides, best)]
    # How much further away the probed axes are than the nearest ones.
    losses = [(height[:, :1] - height) ** 2 for height in heights]
    total = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(len(units), -1)
    order = np.argsort(total, axis=1, kind="stable")[:, :probes]
    pair = (best[0][:, :, None] * sides[1].shape[1] + best[1][:, None, :]).reshape(len(units), -1)
    return np.take_along_axis(pair, order, 1)


def probes_to_reach(query: np.ndarray, others: np.ndarray, axes: int) -> np.ndarray:
    """How many buckets of each table ``query`` must probe to meet each of ``others`` in one table at least; all are unit vectors."""
    needed = []
    for table in range(TABLES):
        first, second = ((side.max() - side[0]) ** 2 for side in _sides(query[None], table, axes))
        row, column = np.divmod(bucket_probes(others, table, axes, 1)[:, 0], len(second))
        loss = first[row] + second[column] + 1e-12
        needed.append(np.searchsorted(np.sort(second), loss[:, None] - first, "right").sum(axis=1))
    return np.min(needed, axis=0)


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _keyed(vectors: DataFrame, axes: int, probes: int, tables: int) -> DataFrame:
    """``bucket, vector, ids`` for each table and probe."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, min(1024, (1 << 20) // probes ** 2))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                units = _units(_matrix(part.column(0)))
                for table in range(tables):
                    buckets = bucket_probes(units, table, axes, probes)
                    owners, keys = np.repeat(np.arange(len(units)), buckets.shape[1]), buckets.ravel() * TABLES + table
                    for low in range(0, len(keys), 1 << 15):
                        repeated = part.take(pa.array(owners[low:low + (1 << 15)]))
                        yield pa.RecordBatch.from_arrays([pa.array(keys[low:low + (1 << 15)]), *repeated.columns], ["bucket", "vector", "ids"])

    return vectors.mapInArrow(hash_rows, f"bucket long, vector {vectors.schema['vector'].dataType.simpleString()}, ids array<long>")


def _probes_for_recall(stored: DataFrame, asked: DataFrame, k: int, axes: int) -> int:
    """The number of probes that reaches the share RECALL of the exact neighbours of sampled queries."""
    sample = asked.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE).collect()
    if not sample:
        return PROBES
    points = np.array([row.vector for row in sample])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty((0, points.shape[1])))] * len(points)
        for batch in batches:
            rows = _matrix(batch.column(0))
            for number, point in enumerate(points):
                distance = ((rows - point) ** 2).sum(axis=1)
                close = np.flatnonzero(distance > 0)  # equal vectors share all buckets
                close = close[np.argpartition(distance[close], k)[:k]] if len(close) > k else close
                distance, near = np.append(best[number][0], distance[close]), np.concatenate([best[number][1], rows[close]])
                order = np.argsort(distance, kind="stable")[:k]
                best[number] = distance[order], near[order]
        for number, (distance, near) in enumerate(best):
            if len(near):
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(near)), pa.array(distance), pa.array(near.tolist())], ["query", "distance", "vector"])

    order = Window.partitionBy("query").orderBy("distance", "vector")
    exact = (stored.select("vector").mapInArrow(nearest, "query long, distance double, vector array<double>")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).collect())  # k rows for each sampled query
    needed = []
    for number, point in enumerate(_units(points)):
        near = [row.vector for row in exact if row["query"] == number]
        if near:
            needed += probes_to_reach(point, _units(np.array(near)), axes).tolist()
    return max(PROBES, sorted(needed)[math.ceil(RECALL * len(needed)) - 1]) if needed else PROBES


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: of each query the ``k`` nearest other vectors found, by exact Euclidean distance.

    Vectors that are NULL, zero or of another length than most, or that hold a NULL or a number that isn't finite, take no part, nor do rows
    without an id. Ties go to the smaller id. Rows that share an id and a vector count once. Equal vectors are stored
    once with their k + 1 smallest ids, which is all that any answer can hold of them. Other columns are ignored.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        size = F.aggregate(vector, F.lit(0.0), lambda total, value: total + value * value)
        return (frame.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
                .where((size > 0) & (size < float("inf"))))

    stored, asked = usable(vectors), usable(queries).distinct()
    common = stored.distinct().groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimension, number = common
    stored, asked = (frame.where(F.size("vector") == dimension) for frame in (stored, asked))
    order = Window.partitionBy("vector").orderBy("id")
    held = (stored.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))

    width = 1 << max(0, dimension - 1).bit_length()
    axes = min(width, max(1, round(number / BUCKET_SIZE / (4 * width))))
    buckets = 4 * width * axes
    checkpoint_root(vectors.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, names, points = None, np.empty(0, np.int64), np.empty((0, dimension))
        for batch in batches:
            keys, kinds = batch.column("bucket").to_numpy(), batch.column("stored").to_numpy()
            runs = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]) | (kinds[1:] != kinds[:-1])) + 1)
            found = []
            for low, high in zip(runs.tolist(), [*runs[1:].tolist(), len(keys)]):
                if kinds[low] == 0:
                    own, own_names = _matrix(batch.column("vector")[low:high]), batch.column("ids")[low:high].flatten().to_numpy()
                    if bucket == keys[low]:
                        own, own_names = np.concatenate([points, own]), np.concatenate([names, own_names])
                    bucket, points, names = keys[low], own, own_names
                elif bucket == keys[low]:
                    rows, ids = _matrix(batch.column("vector")[low:high]), batch.column("ids")[low:high]
                    owner = np.repeat(np.arange(high - low), np.diff(ids.offsets.to_numpy()))
                    ids = ids.flatten().to_numpy()
                    for name, point in zip(names.tolist(), points):
                        distance = np.sqrt(((rows - point) ** 2).sum(axis=1))[owner]
                        distance[ids == name] = np.inf
                        nearest = np.lexsort((ids, distance))[:k]
                        found += [(name, ids[i], distance[i]) for i in nearest.tolist() if distance[i] < np.inf]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    answers, probes = None, min(buckets, _probes_for_recall(stored, asked, k, axes))
    while True:
        tables = TABLES if probes < buckets else 1  # all buckets of one table hold every vector
        points = _keyed(asked.select("vector", F.array("id").alias("ids")), axes, probes, tables).withColumn("stored", F.lit(0))
        meetings = (points.union(_keyed(held, axes, 1, tables).withColumn("stored", F.lit(1))).repartition("bucket")
                    .sortWithinPartitions("bucket", "stored"))
        found = (meetings.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        if probes == buckets:
            return answers.union(found) if answers else found
        found = found.checkpoint()
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        asked = asked.join(full, "id", "left_anti").select("id", "vector").checkpoint()
        found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns)
        answers = answers.union(found) if answers else found
        if asked.isEmpty():
            return answers
        probes = min(buckets, 8 * probes)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
