"""k-means clusters of integer vectors, exact to the last unit, with a table of pivot distances that spares most comparisons.

The distances of every vector to a few fixed pivots are computed once and stored beside it (LAESA). By the triangle inequality, a
vector's and a centroid's distances to a pivot can't differ by more than the two are apart, so each round bounds all centroids from
below without touching a component. Only centroids that may still be the nearest are compared in full, in integers, so results don't
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.session import run_folder

#: The largest value of a long.
LONGEST = (1 << 63) - 1


def grid_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id, point`` of the vectors with ``dimensions`` finite components; each becomes ``floor(scale * x)``, within the range of a long."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where((F.size(vector_col) == dimensions) & finite)
            .select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("point")))


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to ``other``, a single point or one for each."""
    apart = points - other
    return (apart * apart).sum(axis=1)


def exact_arrays(points: np.ndarray, *others: list[list[int]]) -> list[np.ndarray]:
    """All as 64-bit integers if no squared distance can overflow, else as Python's unbounded ones."""
    edges = [points.min(initial=0), points.max(initial=0), *(edge(point) for other in others for point in other for edge in (min, max))]
    kind = np.int64 if 4 * max(abs(int(edge)) for edge in edges) ** 2 * points.shape[1] <= LONGEST else object
    return [np.array(values, kind) for values in (points, *others)]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A row of distances to all pivots for each point."""
    return np.stack([np.sqrt(squared_distances(points, pivot).astype(float)) for pivot in pivots], axis=1)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equally near ones) and squared distance to it, for each point."""
    bounds = np.stack([np.abs(to_pivots - own).max(axis=1) for own in pivot_distances(centroids, pivots)], axis=1)
    first = bounds.argmin(axis=1)
    cluster, distance = first.copy(), squared_distances(points, centroids[first])
    rounding = 1e-9 * (1 + to_pivots.max(axis=1))
    for number, centroid in enumerate(centroids):
        reach = np.sqrt(distance.astype(float)) * (1 + 1e-9) + rounding
        rows = np.flatnonzero((bounds[:, number] <= reach) & (first != number))
        exact = squared_distances(points[rows], centroid)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def next_centroids(table: DataFrame, centroids: list[list[int]], pivots: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((len(centroids), len(centroids[0])), object), [0] * len(centroids)
        for batch in batches:
            points, *others = exact_arrays(_matrix(batch.column("point"), len(centroids[0])), centroids, pivots)
            cluster, _ = nearest_centroids(points, _matrix(batch.column("to_pivots"), len(pivots)), *others)
            for number in np.unique(cluster).tolist():
                own = points[cluster == number]
                sums[number] += own.sum(axis=0).astype(object)
                sizes[number] += len(own)
        held = [number for number, size in enumerate(sizes) if size]
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array([sizes[number] for number in held], pa.int64()),
             pa.array([[Decimal(int(total)) for total in sums[number]] for number in held], pa.list_(pa.decimal128(38, 0)))], ["cluster", "n", "sums"])

    parts = table.mapInArrow(add_up, "cluster int, n long, sums array<decimal(38,0)>").select("cluster", "n", F.posexplode("sums").alias("place", "total"))
    moved = [list(centroid) for centroid in centroids]
    for row in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[row.cluster][row.place] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector after ``rounds`` rounds.

    The first centroids, which also serve as pivots, are the ``k`` vectors whose ``<seed>:<id>`` has the smallest SHA-256 (all, if there
    are fewer). ``distance`` is squared; its sums over the vector's cluster and over all vectors follow. ``centroid_sha256`` is that of
    the centroid's components, joined by commas. Vectors of another length, or with a NULL or non-finite component, are left out. Rows that repeat an id are
    vectors of their own. A distance or sum beyond a long is NULL. An empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    grid = grid_vectors(vectors, dimensions, scale, id_col, vector_col)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    pivots = [row.point for row in grid.orderBy(draw, "point").limit(k).collect()]
    id_type = grid.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance long"
    if not pivots:
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(*exact_arrays(_matrix(batch.column("point"), dimensions), pivots))
            offsets = pa.array(np.arange(0, distances.size + 1, len(pivots), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(distances.ravel()))], ["id", "point", "to_pivots"])

    folder = run_folder(spark, "centroid-clustering")
    grid.mapInArrow(measure, f"id {id_type}, point array<long>, to_pivots array<double>").write.parquet(f"{folder}/vectors")
    table = spark.read.parquet(f"{folder}/vectors")
    centroids = pivots
    for _ in range(rounds):
        centroids = next_centroids(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, *others = exact_arrays(_matrix(batch.column("point"), dimensions), centroids, pivots)
            cluster, distance = nearest_centroids(points, _matrix(batch.column("to_pivots"), len(pivots)), *others)
            distance = [value if value <= LONGEST else None for value in distance.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    table.mapInArrow(assign, result).write.parquet(f"{folder}/clusters")
    assigned = spark.read.parquet(f"{folder}/clusters")
    totals = {row.cluster: row.total if row.known else None for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"), (F.count("distance") == F.count("*")).alias("known")).collect()}

    def as_long(total) -> int | None:
        return None if total is None or total > LONGEST else int(total)

    overall = as_long(None if None in totals.values() else sum(totals.values()))
    summary = [(number, as_long(total), overall, hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()) for number, total in totals.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
