"""Importance sampling and exact clustering against plain versions, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shoplens.llm import centroid_clustering, importance_sampling

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghÄßж漢", k=RANDOM.randint(1, 6))) for _ in range(80)]
CLASHING = ", id string, rank string, score string, open string, bucket string, cluster string, point string"


def prose(words: int) -> str:
    return "".join(RANDOM.choice(WORDS).title() + RANDOM.choice([" ", "\n", "-", "_", ", ", "\x7f"]) for _ in range(words))


def plain_sample(docs, target, longest, buckets, min_words=20, percent=10, seed=2024):
    """Counts every run of words as a string."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus = [feature for _, text in docs for feature in features(text)[1]]
    wanted = [feature for text in target for feature in features(text)[1]]
    rows = []
    for doc_id, text in docs:
        n_words, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted.count(f) + 1) * (len(corpus) + buckets) / ((corpus.count(f) + 1) * (len(wanted) + buckets)))) for f in own)
        draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), n_words >= min_words])
    open_ = sorted((row for row in rows if row[4]), key=lambda row: (-row[3], row[0]))
    ranks = {id(row): rank for rank, row in enumerate(open_[:percent * len(open_) // 100], 1)}
    return sorted((*row[:4], ranks.get(id(row), 0)) for row in rows)


@pytest.mark.parametrize("longest, slice_bytes", [(1, 1 << 20), (3, 40)])
def test_sample_equals_a_plain_one(spark, monkeypatch, longest, slice_bytes):
    monkeypatch.setattr(importance_sampling, "SLICE_BYTES", slice_bytes)
    docs = [(1, None), (2, ""), (3, "-- \x00"), (4, prose(3000)), *((i, prose(RANDOM.randint(1, 60))) for i in range(5, 90))]
    docs.append(docs[-1])  # a repeated row
    target = [None, "", *(prose(30) for _ in range(5))]
    table = spark.createDataFrame([(*row, *"abcdefg") for row in docs], "doc_id long, text string" + CLASHING)
    found = importance_sampling.importance_sample(table, spark.createDataFrame([(text,) for text in target], "text string"), longest=longest, buckets=97,
                                                  percent=25)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((*row[:4], row.rank or 0) for row in found.collect()) == plain_sample(docs, target, longest, 97, percent=25)


def test_slices_split_no_run(monkeypatch):
    text = prose(500).encode()
    whole = [bucket for _, found in importance_sampling.run_buckets(text, 3, 1000) for bucket in found]
    monkeypatch.setattr(importance_sampling, "SLICE_BYTES", 25)
    slices = list(importance_sampling.run_buckets(text, 3, 1000))
    assert len(slices) > 10 and sorted(whole) == sorted(bucket for _, found in slices for bucket in found)


def test_sample_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.importance_sample(docs, docs).count() == 0
    one = spark.createDataFrame([(1, prose(30)), (None, prose(30))], "doc_id long, text string")
    assert {row.rank for row in importance_sampling.importance_sample(one, docs, percent=100).collect()} == {1, 2}


def plain_clusters(rows, k, rounds, dimensions):
    """Compares every vector with every centroid, in Python's integers."""
    kept = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
            if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)]
    centroids = [point for _, point in sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:k]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, centroid)), number) for number, centroid in enumerate(centroids))

    for _ in range(rounds):
        clusters = [nearest(point)[1] for _, point in kept]
        for number in range(len(centroids)):
            own = [point for (_, point), cluster in zip(kept, clusters) if cluster == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    final = [(vec_id, *nearest(point)) for vec_id, point in kept]
    sums = {number: sum(row[1] for row in final if row[2] == number) for number in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return sorted((vec_id, cluster, distance, sums[cluster], sum(sums.values()), digests[cluster]) for vec_id, distance, cluster in final)


@pytest.mark.parametrize("spread", [0.05, 1.0, 1e6])
def test_clusters_equal_plain_k_means(spark, spread):
    rows = [(i, [RANDOM.gauss(i % 3, spread) for _ in range(6)]) for i in range(300)]
    rows += [rows[7], (400, rows[8][1]), (401, [0.0] * 6), (402, None), (403, []), (404, [1.0] * 5), (405, [math.nan] * 6), (406, [1.0] * 5 + [math.inf]),
             (407, [1.0] * 5 + [None])]
    table = spark.createDataFrame([(*row, *"abcdefg") for row in rows], "vec_id long, embedding array<double>" + CLASHING).repartition(3)
    found = centroid_clustering.cluster_vectors(table, k=7, dimensions=6)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 7, 3, 6)


def test_clusters_of_few_or_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroid_clustering.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    two = centroid_clustering.cluster_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 4.0])], schema), dimensions=2).collect()
    assert sorted(row.cluster for row in two) == [0, 1] and {row.inertia for row in two} == {0}
    huge = [(1, [1e8, 0.0]), (2, [1e8, 1.0]), (3, [1e300, 0.0]), (4, [-1e300, 0.0])]
    found = {row.vec_id: row for row in centroid_clustering.cluster_vectors(spark.createDataFrame(huge, schema), k=1, dimensions=2).collect()}
    assert len(found) == 4 and found[3].distance is None and found[1].inertia is None


def test_pivots_spare_comparisons(monkeypatch):
    points = np.array([[RANDOM.gauss(100 * (i % 8), 3) for _ in range(16)] for i in range(400)]).astype(np.int64)
    centroids, compared = points[:8], []
    exact = centroid_clustering.squared_distances
    to_pivots = centroid_clustering.pivot_distances(points, centroids)
    monkeypatch.setattr(centroid_clustering, "squared_distances", lambda a, b: compared.append(len(a)) or exact(a, b))
    cluster, _ = centroid_clustering.nearest_centroids(points, to_pivots, centroids, centroids)
    assert cluster.tolist() == [i % 8 for i in range(400)] and sum(compared) < 2 * len(points)
