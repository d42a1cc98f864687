"""Clusters against a version that measures every distance anew in each round."""

import hashlib
import math
import random

import numpy as np
import pytest

from postflow.llm.centroids import cluster, embedding_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _measured_anew(rows, dimensions, count, rounds, seed=3):
    usable = [(i, v) for i, v, *_ in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    x = [[math.floor(1024 * c) for c in v] for _, v in usable]
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"{seed}:{usable[i][0]}".encode()).hexdigest(), x[i]))
    centroids = [list(x[i]) for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in x:
            members.setdefault(nearest(v)[1], []).append(v)
        for number, vectors in members.items():
            centroids[number] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for (i, _), v in zip(usable, x)), centroids


@pytest.mark.parametrize("rounds", [0, 1, 4, 12])
def test_clusters_equal_those_of_distances_measured_anew(spark, rounds):
    chance = random.Random(rounds)
    rows = [(i, [chance.gauss(i % 3, 0.4) for _ in range(5)], "old") for i in range(200)]
    rows += [rows[7], rows[7], (900, [0.5] * 5, "old"), (901, [0.5] * 5, "old")]
    rows += [(910, None, "old"), (911, [1.0] * 4, "old"), (912, [None] + [1.0] * 4, "old"), (913, [math.nan] + [1.0] * 4, "old"), (914, [math.inf] * 5, "old"), (915, [], "old")]
    found, centroids = cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), count=4, rounds=rounds, dimensions=5)
    assert (sorted(tuple(r) for r in found.collect()), centroids) == _measured_anew(rows, 5, 4, rounds)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [-1.0, 2.0], "")], SCHEMA)
    found, centroids = cluster(few, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = cluster(few.where("vec_id > 5"), dimensions=2)
    assert found.count() == 0 and centroids == []


def test_components_beyond_exact_arithmetic_stop_the_job(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster(spark.createDataFrame([(1, [1e9, 0.0], "")], SCHEMA), dimensions=2)


def test_inertia_and_centroid_digests(spark, odd):
    found = embedding_clusters(spark, odd).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    usable = [np.floor(np.array(v, float) * 1024) for _, v in rows if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    assert len(found) == len(usable) and {r.inertia for r in found} == {sum(r.distance for r in found)}
    for number in {r.cluster for r in found}:
        members = [r for r in found if r.cluster == number]
        assert {r.cluster_inertia for r in members} == {sum(r.distance for r in members)} and len({r.centroid_sha256 for r in members}) == 1
