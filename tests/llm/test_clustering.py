"""Exact clustering against a plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from bazaar.llm.clustering import cluster_vectors
from bazaar.llm.queries import embedding_clusters


def plain_clusters(vectors: list[tuple], size: int, k: int = 8, rounds: int = 10) -> list[tuple]:
    """Rows (id, cluster, distance, cluster inertia, inertia, centroid)."""
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v in vectors if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in start[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in kept:
            members[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(own) for c in zip(*own)] if own else old for own, old in zip(members, centroids)]
    found = [(i, *reversed(nearest(x))) for i, x in kept]
    inertia = Counter()
    for _, j, d in found:
        inertia[j] += d
    return [(i, j, d, inertia[j], inertia.total(), centroids[j]) for i, j, d in found]


def order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("count", "rounds"), [(400, 10), (400, 2), (5, 10), (0, 10)])
def test_clusters_equal_plain_ones(spark, count, rounds):
    rng = random.Random(count + rounds)
    data = [(i, [rng.gauss(i % 5, 0.7) for _ in range(6)]) for i in range(count)]
    data += [(i, [1.0] * 6) for i in range(500, 500 + count // 4)] + data[:7] * 3
    data += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    data += [(905, [math.nan] + [0.0] * 5), (906, [math.inf] + [0.0] * 5), (907, [-math.inf] + [0.0] * 5)]
    data += [(None, [0.5, -0.5, 0.0, -0.0, 1.0, 2.0])] * 2 if count else []
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in data], "vec_id long, embedding array<double>, cluster int, x string").repartition(4)
    got = cluster_vectors(vectors, rounds=rounds, size=6).collect()
    assert order(map(tuple, got)) == order(plain_clusters(data, 6, rounds=rounds))


def test_components_too_large_for_exact_distances_stop_the_job(spark):
    vectors = spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(vectors, size=2).collect()


def test_query_covers_all_usable_vectors(spark, sample_folder):
    got = embedding_clusters(spark, sample_folder)
    kinds = ["bigint", "int", "bigint", "bigint", "bigint", "string"]
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == list(zip(["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"], kinds))
    vectors = [tuple(r) for r in spark.read.parquet(f"{sample_folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = [(*r[:-1], hashlib.sha256(",".join(map(str, r[-1])).encode()).hexdigest()) for r in plain_clusters(vectors, 64)]
    assert order(map(tuple, got.collect())) == order(expected)
