"""Clustering against a plain version that computes every distance anew."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from strata.llm import centroids


def plain_clusters(rows: dict, clusters: int, rounds: int) -> dict:
    """Python's integers throughout; returns what the operator does, by key."""
    kept = {key: [math.floor(64 * x) for x in vector] for key, vector in rows.items()}
    order = sorted(kept, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())
    centers = [kept[key] for key in order[:clusters]]

    def nearest():
        far = {key: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centers] for key, v in kept.items()}
        return {key: (some.index(min(some)), min(some)) for key, some in far.items()}

    for _ in range(rounds):
        found = nearest()
        for i in range(len(centers)):
            own = [kept[key] for key, (cluster, _) in found.items() if cluster == i]
            if own:
                centers[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = nearest()
    sums = [sum(far for cluster, far in found.values() if cluster == i) for i in range(len(centers))]
    return {key: (cluster, far, sums[cluster], sum(sums), centers[cluster]) for key, (cluster, far) in found.items()}


@pytest.mark.parametrize(("count", "clusters", "rounds"), [(400, 16, 3), (40, 5, 12), (9, 16, 2), (60, 1, 0)])
def test_clusters_match_plain_version(spark, count, clusters, rounds):
    rng = np.random.default_rng(count)
    vectors = {i: (rng.normal(size=4) + 5 * (i % 3)).astype("f4").tolist() for i in range(count)}
    vectors |= {1000 + i: [0.5, -0.5, 1.0, 0.015624] for i in range(count // 3)}  # one vector many times
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [math.nan] * 4), (2005, [math.inf] * 4), (2006, [3e38] * 4)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    df = df.selectExpr("*", "1 AS cluster", "'x' AS key", "2 AS vector", "3 AS dots").repartition(5)
    found = centroids.cluster(df, clusters, rounds, dimensions=4)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == plain_clusters(vectors, clusters, rounds)


def test_no_vectors_and_large_ones(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (None, [float(1 << 20), -float(1 << 20)])], "vec_id long, embedding array<double>")
    assert centroids.cluster(df.limit(0), dimensions=2).count() == 0
    found = {row.vec_id: row for row in centroids.cluster(df, 1, 1, dimensions=2).collect()}
    assert found[1].centroid == [(64 + (1 << 26)) // 2, (128 - (1 << 26)) // 2]
    assert found[1].distance + found[None].distance == found[1].inertia
