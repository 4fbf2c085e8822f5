"""Clusters are compared with a plain recount of all distances in every round; the vectors are made up."""

import hashlib

import numpy as np
import pytest

from kestrel.llm.centroid_clustering import cluster


def recount(rows, clusters, rounds, dimensions=3, scale=1024):
    rows = [(i, [int(np.floor(np.float64(c) * scale)) for c in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(c is not None and np.isfinite(c) for c in v)]
    rows.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([v for _, v in rows])
    centroids = x[:clusters].copy()
    for turn in range(rounds + 1):
        away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for c in range(len(centroids)):
            if turn < rounds and (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted(zip([i for i, _ in rows], nearest.tolist(), away.min(axis=1).tolist())), centroids.tolist()


def table(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, cluster int")


@pytest.mark.parametrize("rounds", [1, 6])
def test_equals_recount_with_odd_rows_ties_and_repeated_ids(spark, rounds):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i % 7, [0.5, 0.5, 0.5]) for i in range(60)]  # a heap of equal vectors under few ids
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [None, 0.0, 0.0]), (904, [float("nan"), 0.0, 0.0]),
             (905, [float("inf"), 0.0, 0.0]), (906, [-0.0, 0.0, 1e-9])]
    found, centroids = cluster(table(spark, rows), clusters=5, rounds=rounds, dimensions=3)
    want, middle = recount(rows, 5, rounds)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert centroids.tolist() == middle


def test_fewer_vectors_than_clusters_and_none(spark):
    found, centroids = cluster(table(spark, [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0])]), dimensions=3)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(centroids) == 2
    assert cluster(table(spark, []), dimensions=3)[0].count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="use a smaller scale"):
        cluster(table(spark, [(1, [1e9, 0.0, 0.0])]), dimensions=3)
