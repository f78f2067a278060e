"""Centroid clustering against a plain version in Python integers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.llm import clusters


def plain_clusters(rows, k, rounds, dimensions, scale):
    """Cluster, distance, inertias and centroid of each row, with ids and vectors as given."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign():
        found = []
        for i, v in kept:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, d.index(min(d)), min(d), v))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for _, n, _, v in found if n == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = {c: sum(d for _, n, d, _ in found if n == c) for c in range(k)}
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), ",".join(map(str, centroids[c])))
                   for i, c, d, _ in found), key=repr)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with many equal ones, a far one, and odd rows that are left out or repeated."""
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 5, (6, 4))
    rows = [(i, (middles[i % 6] + rng.normal(0, 0.3, 4)).tolist()) for i in range(900)]
    rows += [(1000 + i, [1.0, -2.0, 0.5, 3.25]) for i in range(400)]
    nan, inf = float("nan"), float("inf")
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 2.0, 3.0]),
             (2004, [nan, 0.0, 0.0, 0.0]), (2005, [0.0, -inf, 0.0, 0.0]), (None, [9.0, 9.0, 9.0, 9.0]),
             (7, rows[7][1]), (2006, [400000.0, 0.0, 0.0, 0.0])]
    return rows


def test_clusters_equal_a_plain_version(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn(
        "cluster", F.lit("other"))
    got = clusters.cluster(df, k=9, rounds=3, dimensions=4).collect()
    assert sorted(map(tuple, got), key=repr) == plain_clusters(vectors, 9, 3, 4, 256)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = clusters.cluster(df, k=5, rounds=2, dimensions=2).collect()
    assert sorted(map(tuple, got), key=repr) == plain_clusters(rows, 5, 2, 2, 256)
    assert clusters.cluster(df.where("false"), dimensions=2).collect() == []


def test_neighbours_on_the_curve_are_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = clusters.hilbert_index(cells, 3)
    assert sorted(index.tolist()) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(2)
    centroids, ruled_out = rng.integers(-50, 50, (30, 3)), 0
    for _ in range(100):
        block = rng.integers(-50, 50, 3) + rng.integers(-6, 7, (20, 3))
        near = clusters.candidates(np.stack([block.min(axis=0), block.max(axis=0)]), centroids)
        assert set(clusters.nearest(block, centroids)[0]) <= set(near.tolist())
        ruled_out += 30 - len(near)
    assert ruled_out > 1500
