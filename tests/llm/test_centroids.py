"""Clusters against a search through all centroids."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np

from tripyard.llm import centroids

random.seed(4)
NAN, INF = float("nan"), float("inf")


def _rows(size):
    """Made-up vectors on a coarse grid, so that ties and equal vectors are common, and odd ones."""
    rows = [(i, [random.choice([-1.0, -0.26, 0.0, 0.5]) for _ in range(size)]) for i in range(400)]
    odd = [None, [], [0.1] * (size + 1), [None] * size, [NAN] * size, [INF] + [0.0] * (size - 1), [1e30] * size]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(7, rows[7][1]), (None, rows[8][1]), (8, [0.25] * size)]


def _brute(rows, size, k, rounds):
    kept = [(key, tuple(math.floor(64 * x) for x in v)) for key, v in rows if v and len(v) == size and all(x is not None and abs(x) < 1e9 for x in v)]
    order = sorted(kept, key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    found = [v for _, v in order[:k]]

    def place(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(found))

    for _ in range(rounds):
        at = [place(v)[1] for _, v in kept]
        sums = [[v for (_, v), a in zip(kept, at) if a == i] for i in range(len(found))]
        found = [tuple(sum(x) // len(s) for x in zip(*s)) if s else c for s, c in zip(sums, found)]
    return Counter((key, place(v)[1], place(v)[0]) for key, v in kept), [list(c) for c in found]


def test_clusters_are_those_of_a_full_search(spark):
    for size, k in ((2, 9), (5, 16), (5, 1)):
        rows = _rows(size)
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
        members, found = centroids.clusters(table, size=size, n_clusters=k)
        want, means = _brute(rows, size, k, centroids.ROUNDS)
        assert found == means
        assert Counter((r.vec_id, r.cluster, r.distance) for r in members.collect()) == want
        total = sum(distance * n for (_, _, distance), n in want.items())
        for row in centroids.with_inertia(members).collect():
            assert row.inertia == total
            assert row.cluster_inertia == sum(d * n for (_, c, d), n in want.items() if c == row.cluster)


def test_equal_centroids_and_few_vectors(spark):
    table = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(3)], "vec_id long, embedding array<float>")
    members, found = centroids.clusters(table, size=2)
    assert found == [[32, 32]] * 3 and {(r.cluster, r.distance) for r in members.collect()} == {(0, 0)}
    members, found = centroids.clusters(table.limit(0), size=2)
    assert found == [] and centroids.with_inertia(members).count() == 0


def test_search_passes_over_far_centroids():
    spread = np.arange(64)[:, None] * np.array([[1000, 0]])
    at, distance = centroids.nearest(spread + 3, spread)
    assert at.tolist() == list(range(64)) and set(distance.tolist()) == {18}
