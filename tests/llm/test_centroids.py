"""Clustering around centroids against plain arithmetic on every vector."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from valuerank.llm.centroids import cluster_vectors, lookup_tables, nearest

SCHEMA = "cluster string, vec_id long, embedding array<double>, distance string"


def _expected(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    measure = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[min(range(len(centroids)), key=measure(v).__getitem__)].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(i, min(enumerate(measure(v)), key=lambda d: d[::-1])) for i, v in kept]
    inertia = [sum(d for _, (c, d) in placed if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, (c, d) in placed)


def _found(spark, rows, **options):
    frame = spark.createDataFrame([("clash", i, v, "clash") for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in cluster_vectors(frame, **options).collect())


def test_clusters_match_plain_arithmetic(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 2, (6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.3, 8)).tolist()) for i in range(400)]
    rows += [(i, rng.normal(0, 1, 8).tolist()) for i in range(400, 600)]
    # Copies under new ids and under one id, far outliers, and vectors that take no part.
    rows += [(i, rows[0][1]) for i in range(600, 640)] + [rows[5], rows[5], (700, [5e5] * 8), (701, [-5e5] * 8)]
    rows += [(800, None), (801, []), (802, [1.0] * 7), (803, [None] + [1.0] * 7), (804, [math.nan] * 8), (805, [math.inf] * 8)]
    assert _found(spark, rows, clusters=9, rounds=3, dimensions=8) == _expected(rows, 9, 3, 8)


def test_ties_few_vectors_and_an_empty_table(spark):
    rows = [(i, [float(i % 2), 0.0]) for i in range(7)]
    for clusters in (2, 40):
        assert _found(spark, rows, clusters=clusters, dimensions=2) == _expected(rows, clusters, 5, 2)
    assert _found(spark, [], dimensions=2) == _found(spark, [(1, None)], dimensions=2) == []


def test_components_that_would_overflow_stop_the_job(spark):
    with pytest.raises(Exception, match="or more in size"):
        _found(spark, [(1, [1e30, 0.0])], dimensions=2)


def test_full_vectors_are_read_only_where_intervals_overlap():
    bounds = np.array([[0, 10, 20, 30]] * 2)
    centroids = np.array([[0, 0], [29, 29], [25, -20]])
    cells = np.array([[0, 0], [2, 2], [2, 0]])
    vectors = np.array([[10 ** 6] * 2, [10 ** 6] * 2, [29, 0]])  # The first two would give other answers.
    tables = lookup_tables(bounds, centroids)
    assert nearest(vectors, cells, centroids, tables).tolist() == [0, 1, 2]
