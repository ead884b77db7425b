"""Nearest neighbours against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from valuerank.llm import neighbours
from valuerank.llm.neighbours import nearest


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((700, 12)))}
    vectors |= {i: vectors[0] for i in range(700, 720)}
    odd = {900: None, 901: [0.0] * 12, 902: [None] + [1.0] * 11, 950: [float("nan")] * 12}
    rows = spark.createDataFrame([(i, v, "clash") for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, node string")
    found: dict[int, list] = {}
    for r in nearest(rows, rows.where(F.col("vec_id") % 50 == 0)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.array(list(vectors))
    unit = np.array(list(vectors.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 701, 50))
    hits = 0
    for query, got in found.items():
        cosines = unit @ unit[query]
        best = [i for i in ids[np.lexsort((ids, -cosines.round(12)))].tolist() if i != query][:5]
        assert len(got) == 5 and all(abs(score - cosines[i]) < 1e-12 for i, score in got)
        hits += len(set(best) & {i for i, _ in got})
    assert hits >= 0.9 * 5 * len(found)


def test_tight_groups_are_found_without_a_common_start(spark, monkeypatch):
    # Few common starts, as in a table with far more groups than starts.
    monkeypatch.setattr(neighbours, "ENTRIES", 4)
    rng = np.random.default_rng(6)
    unit = np.repeat(rng.standard_normal((40, 16)), 50, axis=0) + 0.1 * rng.standard_normal((2000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    # Rows of the table under their own ids, and vectors that the table lacks.
    asked = {i: unit[i] for i in range(0, 2000, 80)} | {5000 + i: unit[i] + 0.01 for i in range(7, 2000, 80)}
    frame = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in nearest(frame(enumerate(unit)), frame(asked.items()), 60).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {q: [i for i in np.argsort(-(unit @ v)).tolist() if i != q][:60] for q, v in asked.items()}
    assert sum(len(found[q] & set(best[q][:5])) for q in asked) >= 0.98 * 5 * len(asked)
    # The last ten are members of other groups.
    assert sum(len(found[q] & set(best[q])) for q in asked) >= 0.95 * 60 * len(asked)
