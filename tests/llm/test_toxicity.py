"""Toxicity on made-up texts: held-out accuracy, misspellings and odd rows."""

from __future__ import annotations

import random

from corpus_pipeline import drop_toxic
from valuerank.llm.toxicity import THRESHOLD, fit, keep_clean, score

# Invented insults, so that the tests hold no real ones.
INSULTS = ["grobnik", "snarvek", "zulpard"]


def _texts(rng, toxic, size=60):
    words = ["".join(rng.choices(["ta", "re", "mi", "so", "lun", "be"], k=rng.randint(1, 4))) for _ in range(size)]
    return " ".join(words[:30] + [rng.choice(INSULTS)] * toxic + words[30:])


def test_held_out_and_misspelled_insults_are_found(spark):
    rng = random.Random(2)
    rows = [(i, _texts(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    odd = [(1000, None, None), (1001, "", 0), (1002, "GROBNIK", None), (1003, "you gro-bnik", None), (1004, "a snarrvek", None),
           (1005, _texts(rng, False, 100_000), None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:450] + odd], "doc_id long, toxic int")
    model = fit(docs, labels)
    scores = dict(score(docs, model).collect())
    assert len(scores) == 606 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= THRESHOLD) == bool(y) for i, _, y in rows[450:]]
    assert sum(right) >= 0.98 * len(right)
    assert all(scores[i] >= THRESHOLD for i in (1002, 1003, 1004)) and all(scores[i] < THRESHOLD for i in (1000, 1001, 1005))
    kept = keep_clean(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(s < THRESHOLD for s in scores.values())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in score(docs, fit(docs, labels)).collect()}) == 1
    assert score(docs.limit(0), fit(docs.limit(0), labels)).collect() == []


def test_all_documents_stay_where_nothing_is_learnt(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one"), (2, None), (3, "three")], "doc_id long, text string")
    for name, rows in (("none", []), ("no-insult", [(1, 1), (3, 0)])):
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert sorted(r.doc_id for r in drop_toxic(spark, docs, f"{tmp_path}/{name}").collect()) == [1, 2, 3]
