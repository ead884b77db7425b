"""Mixing to weights: whole results, matched targets, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from valuerank.llm.mixing import mix_domains

WORDS = {"a": ["the", "of", "and", "with"], "b": ["der", "und", "mit", "von"], "c": ["le", "et", "de", "dans"]}


def _docs(spark):
    """Made-up texts of three domains, two of them mixed in one in ten texts."""
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        domain = rng.choices("abc", [6, 3, 1])[0]
        other = rng.choice("abc") if i % 10 == 0 else domain
        text = "\n".join(rng.choice(WORDS[rng.choice([domain, other])]) for _ in range(rng.randint(5, 60)))
        rows.append((i, text, domain, 0.5))
    return spark.createDataFrame([*rows, (5000, None, "a", 0.1), (5001, "", "b", 0.1), (5002, " \n", None, 0.1)],
                                 "doc_id long, text string, domain string, rate double")


def test_expected_tokens_match_the_weights(spark):
    docs = _docs(spark)
    found = mix_domains(docs, docs.where("doc_id % 3 = 0").select("doc_id", "domain"), {"a": 2, "b": 2, "c": 1}).checkpoint()
    assert found.count() == docs.count()
    assert found.where("rate < 0 OR rate > 1 OR rate IS NULL").count() == 0
    for weight in ("rate", "int(kept)"):
        totals = found.select(*[F.expr(f"n_tokens * {weight} * shares[{i}]").alias(str(i)) for i in range(3)]).groupBy().sum().first()
        for total, share in zip(totals, (0.4, 0.4, 0.2)):
            assert abs(total / sum(totals) - share) < (0.01 if weight == "rate" else 0.05)


def test_odd_tables_and_weights(spark):
    docs = _docs(spark)
    labelled = docs.select("doc_id", "domain")
    assert mix_domains(docs.limit(0), labelled, {"a": 1.0}).collect() == []
    assert mix_domains(docs, labelled.limit(0), {"a": 1, "nowhere": 1}).count() == docs.count()
    with pytest.raises(ValueError):
        mix_domains(docs, labelled, {"a": -1.0})
