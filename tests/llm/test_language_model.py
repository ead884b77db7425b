"""The hidden Markov model against enumeration, and scores against counted words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from valuerank.llm import language_model
from valuerank.llm.hidden_markov import HiddenMarkov
from valuerank.llm.language_model import score_texts, tokens, train_states
from valuerank.llm.text import text_blocks


def _paths(model, sequence):
    for path in product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.symbols[sequence[0], path[0]]
        for a, b, s in zip(path, path[1:], sequence[1:]):
            p *= model.moves[a, b] * model.symbols[s, b]
        yield path, p


def test_likelihood_and_counts_match_all_paths():
    model = HiddenMarkov.guess(4, 2, seed=5)
    sequences = [[0, 1, 2, 3, 3], [2], [1, 1, 0], [3, 2, 1, 0, 1, 2]]
    flat, bounds = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    expected = np.zeros((4 + 2 + 1, 2))
    for sequence, found in zip(sequences, model.log_likelihood(flat, bounds)):
        paths = list(_paths(model, sequence))
        total = sum(p for _, p in paths)
        assert math.isclose(found, math.log10(total), rel_tol=1e-9)
        for path, p in paths:
            expected[6, path[0]] += p / total
            for state, symbol in zip(path, sequence):
                expected[symbol, state] += p / total
            for a, b in zip(path, path[1:]):
                expected[4 + a, b] += p / total
    np.testing.assert_allclose(model.count(flat, bounds), expected, atol=1e-9)


def test_pieces_of_a_text_count_as_texts(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_TOKENS", 4)
    monkeypatch.setattr(language_model, "PIECES", 3)
    model = HiddenMarkov.guess(language_model.KINDS, language_model.STATES)
    kinds = np.random.default_rng(1).integers(0, language_model.KINDS, 22)
    found = language_model.expected_counts(model, kinds, np.array([0, 1, 5, 15, 22]))
    counts, likelihood = model.expect(kinds, np.array([0, 1, 5, 9, 13, 15, 19, 22]))
    np.testing.assert_allclose(found[:-1], counts)
    assert math.isclose(found[-1, 0], likelihood)


def test_scores_match_counts_and_beat_word_frequencies(spark):
    rng = random.Random(4)
    languages = [[a + b + c for a in "bcdf" for b in "aeiou" for c in end] for end in (["nk", "ss"], ["lo", "ri"], ["xt", "up"])]
    texts = {i: " ".join(rng.choices(languages[i % 3], k=rng.randint(0, 80))) for i in range(900)} | {1000: None, 1001: "NEW new\nbank", 1002: "w " * 90_000}
    rows = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, count string")
    found = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
    new = [r for i, r in found.items() if i % 5 == 1 and i < 1000]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 0.3 * sum(r.n_tokens for r in new)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    assert len(score_texts(rows, F.lit(False)).collect()) == 2
    assert score_texts(rows.limit(0), F.lit(True)).collect() == []


def test_states_fit_all_documents_and_not_just_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE", 10)
    rng = random.Random(8)
    languages = [[a + b + c for a in "bcdf" for b in "aeiou" for c in end] for end in (["nk", "ss"], ["lo", "ri"], ["xt", "up"])]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(languages[0 if i % 20 else 1 + i // 20 % 2], k=40))) for i in range(800)], "doc_id long, text string")
    model = train_states(docs)
    _, kinds, bounds = tokens(*next(text_blocks(docs.toArrow().combine_chunks().to_batches()))[1:])
    better = HiddenMarkov.from_counts(model.count(kinds, bounds))
    rise = better.log_likelihood(kinds, bounds).sum() - model.log_likelihood(kinds, bounds).sum()
    assert rise < 1e-4 * len(kinds)


def test_values_of_a_position_lie_together():
    """A step of the model reads and writes one run of memory, whatever the texts' lengths."""
    sequence, bounds = np.array([1, 2, 3, 4, 5, 6]), np.array([0, 1, 4, 4, 6])
    _, symbols, steps, values = HiddenMarkov.guess(8, 2)._forward(sequence, bounds, keep=True)
    assert symbols.tolist() == [2, 5, 1, 3, 6, 4] and steps.tolist() == [0, 3, 5, 6] and len(values) == 6
