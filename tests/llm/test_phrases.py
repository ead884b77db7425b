"""Mined phrases against counts over every piece of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from valuerank.llm import phrases
from valuerank.llm.phrases import mine_phrases

SCHEMA = "score string, doc_id long, text string, lang string, piece string"


def _expected(rows, longest, least, top):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    rows = []
    for (lang, *words), a in found.items():
        inside = lambda p: p[0] == lang and len(p) - 1 > len(words) and any(
            list(p[i:i + len(words)]) == words for i in range(1, len(p) - len(words) + 1))
        if any(b >= a and inside(p) for p, b in found.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, " ".join(words), a, left, right, n[lang], score))
    out = []
    for lang in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(lang, rank, *r[1:]) for rank, r in enumerate(ranked[:top], 1)]
    return sorted(out)


def test_phrases_match_counts_of_every_piece(spark, monkeypatch):
    # Made-up texts over few words, so that counts and scores tie often.
    rng = random.Random(11)
    rows = []
    for _ in range(120):
        words = [rng.choice(["a", "A", "b", "ü", "of the", "x y z v w u", "dd", "", "\U0001f600"]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(w + rng.choice(["", "", "", ".", ", ", "\r\n", "\x0b"]) for w in words),
                     rng.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", None), (" . ,\n", "en"), ("one two three four five six " * 3000, "de")]
    frame = spark.createDataFrame([("clash", 1, t, lang, "clash") for t, lang in rows], SCHEMA)
    for longest, least, top in ((5, 6, 2000), (3, 2, 7)):
        # The second time, tasks hand words on at once and nothing is broadcast.
        if top == 7:
            monkeypatch.setattr(phrases, "HELD_WORDS", 0)
            monkeypatch.setattr(phrases, "BROADCAST_BYTES", -1)
        found = sorted(tuple(r) for r in mine_phrases(frame, longest, least, top=top).collect())
        assert found == _expected(rows, longest, least, top)


def test_no_phrases_in_an_empty_table_or_rare_words(spark):
    for rows in ([], [("s", 1, "only a few words", "en", "p")]):
        assert mine_phrases(spark.createDataFrame(rows, SCHEMA)).collect() == []
