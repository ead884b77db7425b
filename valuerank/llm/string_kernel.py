"""A gapped subsequence kernel on words, and a support vector machine over it.

Two words are alike when they share subsequences of four bytes. A subsequence
may skip bytes, and each skipped byte halves its weight, so ``id-iot`` and
``idiioot`` stay close to ``idiot``. The space before and after a word takes
part, so that beginnings and ends count as such. The kernel is the normalised sum over all
shared subsequences.

The machine sees a word through its kernel values with a few landmark words
(the Nyström approximation). Its decision is a weighted sum of those values, and
each value is a sum over subsequences, so the whole decision is one weight per
subsequence that occurs in a landmark. Scoring a text needs no kernel at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

DECAY = 0.5
#: Bytes skipped before the second, third and fourth byte of a subsequence.
GAPS = [g for g in product(range(3), repeat=3) if sum(g) <= 2] + [(1, 1, 1)]
_FLAG_BITS = 20


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Root of a word's kernel with itself, by its length, if no subsequence repeats."""
    square = sum(DECAY ** (2 * sum(g)) * np.maximum(lengths - 1 - sum(g), 0) for g in GAPS)
    return np.sqrt(np.maximum(square, 1e-9))


def _flags(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(2_654_435_761)) >> np.uint32(32 - _FLAG_BITS)


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: np.ndarray | None = None):
    """Yield (words, codes, weight) for each pattern of gaps.

    ``words`` are positions in ``starts`` and ``codes`` the four bytes as one
    number. With ``known``, sorted codes, only those are reported. Every word
    has a space before and after it in ``data``.
    """
    starts, lengths = starts - 1, ends - starts + 1
    inside = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    room = np.zeros(len(data), np.int32)  # bytes from here to the space after the word, which counts
    room[inside] = np.repeat(ends + 1, lengths) - inside
    if known is not None:
        flags = np.zeros(1 << _FLAG_BITS, bool)
        flags[_flags(known)] = True
    wide = data.astype(np.uint32)
    for a, b, c in GAPS:
        second, third, last = 1 + a, 2 + a + b, 3 + a + b + c
        size = len(data) - last
        if size <= 0:
            continue
        codes = wide[:size] | wide[second:second + size] << 8 | wide[third:third + size] << 16 | wide[last:last + size] << 24
        here = room[:size] > last
        if known is not None:
            here &= flags[_flags(codes)]
        at = np.flatnonzero(here)
        found = codes[at]
        if known is not None and len(known):
            exact = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
            at, found = at[exact], found[exact]
        yield np.searchsorted(starts, at, "right") - 1, found, DECAY ** (a + b + c)


def _join(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words])
    return data, ends - [len(w) for w in words], ends


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of each word with each landmark."""
    data, starts, ends = _join(landmarks)
    found = [(w, c, np.full(len(c), x)) for w, c, x in subsequences(data, starts, ends)]
    owner, codes, weight = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint32), np.zeros(0))
    known, column = np.unique(codes, return_inverse=True)
    table = np.zeros((len(known), len(landmarks)))
    np.add.at(table, (column, owner), weight / _norms(ends - starts)[owner])
    values = np.zeros((len(words), len(landmarks)))
    if len(known):
        data, starts, ends = _join(words)
        for word, codes, weight in subsequences(data, starts, ends, known):
            rows = np.searchsorted(known, codes)
            for k in range(0, len(word), 20_000):
                np.add.at(values, word[k:k + 20_000], weight * table[rows[k:k + 20_000]])
        values /= _norms(ends - starts)[:, None]
    return values


@dataclass
class Machine:
    """A trained decision: a weight for each known subsequence, and a bias."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def decide(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The decision for every word ``data[start:end]``; above 0 for the positive class."""
        total = np.zeros(len(starts))
        if len(self.codes):
            for word, codes, weight in subsequences(data, starts, ends, self.codes):
                total += np.bincount(word, weight * self.weights[np.searchsorted(self.codes, codes)], len(starts))
        return total / _norms(ends - starts) + self.bias

    def decide_words(self, words: list[bytes]) -> np.ndarray:
        return self.decide(*_join(words)) if words else np.zeros(0)


def train(positive: list[bytes], negative: list[bytes], landmarks: list[bytes], ridge: float = 0.05) -> Machine:
    """A squared-hinge support vector machine in the landmarks' space; classes weigh the same."""
    values, own = kernel(positive + negative, landmarks), kernel(landmarks, landmarks)
    spread, axes = np.linalg.eigh((own + own.T) / 2)
    root = axes / np.sqrt(np.maximum(spread, 1e-3)) @ axes.T
    rows = np.column_stack((values @ root, np.ones(len(values))))
    sign = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = np.repeat([1 / len(positive), 1 / len(negative)], [len(positive), len(negative)])
    solution, active = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    penalty = np.diag([*np.full(len(landmarks), ridge / 10), 1e-6])
    for _ in range(30):  # Newton steps; the active set settles after a few
        part = rows[active] * cost[active, None]
        solution = np.linalg.solve(part.T @ rows[active] + penalty, part.T @ sign[active])
        violating = sign * (rows @ solution) < 1
        if (violating == active).all():
            break
        active = violating
    alphas = root @ solution[:-1]
    data, starts, ends = _join(landmarks)
    found = [(c, x * (alphas / _norms(ends - starts))[w]) for w, c, x in subsequences(data, starts, ends)]
    codes, column = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return Machine(codes, np.bincount(column, np.concatenate([f[1] for f in found]), len(codes)), float(solution[-1]))
