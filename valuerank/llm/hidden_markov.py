"""A hidden Markov model over symbols: Baum-Welch counts and exact likelihoods.

Sequences of a block advance together, one position per step, the longest first,
so that each step is a few operations on whole arrays. The forward values are
scaled at every step; the logarithms of the scales add up to the likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Added to every count before it becomes a probability.
SMOOTHING = 0.01


@dataclass
class HiddenMarkov:
    start: np.ndarray  # state
    moves: np.ndarray  # from state, to state
    symbols: np.ndarray  # symbol, state: how likely the state gives the symbol

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkov:
        """From expected counts as ``count`` gives them: symbols, then moves, then starts."""
        states = counts.shape[1]
        counts = counts + SMOOTHING
        symbols, moves, start = counts[:-states - 1], counts[-states - 1:-1], counts[-1]
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))

    @classmethod
    def guess(cls, n_symbols: int, states: int, seed: int = 0) -> HiddenMarkov:
        """States that last, with random symbols."""
        rng = np.random.default_rng(seed)
        counts = np.vstack((rng.random((n_symbols, states)) ** 2, np.eye(states) * 40 * states + 1, np.ones((1, states))))
        return cls.from_counts(counts)

    def _forward(self, sequence: np.ndarray, bounds: np.ndarray, keep: bool = False):
        """Likelihoods, and the symbols and forward values by position, where ``steps`` cut them."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]  # sequences longer than t
        steps = np.concatenate(([0], np.cumsum(active)))
        # The first symbols of all sequences, then the second ones, so that a step's values lie together.
        rank = np.arange(steps[-1]) - np.repeat(steps[:-1], active)
        symbols = sequence[bounds[:-1][order][rank] + np.repeat(np.arange(len(active)), active)]
        values = np.empty((len(symbols) if keep else 0, len(self.start)))
        logs, ones, now = np.zeros(len(lengths)), np.ones(len(self.start)), None
        for t in range(len(active)):
            now = (self.start if t == 0 else now[:active[t]] @ self.moves) * self.symbols.take(symbols[steps[t]:steps[t + 1]], axis=0)
            scale = now @ ones
            now /= scale[:, None]
            logs[:len(scale)] += np.log10(scale)
            if keep:
                values[steps[t]:steps[t + 1]] = now
        result = np.empty_like(logs)
        result[order] = logs
        return result, symbols, steps, values

    def log_likelihood(self, sequence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The base-10 logarithm of each sequence's probability; 0 for an empty one."""
        return self._forward(sequence, bounds)[0]

    def count(self, sequence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected counts under this model: a row for each symbol, each state's moves, and the starts."""
        return self.expect(sequence, bounds)[0]

    def expect(self, sequence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, float]:
        """The expected counts, and the base-10 logarithm of all the sequences' probability."""
        states = len(self.start)
        logs, symbols, steps, here = self._forward(sequence, bounds, keep=True)
        moves, ones, after = np.zeros((states, states)), np.ones(states), np.ones((0, states))
        for t in range(len(steps) - 2, 0, -1):
            ahead = self.symbols.take(symbols[steps[t]:steps[t + 1]], axis=0)
            ahead[:len(after)] *= after
            here[steps[t]:steps[t] + len(after)] *= after
            before = here[steps[t - 1]:steps[t - 1] + len(ahead)]
            after = ahead @ self.moves.T
            scale = ((before * after) @ ones)[:, None]
            ahead /= scale
            moves += before.T @ ahead
            after /= scale
        # Forward times backward values are the chance of each state at a position.
        here[:len(after)] *= after
        here /= (here @ ones)[:, None]
        given = np.column_stack([np.bincount(symbols, here[:, k], len(self.symbols)) for k in range(states)])
        first = here[:steps[1]] if len(steps) > 1 else here
        return np.vstack((given, moves * self.moves, first.sum(axis=0))), float(logs.sum())
