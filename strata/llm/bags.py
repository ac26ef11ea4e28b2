"""Sums of per-token vectors over documents, shared by the classifiers that score bags of tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np


class TokenRows:
    """Remembers one vector per token, so that a token is analysed once and then only counted.

    ``analyse`` maps new tokens to their vectors, all those of a text at once.  At most ``limit`` tokens are remembered at a
    time; beyond that the table starts afresh, which costs time but changes no result.
    """

    def __init__(self, analyse: Callable[[list[str]], np.ndarray], width: int, limit: int = 250_000):
        self.analyse, self.limit = analyse, limit
        self.index: dict[str, int] = {}
        self.rows = np.zeros((4096, width))

    def _add(self, tokens: list[str]) -> None:
        start, end = len(self.index), len(self.index) + len(tokens)
        while end > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[start:end] = self.analyse(tokens)
        self.index.update(zip(tokens, range(start, end)))

    def total(self, tokens: list[str]) -> np.ndarray:
        """Sum of the vectors of all ``tokens``, repeats included."""
        counts = Counter(tokens)
        if len(self.index) > self.limit:
            self.index = {}
        at = [self.index.get(token, -1) for token in counts]
        if -1 in at:
            self._add([token for token, i in zip(counts, at) if i < 0])
            at = [self.index[token] for token in counts]
        return np.fromiter(counts.values(), float, len(counts)) @ self.rows[at]
