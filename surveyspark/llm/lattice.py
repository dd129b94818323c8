"""Probabilities of words summed over all their segmentations into pieces.

All words of a batch are worked on together: a trie finds where pieces occur,
and the forward recursion goes through the words byte by byte in log space.
"""

from __future__ import annotations

import numpy as np


class PieceLattice:
    """Pieces with natural-log weights, one column of weights for each model.

    Memory grows with the bytes of the words that one call is given.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        states = {b"": 0}
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                states.setdefault(piece[:size], len(states))
        steps = np.array([states[p[:-1]] << 8 | p[-1] for p in states if p], dtype=np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        self.weights = np.full((len(states), weights.shape[1]), -np.inf)
        # A byte may be a piece both as a letter and as a byte.
        np.logaddexp.at(self.weights, [states[p] for p in pieces], weights)
        self.complete = np.zeros(len(states), dtype=bool)
        self.complete[[states[p] for p in pieces]] = True

    def _occurrences(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end and trie state of every piece in ``raw`` that ends by ``ends[start]``."""
        start = np.arange(len(raw))
        state, size, found = np.zeros(len(raw), dtype=np.int64), 0, []
        while len(start):
            step = state << 8 | raw[start + size]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            goes_on = self.steps[place] == step
            start, state, size = start[goes_on], self.reached[place[goes_on]], size + 1
            whole = self.complete[state]
            found.append((start[whole], start[whole] + size, state[whole]))
            inside = start + size < ends[start]
            start, state = start[inside], state[inside]
        return tuple(np.concatenate(c) for c in zip(*found))

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """One row for each word (none empty), one column for each model."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        number = np.repeat(np.arange(len(words)), sizes)
        start, end, state = self._occurrences(
            np.frombuffer(b"".join(words), dtype=np.uint8), ends[number])
        # A word of n bytes has n + 1 nodes, so nodes run ahead of bytes by one a word.
        word = number[start]
        depth, source, target = end - (ends - sizes)[word], start + word, end + word
        order = np.lexsort((target, depth))
        depth, source, target, state = (c[order] for c in (depth, source, target, state))
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        bounds = np.searchsorted(depth[heads], np.arange(1, sizes.max(initial=0) + 2))
        heads = np.append(heads, len(target))
        sums = np.full((int(ends[-1]) + len(words), self.weights.shape[1]), -np.inf)
        sums[ends - sizes + np.arange(len(words))] = 0
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if low < high:
                here = slice(heads[low], heads[high])
                paths = sums[source[here]] + self.weights[state[here]]
                firsts = heads[low:high]
                sums[target[firsts]] = np.logaddexp.reduceat(paths, firsts - firsts[0], axis=0)
        return sums[ends + np.arange(len(words))]
