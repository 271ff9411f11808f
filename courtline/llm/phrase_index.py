"""An FM-index over word numbers: find all occurrences of many phrases in a run of texts."""

from __future__ import annotations

import numpy as np

#: Every so many text positions, the index keeps the position of a suffix.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, in lexicographic order (prefix doubling)."""
    n, step = len(text), 1
    _, rank = np.unique(text, return_inverse=True)
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step = min(2 * step, n - 1)


class WaveletRanks:
    """Counts of a symbol before any position of a sequence, one bit level after the other."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def before(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start, end = np.zeros_like(position), position
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start


class PhraseIndex:
    """FM-index of a sequence of positive numbers; 0 may stand between texts and matches no phrase."""

    def __init__(self, text: np.ndarray):
        text = np.append(text.astype(np.int64) + 1, 0)  # the end sorts first
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, int(text.max()).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample = np.where(self.sampled, order, -1)[self.sampled]
        self.sample_row = np.cumsum(self.sampled) - 1

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.before(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of one length (rows): phrase number and start position of each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.flatnonzero((phrases < len(self.smaller) - 2).all(axis=1))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column] + 1
            low[alive], high[alive] = self._step(symbol, low[alive]), self._step(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        count = (high - low)[alive]
        phrase = np.repeat(alive, count)
        row = np.repeat(low[alive] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return phrase, self._positions(row)

    def _positions(self, row: np.ndarray) -> np.ndarray:
        """Walk back through the text from each suffix to the next one whose position is kept."""
        position, steps, open_rows = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_rows):
            done = self.sampled[row]
            position[open_rows[done]] = self.sample[self.sample_row[row[done]]] + steps
            open_rows, row = open_rows[~done], row[~done]
            row = self._step(self.last[row], row)
            steps += 1
        return position
