"""An FM-index over a sequence of numbered words, built and searched with numpy.

The sequence is made of runs; symbol 0 ends each run and never matches.
"""

from __future__ import annotations

import numpy as np

# Distance between the text positions that the index keeps.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order; run ends count as different, by position."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    step = 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        dense = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty_like(dense)
        rank[order] = dense
        if dense[-1] == len(symbols) - 1:
            return order
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        rank = rank * len(symbols) + later
        step *= 2


class WaveletRanks:
    """Counts of any symbol before any position, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in range(alphabet.bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            counts = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Positions after the last level; their differences are counts of ``symbols``."""
        for bit, counts, zeros in self.levels:
            ones = counts[positions]
            positions = np.where(symbols >> bit & 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.descend(symbols, positions) - self.descend(symbols, np.zeros_like(positions))


class FmIndex:
    """Finds where phrases occur in ``symbols``, which ends with 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1].astype(np.int32)
        self.ranks = WaveletRanks(self.last, alphabet)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))))
        # A run's first position is kept too, so that no walk back leaves its run.
        kept = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled = np.where(kept, order, -1)

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        return self.before[symbols] + self.ranks.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start positions of all occurrences; one phrase per row."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[which, column]
            low, high = self.step(symbols, low), self.step(symbols, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the nearest kept position."""
        places, walked = self.sampled[rows], 0
        open_rows = np.flatnonzero(places < 0)
        rows = rows[open_rows]
        while len(rows):
            rows, walked = self.step(self.last[rows], rows), walked + 1
            reached = self.sampled[rows] >= 0
            places[open_rows[reached]] = self.sampled[rows[reached]] + walked
            open_rows, rows = open_rows[~reached], rows[~reached]
        return places
