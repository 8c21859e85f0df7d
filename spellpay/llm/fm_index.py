"""FM-index of a sequence of whole numbers, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform as a wavelet matrix and every eighth
suffix position.  All patterns take a step of backward search together, and so do all
occurrences on their way to a kept position.
"""

from __future__ import annotations

import numpy as np

SAMPLED_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by prefix doubling; the last symbol must be the only 0."""
    n, bits = len(symbols), max(1, int(symbols.max()).bit_length())
    ranks, width = symbols.astype(np.int64), 1
    while 2 * width * bits <= 62:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - width)] = ranks[width:]
        ranks, width = (ranks << (width * bits)) | ahead, 2 * width
    while True:
        order = np.argsort(ranks, kind="stable")
        ordered = ranks[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        if ranks[order[-1]] == n - 1:
            return order
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - width)] = ranks[width:] + 1
        ranks, width = ranks * (n + 1) + ahead, 2 * width


class WaveletMatrix:
    """Ranks of symbols in prefixes of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            ranks = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((bit, ranks, len(symbols) - int(ranks[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end."""
        starts = np.zeros_like(ends)
        for bit, ranks, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts, ends = (np.where(one, zeros + ranks[x], x - ranks[x]) for x in (starts, ends))
        return ends - starts

    def symbols(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            one = ranks[at + 1] > ranks[at]
            found |= one.astype(found.dtype) << bit
            at = np.where(one, zeros + ranks[at], at - ranks[at])
        return found


class FmIndex:
    def __init__(self, symbols: np.ndarray):
        """Index a sequence of positive numbers."""
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        suffixes = suffix_array(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(text[suffixes - 1])
        self.sampled = suffixes % SAMPLED_EVERY == 0
        self.positions = suffixes[self.sampled]
        self.places = np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each pattern.

        patterns is a matrix with a pattern in each row, filled up with zeros on its left.
        """
        first = np.zeros(len(patterns), np.int64)
        end = np.full(len(patterns), len(self.sampled), np.int64)
        for symbols in patterns.T[::-1]:
            own = np.flatnonzero((symbols > 0) & (first < end))
            known = symbols[own] < len(self.before) - 1
            end[own[~known]] = first[own[~known]]
            own = own[known]
            start = self.before[symbols[own]]
            first[own] = start + self.matrix.rank(symbols[own], first[own])
            end[own] = start + self.matrix.rank(symbols[own], end[own])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to the nearest kept position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            symbols = self.matrix.symbols(rows[away])
            rows[away] = self.before[symbols] + self.matrix.rank(symbols, rows[away])
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return self.positions[self.places[rows]] + steps
