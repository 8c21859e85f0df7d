"""Counts of word pairs and triples in a trie of Elias-Fano coded levels.

Level 1 holds every word number, level 2 the pairs and level 3 the triples, each sorted by
context.  A node points to its first child; these pointers only grow, and so do the word
numbers of a level once each context counts on from the one before it.  Both are Elias-Fano
sequences.  A word is looked up relative to its context: the search starts from the last
value before the context's children.
"""

from __future__ import annotations

import numpy as np

from spellpay.llm.text import number_distinct


class EliasFano:
    """A sequence of whole numbers that never fall: low bits packed, high bits in unary."""

    FIELDS = ("sizes", "low", "high", "ones", "zeros")

    def __init__(self, sizes, low, high, ones, zeros):
        self.sizes, self.low, self.high, self.ones, self.zeros = sizes, low, high, ones, zeros
        self.count, self.bits = int(sizes[0]), int(sizes[1])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        at = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros((n + (top >> bits) + 2 + 63) // 64 * 64, np.uint8)
        unary[at] = 1
        del at
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(high).astype(np.int64)
        ones = np.concatenate([[0], np.cumsum(counts)])
        flat = np.zeros(n * bits + 128 - n * bits % 64, np.uint8)
        for bit in range(bits):
            flat[bit : n * bits : bits] = values >> np.uint64(bit) & np.uint64(1)
        low = np.packbits(flat, bitorder="little").view(np.uint64)
        zeros = np.arange(len(ones)) * 64 - ones
        return cls(np.array([n, bits]), low, high, ones.astype(np.uint32), zeros.astype(np.uint32))

    def _select(self, ranks: np.ndarray, one: bool) -> np.ndarray:
        """Bit positions of the 1s (or 0s) of these ranks, from 0."""
        before = self.ones if one else self.zeros
        block = np.searchsorted(before, ranks, "right") - 1
        left = ranks - before[block]
        word = self.high[block] if one else ~self.high[block]
        at = np.zeros(len(ranks), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(word & np.uint64((1 << width) - 1))
            over = left >= part
            left = left - np.where(over, part, 0)
            word = np.where(over, word >> np.uint64(width), word)
            at += over * width
        return block * 64 + at

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), np.int64)
        start = at * self.bits
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        value = self.low[word] >> shift
        value |= np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return (value & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._select(at, True) - at << self.bits) | self._low(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each value."""
        high = np.minimum(values >> self.bits, len(self.high) * 64 - int(self.ones[-1]) - 1)
        low = values & ((1 << self.bits) - 1)
        end = np.minimum(self._select(high, False) - high, self.count)
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        open_ = np.flatnonzero(first < end)
        while len(open_):
            middle = (first[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[first[open_] < end[open_]]
        return first


def _level(parents: np.ndarray, words: np.ndarray, nodes: int) -> tuple[EliasFano, EliasFano]:
    """(pointers, words) of a level sorted by (parent, word), under so many parent nodes."""
    pointers = np.searchsorted(parents, np.arange(nodes + 1))
    last = np.flatnonzero(np.diff(parents, append=-1))
    tops = np.cumsum(words[last] + 1)
    base = np.repeat(np.concatenate([[0], tops[:-1]]), np.diff(last, prepend=-1)) if len(last) else words
    return EliasFano.of(pointers), EliasFano.of(words + base)


class NgramTrie:
    def __init__(self, kinds: int, triples: np.ndarray, counts: np.ndarray):
        """From three rows of word numbers below kinds and the count of each triple, which may repeat."""
        first, second, third = triples
        codes = first.astype(np.int64) * kinds + second
        places, self.own_pairs = number_distinct(codes)
        pairs = codes[places]
        codes = self.own_pairs.astype(np.int64) * kinds + third
        places, self.own_triples = number_distinct(codes)
        nodes = codes[places]
        del codes, places
        self.first = pairs // kinds
        self.pair_counts = np.bincount(self.own_pairs, counts, len(pairs)).astype(np.int64)
        self.triple_counts = np.bincount(self.own_triples, counts, len(nodes)).astype(np.int64)
        self.followers = np.bincount(nodes // kinds, minlength=len(pairs))
        self.levels = [_level(self.first, pairs % kinds, kinds), _level(nodes // kinds, nodes % kinds, len(pairs))]

    def _child(self, level: int, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The node of each word below its parent node of the level before; -1 if there is none."""
        pointers, coded = self.levels[level - 2]
        found = np.full(len(parents), -1, np.int64)
        asked = np.flatnonzero(parents >= 0)
        if not coded.count or not len(asked):
            return found
        first, end = pointers[parents[asked]], pointers[parents[asked] + 1]
        some = first < end
        asked, first, end = asked[some], first[some], end[some]
        base = np.where(first > 0, coded[np.maximum(first - 1, 0)] + 1, 0)
        sought = base + words[asked]
        at = coded.successor(sought)
        hit = at < end
        hit[hit] = coded[at[hit]] == sought[hit]
        found[asked[hit]] = at[hit]
        return found

    def find(self, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of the first two words and of each whole triple; -1 where there is none."""
        pairs = self._child(2, triples[0], triples[1])
        return pairs, self._child(3, pairs, triples[2])

    def values(self, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
        """For such nodes three rows: the count of the triple, that of its first two words, and how many words follow these."""
        found = np.zeros((3, len(pairs)), np.int64)
        known, whole = pairs >= 0, triples >= 0
        found[0, whole] = self.triple_counts[triples[whole]]
        found[1, known] = self.pair_counts[pairs[known]]
        found[2, known] = self.followers[pairs[known]]
        return found
