"""Gradient-boosted trees on log loss, some of whose inputs may only raise or only lower the score.

Trees are grown on a bounded sample whose inputs are cut into bins, so that a split is found from sums per
bin.  All trees lie in flat node arrays, through which rows and trees are walked together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64
TREES, DEPTH = 80, 3
RATE, DAMPING = 0.15, 2.0
#: Least weight (sum of second derivatives) on each side of a split.
LEAST_WEIGHT = 2.0


class Trees(NamedTuple):
    """Nodes of all trees end to end; a leaf has itself as both children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Scores of the rows of a matrix; a row takes the left child where its input is at most the threshold."""
        rows = np.arange(len(inputs))[:, None]
        at = np.broadcast_to(self.roots, (len(inputs), len(self.roots)))
        for _ in range(DEPTH):
            at = np.where(inputs[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.start + self.value[at].sum(1)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs), -30, 30)))


def _best_split(binned, slopes, weights, signs, low, high):
    """(gain, feature, bin, left value, right value) of a node's best allowed split, or None.

    low and high bound the values below the node, so that the order between its ancestors' sides holds.
    """
    features = binned.shape[1]
    cells = (binned + np.arange(features) * BINS).ravel()
    sums = [np.bincount(cells, np.repeat(x, features), features * BINS).reshape(features, BINS).cumsum(1) for x in (slopes, weights)]
    (g, h), (all_g, all_h) = sums, (slopes.sum(), weights.sum())

    def value(g, h):
        return np.clip(-g / (h + DAMPING), low, high)

    def loss(g, h, v):
        return g * v + 0.5 * (h + DAMPING) * v * v

    left, right = value(g, h), value(all_g - g, all_h - h)
    gain = loss(all_g, all_h, value(all_g, all_h)) - loss(g, h, left) - loss(all_g - g, all_h - h, right)
    allowed = (h >= LEAST_WEIGHT) & (all_h - h >= LEAST_WEIGHT) & (signs[:, None] * (right - left) >= 0)
    gain = np.where(allowed, gain, 0)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[feature, cut] <= 1e-6:
        return None
    return gain[feature, cut], int(feature), int(cut), left[feature, cut], right[feature, cut]


def fit_trees(inputs: np.ndarray, labels: np.ndarray, signs: np.ndarray) -> Trees:
    """Fit to labels 0 and 1.  signs holds 1 for an input that may only raise the score, -1 for one that may only lower it, else 0."""
    edges = np.quantile(inputs, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, inputs.T, strict=True)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    logits, nodes, roots = np.full(len(labels), start), [], []

    def grow(rows, slopes, weights, depth, low, high) -> int:
        at = len(nodes)
        value = float(np.clip(-slopes[rows].sum() / (weights[rows].sum() + DAMPING), low, high)) * RATE
        nodes.append([0, np.inf, at, at, value])
        split = _best_split(binned[rows], slopes[rows], weights[rows], signs, low, high) if depth < DEPTH else None
        if split is None:
            logits[rows] += value
            return at
        _, feature, cut, left, right = split
        middle = (left + right) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(signs[feature])]
        below = binned[rows, feature] <= cut
        children = [grow(rows[side], slopes, weights, depth + 1, *own) for side, own in zip((below, ~below), bounds, strict=True)]
        nodes[at] = [feature, edges[feature, cut] if cut < BINS - 1 else np.inf, *children, 0.0]
        return at

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-logits))
        roots.append(grow(np.arange(len(labels)), chance - labels, chance * (1 - chance), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = map(np.array, zip(*nodes, strict=True))
    return Trees(np.array(roots), feature, threshold, left, right, value, start)
