"""Character tagger in numpy: a bidirectional LSTM whose tags a conditional random field ties together."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: ASCII characters have a code each; others are letters (128) or not (129).
CODES = 130


def codes(text: str) -> np.ndarray:
    found = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    wide = found > 127
    if wide.any():
        found[wide] = [128 if c.isalpha() else 129 for c in text if ord(c) > 127]
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(steps: np.ndarray, inward: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, rows, HIDDEN) for codes (time, rows), and what back() needs."""
    hidden = cell = np.zeros((steps.shape[1], HIDDEN), inward.dtype)
    states, kept = [], []
    for code in steps:
        gates = inward[code] + hidden @ across
        opened = _sigmoid(gates[:, : 3 * HIDDEN])
        take, keep, give = np.split(opened, 3, axis=1)
        fresh = np.tanh(gates[:, 3 * HIDDEN :])
        before, cell = cell, keep * cell + take * fresh
        shown = np.tanh(cell)
        kept.append((code, hidden, before, take, keep, give, fresh, shown))
        hidden = give * shown
        states.append(hidden)
    return np.stack(states), kept


def _back(errors: np.ndarray, kept: list, inward: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the two weight matrices from those of the hidden states."""
    d_in, d_across = np.zeros_like(inward), np.zeros_like(across)
    d_hidden = d_cell = np.zeros_like(errors[0])
    for error, (code, hidden, before, take, keep, give, fresh, shown) in zip(errors[::-1], kept[::-1], strict=True):
        d_hidden = d_hidden + error
        d_cell = d_cell + d_hidden * give * (1 - shown**2)
        gates = np.concatenate(
            [d_cell * fresh * take * (1 - take), d_cell * before * keep * (1 - keep), d_hidden * shown * give * (1 - give), d_cell * take * (1 - fresh**2)],
            axis=1,
        )
        np.add.at(d_in, code, gates)
        d_across += hidden.T @ gates
        d_hidden, d_cell = gates @ across.T, d_cell * keep
    return d_in, d_across


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags each character of equally long texts with one of a number of tags."""

    def __init__(self, tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        wide = 4 * HIDDEN
        shapes = [(CODES, wide), (HIDDEN, wide), (CODES, wide), (HIDDEN, wide), (2 * HIDDEN, tags), (tags,), (tags, tags)]
        self.weights = [rng.normal(0, 0.2, shape) for shape in shapes]

    def _emissions(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = _lstm(steps, *self.weights[:2])
        behind, kept_behind = _lstm(steps[::-1], *self.weights[2:4])
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        return states @ self.weights[4] + self.weights[5], states, kept, kept_behind

    def _gradients(self, steps: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log likelihood of tags (time, rows)."""
        (emitted, states, kept, kept_behind), moves = self._emissions(steps), self.weights[6]
        forward, backward = [emitted[0]], [np.zeros_like(emitted[0])]
        for now in emitted[1:]:
            forward.append(now + _log_sum(forward[-1][:, :, None] + moves, 1))
        for after in emitted[:0:-1]:
            backward.append(_log_sum(moves + (after + backward[-1])[:, None, :], 2))
        forward, backward = np.stack(forward), np.stack(backward[::-1])
        total = _log_sum(forward[-1], 1)
        rows = np.arange(steps.shape[1])
        errors = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (emitted + backward)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        for now in range(len(steps)):
            errors[now, rows, tags[now]] -= 1
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        errors, pairs = errors / len(rows), pairs / len(rows)
        d_states = errors @ self.weights[4].T
        return [
            *_back(d_states[:, :, :HIDDEN], kept, *self.weights[:2]),
            *_back(d_states[::-1, :, HIDDEN:], kept_behind, *self.weights[2:4]),
            np.einsum("tnh,tnk->hk", states, errors),
            errors.sum((0, 1)),
            pairs,
        ]

    def fit(self, texts: np.ndarray, tags: np.ndarray, steps: int = 300, rows: int = 32, rate: float = 0.02) -> None:
        """Learn from codes and tags, both (texts, time), by Adam with a fixed seed."""
        rng = np.random.default_rng(1)
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            own = rng.integers(0, len(texts), rows)
            for k, gradient in enumerate(self._gradients(texts[own].T, tags[own].T)):
                gradient = np.clip(gradient, -5, 5)
                means[k] = 0.9 * means[k] + 0.1 * gradient
                squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
                pace = rate * (1 - step / (steps + 1))
                self.weights[k] = self.weights[k] - pace * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)

    def tag(self, texts: np.ndarray) -> np.ndarray:
        """The likeliest tags (texts, time) as a whole, by the Viterbi algorithm."""
        emitted, moves = self._emissions(texts.T)[0], self.weights[6]
        best, came = emitted[0], []
        for now in emitted[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(1))
            best = now + paths.max(1)
        tags = [best.argmax(1)]
        for back in came[::-1]:
            tags.append(back[np.arange(len(texts)), tags[-1]])
        return np.stack(tags[::-1], 1)
