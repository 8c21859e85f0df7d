"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes of one class, so a word rule is a table of 256 classes:
class 0 separates, and a change of class (or of row) ends a word.  A word's hash
is a polynomial over its lower-cased (A-Z only) bytes, read off running sums, so
no Python object is made per word.  Every function treats a null text as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are worked through in slices of about this many bytes; one longer text is a slice alone.
SLICE_BYTES = 1 << 20


def byte_classes(separators: bytes, marks: bytes = b"") -> np.ndarray:
    """Class of each byte: 0 for separators, 2 for marks, 1 for everything else."""
    classes = np.ones(256, np.uint8)
    classes[list(marks)] = 2
    classes[list(separators)] = 0
    return classes


#: Words between ASCII white space.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


#: What each byte adds to a hash: with and without regard to A-Z case.
EXACT_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = EXACT_CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):  # in place, as the arrays may be large
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def number_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of each distinct value, in ascending order; number of the distinct value at each place), in few bytes."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    del values
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return order[new], numbers


class Words(NamedTuple):
    """Word hashes of several texts; those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the n + 1 bounds between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most limit bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each word of texts that lie end to end."""
    kind = classes[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    return starts[real], ends[real]


def hash_spans(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray], codes: np.ndarray = _CODES) -> list[np.ndarray]:
    """Hashes of each list of byte spans (starts, ends)."""
    n = len(data)
    powers, inverse = _slice_powers() if n <= SLICE_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * powers[:n], out=sums[1:])
    return [mix((sums[ends] - sums[starts]) * inverse[starts]) for starts, ends in spans]


def hash_words(texts: pa.Array, classes: np.ndarray = SPACED) -> Words:
    """Hash the words of one slice of texts."""
    data, bounds = utf8(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    spans = word_spans(data, bounds, classes)
    return Words(hash_spans(data, spans)[0], np.searchsorted(spans[0], bounds))


def batches(texts: pa.Array, classes: np.ndarray = SPACED) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of each slice of a column of any size."""
    for first, last in slices(texts):
        yield first, last, hash_words(texts.slice(first, last - first), classes)
