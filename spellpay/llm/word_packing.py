"""Simple-8b: integers packed in 64-bit words, as many to a word as their widths allow.

The top four bits of a word select how many values it holds and how wide each is;
the others hold the values, first value lowest.  A value of more than 60 bits gets a
word of the escape selector that points into a list of escaped values.  Both ways
work on whole arrays: only the walk from word to word is a loop.
"""

from __future__ import annotations

import numpy as np

#: (values, bits of each) by selector.
LAYOUTS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped values) of non-negative integers below 2**64."""
    values = np.asarray(values, np.uint64)
    total = len(values)
    padded = np.concatenate([values, np.zeros(LAYOUTS[0][0], np.uint64)])
    selectors = np.full(total, ESCAPE, np.int8)
    # The largest of the next so many values from each place on.
    largest, reach = padded if padded.max() >> np.uint64(32) else padded.astype(np.uint32), 1
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        if count > reach:
            largest, reach = np.maximum(largest[: reach - count], largest[count - reach :]), count
        fits = largest[:total] <= (1 << bits) - 1
        if not fits.any():
            break
        selectors[fits] = selector
    steps, starts, at = _COUNTS[selectors].tolist(), [], 0
    while at < total:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        for place in range(count if len(own) else 0):
            words[own] |= padded[starts[own] + place] << np.uint64(place * bits)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, values[starts[escaped]]


def unpack(words: np.ndarray, escaped: np.ndarray, total: int) -> np.ndarray:
    """The first total values that pack() was given."""
    selectors = (words >> np.uint64(60)).astype(np.int8)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for place in range(count if len(own) else 0):
            values[starts[own] + place] = words[own] >> np.uint64(place * bits) & mask
    own = selectors == ESCAPE
    values[starts[own]] = escaped[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values[:total]
