"""Exact counts over whole texts: words, lines, characters and what repeats within a text.

Words stand between ASCII white space; case counts.  Texts are worked through as bytes, many
at a time, so no Python object is made per word.  A null text counts as empty: all zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spellpay.llm.text import EXACT_CODES, SPACED, hash_spans, mix, utf8, word_spans

WINDOW_WORDS = 3
_ROW_SALT = np.uint64(0x9E3779B97F4A7C15)


def characters(wanted: str) -> np.ndarray:
    """Marks the bytes that are one of these ASCII characters."""
    marks = np.zeros(256, bool)
    marks[list(wanted.encode("ascii"))] = True
    return marks


UPPER, DIGITS = characters("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), characters("0123456789")
_PUNCTUATION = characters("".join(c for c in map(chr, range(33, 127)) if not c.isalnum()))
#: Every byte but those that continue a character.
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _groups(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, new): an order that puts equal values of one text together, in place order, and where each group begins."""
    keys = mix(values + rows.astype(np.uint64) * _ROW_SALT)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    return order, new


def count_texts(texts: pa.Array, symbols: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text of one slice; symbols marks the bytes that n_symbols counts."""
    data, bounds = utf8(texts)
    count = len(bounds) - 1
    starts, ends = word_spans(data, bounds) if len(data) else (np.zeros(0, np.int64),) * 2
    # A line ends at a line break or with its text.
    breaks = np.flatnonzero(data == ord("\n"))
    first = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    first = first[first < len(data)]
    line_ends = np.append(first[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == ord("\n")) if len(first) else line_ends[:0]
    filled = np.searchsorted(starts, first) < np.searchsorted(starts, line_ends)
    first, line_ends = first[filled], line_ends[filled]
    words, lines = hash_spans(data, (starts, ends), (first, line_ends), codes=EXACT_CODES)

    word_rows = np.searchsorted(bounds, starts, "right") - 1
    order, new = _groups(words, word_rows)
    distinct = np.bincount(word_rows[order[new]], minlength=count)

    line_rows = np.searchsorted(bounds, first, "right") - 1
    order, new = _groups(lines, line_rows)
    repeated_lines = np.bincount(line_rows[order[~new]], minlength=count)

    covered = np.zeros(len(words) + 1, np.int64)
    last = len(words) - WINDOW_WORDS + 1
    if last > 0:
        inside = np.flatnonzero(word_rows[:last] == word_rows[WINDOW_WORDS - 1 :])
        runs = np.zeros(len(inside), np.uint64)
        for place in range(WINDOW_WORDS):
            runs = mix(runs + words[inside + place])
        order, new = _groups(runs, word_rows[inside])
        group = np.cumsum(new) - 1
        often = inside[order[np.bincount(group)[group] > 1]] if len(group) else inside
        covered[often] += 1
        covered[often + WINDOW_WORDS] -= 1
    repeated_words = np.bincount(word_rows[np.cumsum(covered)[:-1] > 0], minlength=count)
    whole = _FIRST_BYTES[data]
    return {
        "n_words": np.bincount(word_rows, minlength=count),
        "n_chars": _per_text(whole, bounds),
        "word_chars": _per_text(whole & (SPACED[data] > 0), bounds),
        "n_distinct": distinct,
        "n_repeat_words": repeated_words,
        "n_lines": np.bincount(line_rows, minlength=count),
        "n_dup_lines": repeated_lines,
        "n_symbols": _per_text(symbols[data], bounds),
        "n_upper": _per_text(UPPER[data], bounds),
        "n_digits": _per_text(DIGITS[data], bounds),
        "n_punctuation": _per_text(_PUNCTUATION[data], bounds),
    }
