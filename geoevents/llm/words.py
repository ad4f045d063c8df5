"""Hashes of words and of word windows, for a whole Arrow text column at once.

A word is a run of bytes other than space and the five ASCII control blanks.
Hashes are 64-bit polynomials over the UTF-8 bytes (words) or over the word
hashes (windows), so any two equal sequences get equal hashes on every worker,
and a given pair of different ones collides with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the byte polynomial, the word polynomial and the final mixing.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
MIX = np.uint64(0xFF51AFD7ED558CCD)
BLANKS = b" \t\n\x0b\x0c\r"
# Texts are hashed in runs of about this many bytes, which bounds the scratch arrays.
RUN_BYTES = 1 << 20

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of several texts in reading order: hash, index of the text, byte span in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    counts: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is much faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` or more of an odd base modulo 2**64, and their inverses; kept, and only ever grown."""
    if base not in _TABLES or len(_TABLES[base][0]) <= size:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size + size // 4 + 1024, b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _TABLES[base] = both[0], both[1]
    return _TABLES[base]


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def runs(offsets: np.ndarray):
    """Ranges of texts that hold about ``RUN_BYTES`` together, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, last
        first = last


def split_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False, blank: np.ndarray = _IS_BLANK) -> Words:
    """The words of the texts that ``offsets`` cuts out of ``data``; ``lower`` folds A to Z.

    ``blank`` tells for each byte value whether it parts words.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    size, texts = len(data), len(offsets) - 1
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, data, np.zeros(texts, np.int64))
    if lower:
        data = _LOWER[data]
    word = ~blank[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~word[:-1]
    after[:-1] |= ~word[1:]
    start, end = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(span_hashes(data, start, end), text, start, end, data, np.bincount(text, minlength=texts))


def span_hashes(data: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``bounds[0]`` to ``bounds[1]``; more ends give more rows."""
    powers, inverse = _table(BYTE_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    start, ends = bounds[0], bounds[1:]
    got = [mix((sums[e] - sums[start]) * inverse[start]) for e in ends]
    return got[0] if len(got) == 1 else np.stack(got)


def window_hashes(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every window of ``size`` words inside one text, and each window's first word.

    With ``short``, a text of fewer words (but at least one) gives its whole sequence as one window.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers, inverse = _table(WORD_BASE, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers[:n], out=sums[1:])
    first = np.flatnonzero(words.text[: max(0, n - size + 1)] == words.text[size - 1 :]) if n >= size else np.zeros(0, np.int64)
    length = np.full(len(first), size)
    if short:
        few = np.flatnonzero((words.counts > 0) & (words.counts < size))
        if len(few):
            begin = np.searchsorted(words.text, few)
            first, length = np.concatenate([first, begin]), np.concatenate([length, words.counts[few]])
            order = np.argsort(first, kind="stable")
            first, length = first[order], length[order]
    return mix((sums[first + length] - sums[first]) * inverse[first] + length.astype(np.uint64)), first
