"""64-bit hashes of words, lines and word n-grams, computed for many texts at once with numpy.

The hash of a byte span is a polynomial in an odd base modulo 2**64, so the hashes of all
spans of a block come from one running sum.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20

#: ASCII space and the control characters 9 to 13 separate words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: A random-looking value for each byte.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, BLOCK_BYTES + 1), _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of the bytes ``data[start:end]`` of each span; spans are in order and do not overlap.

    Works through blocks of about a megabyte; only a span longer than that takes more memory.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        lo, n = starts[i], int(ends[j - 1] - starts[i])
        up, down = _block_powers() if n <= BLOCK_BYTES else (_powers(BASE, n), np.ones(1, np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[lo : lo + n]] * up[:n], out=sums[1:])
        s = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[s]) * down[s]
        i = j
    return mixed(out)


def find_words(data: np.ndarray, bounds: np.ndarray, is_gap: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of its text.  ``is_gap`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_gap[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mixed(hashes ^ (owner.astype(np.uint64) * np.uint64(BASE)))


def windows(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of ``n`` words that lies in one text."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words[k : k + count]
    first = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return first, mixed(total[first])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and how many equal keys stand before it."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, earlier = np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    twice[order] = same[:-1] | same[1:]
    place = np.arange(len(keys))
    earlier[order] = place - np.maximum.accumulate(np.where(same[:-1], 0, place))
    return twice, earlier
