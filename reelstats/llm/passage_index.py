"""A compressed full-text index over words: an FM-index whose last column is held in a wavelet tree.

It finds, for every window of a fixed number of words in a set of texts, whether the same words also start earlier.  A search runs
backwards through all texts at once.  Its interval of matching places narrows with each word until it spans a whole window; from then on
the window's last word is given up before the next one is taken, which one bit per place makes a single step.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        size = len(bits) // 64 + 1
        self.words = np.packbits(np.pad(bits, (0, 64 * size - len(bits))), bitorder="little").view(np.uint64)
        self.before = np.zeros(size, np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int32, out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Symbols 0 to ``size - 1`` as one row of bits for each binary digit, from the highest.

    At each level the symbols with a 0 go before those with a 1, so following a place down leads to its symbol's run.
    """

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.starts = self._follow(np.arange(size), np.zeros(size, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place beside it."""
        return self._follow(symbols, at) - self.starts[symbols]


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` in ascending order, equal ones by place, and where a new key begins."""
    digits = len(keys).bit_length()
    if int(keys.max()).bit_length() + digits < 64:
        # Plain numbers sort many times faster than places by key.
        both = np.sort(keys << digits | np.arange(len(keys)))
        order, keys = both & ((1 << digits) - 1), both >> digits
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.append(True, keys[1:] != keys[:-1])


def _spans(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Keys of the spans made of what ``left`` ranks at a place and ``right`` does ``step`` words on."""
    keys = left * (int(right.max()) + 1)
    keys[:-step] += right[step:]
    return keys


def _ranks(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    order, fresh = _order(_spans(left, right, step))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(fresh)
    return ranks


class PassageIndex:
    """Texts as runs of symbols from 1, each run followed by a 0; windows have ``window`` words, 17 to 32."""

    def __init__(self, symbols: np.ndarray, window: int):
        self.window = window
        of_4 = _ranks(of_2 := _ranks(symbols, symbols, 1), of_2, 2)
        of_16 = _ranks(of_8 := _ranks(of_4, of_4, 4), of_8, 8)
        order, fresh = _order(_spans(of_16, of_16, window - 16))
        size = int(symbols.max()) + 1
        self.column = WaveletTree(symbols[order - 1], size)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        # A new group begins where the words of a window but its last differ from those of the place before.
        group = np.stack([of_16[order], of_16[np.minimum(order + window - 17, len(order) - 1)]])
        begins = np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))
        self.begins, self.groups = Bits(begins), np.append(np.flatnonzero(begins), len(order))
        # Of equal windows the earliest comes first.
        self.fresh, self.earliest = Bits(fresh), order[fresh]

    def repeated(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Marks each place of the indexed ``symbols`` whose window also starts earlier.

        A text ends before ``ends`` and has ``lengths`` words; the longest come first.
        """
        found = np.zeros(len(symbols), bool)
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), len(symbols))
        running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
        for step, n in enumerate(running):
            low, high, at = low[:n], high[:n], ends[:n] - step - 1
            if step >= self.window:
                group = self.begins.ones(low + 1)
                low, high = self.groups[group - 1], self.groups[group]
            word = symbols[at]
            low = self.first[word] + self.column.count(word, low)
            high = self.first[word] + self.column.count(word, high)
            if step >= self.window - 1:
                found[at] = self.earliest[self.fresh.ones(low + 1) - 1] < at
        return found
