"""A full-text index over word ids that finds whole phrases without scanning.

The index keeps the text only as its Burrows-Wheeler transform in a wavelet
matrix, with one suffix position in ``SAMPLED``. A phrase is matched from its
last word backwards with two rank queries a word; many phrases are searched at
once with NumPy.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    size = len(text)
    _, rank = np.unique(text, return_inverse=True)
    length = 1
    while True:
        follower = np.zeros(size, dtype=np.int64)
        follower[:max(size - length, 0)] = rank[length:] + 1
        key = rank.astype(np.int64) * (size + 1) + follower
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if size == 0 or rank[order[-1]] == size - 1:
            return order
        length *= 2


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words).astype(np.int64))))
        self.zeros = len(bits) - int(self.before[-1])

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class PhraseIndex:
    """Index of a text of word ids; id 0 separates passages and is in no phrase."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order = suffix_order(text)
        transform = text[order - 1]
        letters = int(text.max(initial=0)) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=letters))))
        self.levels = []
        rest = transform
        for shift in range(max(letters - 1, 1).bit_length() - 1, -1, -1):
            bits = (rest >> shift) & 1
            self.levels.append((shift, _Bits(bits)))
            rest = np.concatenate((rest[bits == 0], rest[bits == 1]))
        every = np.arange(letters)
        self.base = self._descend(every, np.zeros(letters, dtype=np.int64))
        # a passage's first word is always sampled, so a walk never crosses a separator
        kept = (order % SAMPLED == 0) | (transform == 0)
        self.sampled = _Bits(kept)
        self.positions = order[kept]

    def _descend(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(row)
            row = np.where((word >> shift) & 1, bits.zeros + ones, row - ones)
        return row

    def _extend(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[word] + self._descend(word, row) - self.base[word]

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier."""
        word, at = np.zeros(len(row), dtype=np.int64), row
        for shift, bits in self.levels:
            bit, ones = bits.get(at), bits.ones(at)
            word |= bit << shift
            at = np.where(bit, bits.zeros + ones, at - ones)
        return self.first[word] + at - self.base[word]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of equal length (rows of word ids): (phrase, text position)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        known = np.flatnonzero((phrases < len(self.base)).all(axis=1))
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[known, column]
            low[known] = self._extend(word, low[known])
            high[known] = self._extend(word, high[known])
            known = known[high[known] > low[known]]
        counts = high[known] - low[known]
        phrase = np.repeat(known, counts)
        row = np.repeat(low[known] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(row), dtype=np.int64)
        walking = np.flatnonzero(self.sampled.get(row) == 0)
        row = row.copy()
        while len(walking):
            row[walking] = self._previous(row[walking])
            steps[walking] += 1
            walking = walking[self.sampled.get(row[walking]) == 0]
        return self.positions[self.sampled.ones(row)] + steps
