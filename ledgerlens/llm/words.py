"""Word hashing over whole Arrow text columns.

Words are found and hashed with NumPy over the column's UTF-8 bytes, without a
Python object per word. A word's 64-bit hash depends only on its bytes (A-Z
count as a-z), so it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FIRST_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SECOND_MIX = np.uint64(0xC4CEB9FE1A85EC53)


def byte_class(*separators: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the ranges that separate them."""
    member = np.ones(256, dtype=bool)
    for first, last in separators:
        member[first:last + 1] = False
    return member


#: Words are runs of anything but space and the control characters tab to carriage return.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all characters outside ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True  # read after lower-casing


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * _FIRST_MIX
    values ^= values >> np.uint64(33)
    values *= _SECOND_MIX
    return values ^ (values >> np.uint64(33))


_LOWER = bytes(byte + 32 if ord("A") <= byte <= ord("Z") else byte for byte in range(256))
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, 2 * SEGMENT_BYTES), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of the byte spans ``data[start:end]``, which are in order and do not overlap.

    ``fold`` makes A-Z count as a-z.
    """
    if fold:
        data = np.frombuffer(data.tobytes().translate(_LOWER), dtype=np.uint8)
    out = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        first = starts[word]
        after = max(word + 1, int(np.searchsorted(ends, first + SEGMENT_BYTES, side="right")))
        span = data[first:ends[after - 1]]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.multiply(span, _power(_BASE, len(span))[:len(span)], out=sums[1:])
        np.cumsum(sums, out=sums)
        low, high = starts[word:after] - first, ends[word:after] - first
        out[word:after] = (sums[high] - sums[low]) * _power(_BASE_INVERSE, len(span))[low]
        word = after
    return mix(out)


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    first_text: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def iter_words(texts: pa.Array, member: np.ndarray, hashed: bool = True) -> Iterator[Words]:
    """The words of every text, a few megabytes of texts at a time; every text is read whole."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    text = 0
    while text < len(texts):
        after = max(text + 1, int(np.searchsorted(offsets, offsets[text] + SLICE_BYTES, side="right")) - 1)
        part = data[offsets[text]:offsets[after]]
        text_starts = offsets[text:after + 1] - offsets[text]
        inside = np.frombuffer(part.tobytes().translate(member.tobytes()), dtype=bool)
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[text_starts] = True
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        finishes[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(finishes) + 1
        hashes = hash_spans(part, starts, ends) if hashed else np.zeros(0, np.uint64)
        yield Words(text, np.searchsorted(starts, text_starts), hashes, starts, ends, text_starts, part)
        text = after


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` consecutive words from each word on, and whether they are all of one text.

    A run depends on its words and their order. Positions too close to the end
    of their text hold no run.
    """
    total = len(words.hashes)
    out = np.zeros(total, dtype=np.uint64)
    if total >= length:
        last = total - length + 1
        for step in range(length):
            out[:last] = out[:last] * _BASE + words.hashes[step:step + last]
    room = np.repeat(words.bounds[1:], words.counts) - np.arange(total)
    return mix(out), room >= length
