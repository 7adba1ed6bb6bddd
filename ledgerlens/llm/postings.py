"""Posting lists of one shard of documents, in compressed blocks with their maxima.

A block holds up to ``BLOCK`` postings of one term: gaps between document numbers
in one or two bytes, then the term's counts in one or four. Beside it stand the
largest count and the shortest document in it, which bound the score of any of
its postings without reading them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

BLOCK = 64
#: Two bytes must hold any gap.
MOST_DOCUMENTS = 1 << 16


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Postings:
    """``terms`` are sorted hashes; term ``i`` has ``found[i]`` documents and the blocks from ``first_block[i]`` on."""

    terms: np.ndarray
    found: np.ndarray
    first_block: np.ndarray
    first_doc: np.ndarray
    count: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    offset: np.ndarray
    widths: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> Postings:
        """Index words given by their hash and document number; ``lengths`` are the documents' words."""
        terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * MOST_DOCUMENTS + docs, return_counts=True)
        term, doc = pairs // MOST_DOCUMENTS, pairs % MOST_DOCUMENTS
        found = np.bincount(term, minlength=len(terms))
        rank = ragged(found)
        starts = np.flatnonzero(rank % BLOCK == 0)
        count = np.diff(np.append(starts, len(pairs)))
        gap = np.diff(doc, prepend=0)
        gap[starts] = 0
        most = _reduced(np.maximum, tf, starts)
        widths = np.stack((1 + (_reduced(np.maximum, gap, starts) > 0xFF), np.where(most > 0xFF, 4, 1)), axis=1)
        sizes = count * widths.sum(axis=1)
        index = cls(terms, found, np.concatenate(([0], np.cumsum(-(-found // BLOCK)))), doc[starts], count, most,
                    _reduced(np.minimum, lengths[doc], starts), np.cumsum(sizes) - sizes, widths.reshape(-1),
                    np.zeros(int(sizes.sum()), dtype=np.uint8))
        for values, (place, width) in zip((gap, tf), index._places(np.arange(len(count)))):
            for byte in range(4):
                now = width > byte
                index.data[place[now] + byte] = values[now] >> 8 * byte & 0xFF
        return index

    def _places(self, blocks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Where each gap and each count of some blocks stands, and its bytes."""
        count, widths = self.count[blocks], self.widths.reshape(-1, 2)[blocks]
        step = ragged(count)
        gaps, counts = np.repeat(widths[:, 0], count), np.repeat(widths[:, 1], count)
        start = np.repeat(self.offset[blocks], count)
        return [(start + step * gaps, gaps), (start + np.repeat(count, count) * gaps + step * counts, counts)]

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress some blocks: document numbers and the term's counts in them."""
        out = []
        for place, width in self._places(blocks):
            values = self.data[place].astype(np.int64)
            for byte in range(1, int(width.max(initial=1))):
                longer = np.flatnonzero(width > byte)
                values[longer] |= self.data[place[longer] + byte].astype(np.int64) << 8 * byte
            out.append(values)
        count = self.count[blocks]
        total = np.cumsum(out[0])
        start = np.cumsum(count) - count
        return total - np.repeat(total[start] - self.first_doc[blocks], count), out[1]

    def columns(self) -> dict[str, np.ndarray]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def _reduced(function: np.ufunc, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return function.reduceat(values, starts) if len(starts) else np.zeros(0, dtype=np.int64)
