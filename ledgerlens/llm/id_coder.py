"""A range coder for token ids that learns while it codes.

The two ids before the next one, and the one before it, each predict the id
that last followed them; the frequencies of all ids serve where both are wrong.
How far to believe the order-2 and order-1 predictions is learned: adaptive
odds for each prediction's record here, and for all ids, are mixed with weights
that follow their success. The mix drives the arithmetic coding.

Ids are coded in blocks that start from the same state, so any block can be
read alone with the frequency table, and its checksum guards it. All blocks of
a call advance together, one id at a time, as NumPy arrays. Decoding uses
integers only, so every machine gets the same ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024

_CONTEXT_BITS = 10
_RECORDS = 8
_ODDS_BITS = 16
_FREQUENCY_BITS = 20
_RATE = 5
#: Both predictions together never take the last 64th of the odds.
_ROOM = (1 << _ODDS_BITS) - (1 << _ODDS_BITS - 6)
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_WORD = np.uint64(16)
_WIDEST = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class Frequencies:
    """The distinct ids of a text and the start of each one's share of ``2**20``."""

    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        distinct, counts = np.unique(ids, return_counts=True)
        if len(distinct) >= 1 << _FREQUENCY_BITS - 1:
            raise ValueError("too many different ids for one frequency table")
        # each id has at least one unit, and rounding leaves some to the last
        total = int(counts.sum())
        shares = 1 + counts * ((1 << _FREQUENCY_BITS) - len(distinct)) // max(total, 1)
        return cls(distinct.astype(np.int64), np.concatenate(([0], np.cumsum(shares)[:-1])).astype(np.int64))

    def bounds(self) -> np.ndarray:
        return np.append(self.starts, 1 << _FREQUENCY_BITS)


class _Model:
    """Predictions and their odds for ``lanes`` blocks."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes) << _CONTEXT_BITS
        self.first_record = np.arange(lanes) * _RECORDS
        self.followers = [np.full(lanes << _CONTEXT_BITS, -1, dtype=np.int32) for _ in range(2)]
        self.records = [np.zeros(lanes << _CONTEXT_BITS, dtype=np.int8) for _ in range(2)]
        # odds that the order-2 prediction is right, and that either is
        self.odds = [np.full((lanes * _RECORDS, 2), (_ROOM // 4, _ROOM // 2), dtype=np.int32) for _ in range(2)]
        self.weight = np.full(lanes, 128, dtype=np.int32)
        self.before, self.last = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)

    def keep(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks only."""
        for name in ("base", "first_record", "weight", "before", "last"):
            setattr(self, name, getattr(self, name)[:lanes])

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Odds out of 65536 that the order-2 prediction is right, and that either is."""
        single = self.last * 0x9E3779B1
        double = single + self.before * 0x85EBCA77
        mask = (1 << _CONTEXT_BITS) - 1
        self.at = self.base + (double >> 17 & mask), self.base + (single >> 15 & mask)
        self.guess = [followers[at] for followers, at in zip(self.followers, self.at)]
        self.record = [records[at] for records, at in zip(self.records, self.at)]
        self.rows = [self.first_record + record for record in self.record]
        self.parts = [odds[rows] for odds, rows in zip(self.odds, self.rows)]
        mixed = self.parts[1] + ((self.parts[0] - self.parts[1]) * self.weight[:, None] >> 8)
        self.mixed = mixed
        return mixed[:, 0], mixed[:, 1]

    def update(self, ids: np.ndarray, second: np.ndarray, either: np.ndarray) -> None:
        """Learn the next ids; ``second`` and ``either`` tell which predictions were right."""
        certain = np.empty((len(ids), 2), dtype=np.int32)
        certain[:, 0] = second * (_ROOM - 64) + 32
        certain[:, 1] = either * (_ROOM - 64) + 48
        misses = []
        for odds, rows, part in zip(self.odds, self.rows, self.parts):
            step = certain - part
            odds[rows] = part + (step >> _RATE)
            misses.append(np.abs(step[:, 1]))
        self.weight = np.clip(self.weight + (misses[1] - misses[0] >> 11), 8, 248)
        for order in range(2):
            at, record = self.at[order], self.record[order]
            right = self.guess[order] == ids
            self.records[order][at] = np.where(right, np.minimum(record + 1, _RECORDS - 1), record >> 1)
            self.followers[order][at] = ids
        self.before, self.last = self.last, ids.astype(np.int64)


def _narrowed(low, width, start, end):
    """The part of each range between two shares of 65536."""
    share = width >> np.uint64(_ODDS_BITS)
    return low + share * start.astype(np.uint64), share * (end - start).astype(np.uint64)


def _moving(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks with 16 settled bits; a range too narrow to go on is cut so that its bits settle."""
    settled = (low ^ (low + width)) < _TOP
    narrow = width < _BOTTOM
    narrow &= ~settled
    if narrow.any():
        cut = np.flatnonzero(narrow)
        width[cut] = (~low[cut] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
        settled |= narrow
    return np.flatnonzero(settled)


def encode_blocks(ids: np.ndarray, frequencies: Frequencies, block: int = BLOCK_IDS) -> list[tuple[int, int, bytes]]:
    """Cut ids into blocks: for each its number of ids, their checksum and the coded bytes."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    starts = np.arange(0, len(ids), block)
    counts = np.minimum(len(ids) - starts, block)
    lanes = active = len(starts)
    if not lanes:
        return []
    padded = np.zeros(lanes * block, dtype=np.int32)
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, block).T)
    padded[:len(ids)] = np.searchsorted(frequencies.ids, ids)
    places = np.ascontiguousarray(padded.reshape(lanes, block).T)
    bounds = frequencies.bounds()
    sizes = np.diff(bounds)
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _WIDEST)
    out, used = np.zeros((64, lanes), np.uint16), np.zeros(lanes, np.int64)
    for step in range(int(counts[0])):
        if step == counts[-1] and active == lanes and lanes > 1:
            active = lanes - 1
            model.keep(active)
            low_kept, width_kept = low[active:], width[active:]
            low, width = low[:active].copy(), width[:active].copy()
        now = columns[step, :active]
        second_odds, either_odds = model.predict()
        second = model.guess[0] == now
        either = second | (model.guess[1] == now)
        start = np.where(second, 0, np.where(either, second_odds, either_odds))
        end = np.where(second, second_odds, np.where(either, either_odds, 1 << _ODDS_BITS))
        low, width = _narrowed(low, width, start, end)
        other = np.flatnonzero(~either)
        place = places[step, other]
        share = width[other] >> np.uint64(_FREQUENCY_BITS)
        low[other] += share * bounds[place].astype(np.uint64)
        width[other] = share * sizes[place].astype(np.uint64)
        while len(moving := _moving(low, width)):
            if used.max() >= len(out):
                out = np.concatenate((out, np.zeros_like(out)))
            out[used[moving], moving] = low[moving] >> np.uint64(48)
            used[moving] += 1
            low[moving] <<= _WORD
            width[moving] <<= _WORD
        model.update(now, second, either)
    if active < lanes:
        low = np.concatenate((low, low_kept))
    out = np.concatenate((out, np.zeros((4, lanes), np.uint16)))
    for shift in (48, 32, 16, 0):
        out[used, np.arange(lanes)] = low >> np.uint64(shift) & np.uint64(0xFFFF)
        used += 1
    out = out.T.astype(">u2")
    return [(count, zlib.crc32(ids[start:start + count].astype("<u4")), out[lane, :used[lane]].tobytes())
            for lane, (start, count) in enumerate(zip(starts.tolist(), counts.tolist()))]


def decode_blocks(blocks: list[tuple[int, int, bytes]], frequencies: Frequencies) -> np.ndarray:
    """The ids of some blocks, in order; raises ValueError if a block does not match its checksum."""
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    counts = np.array([b[0] for b in blocks])
    order = np.argsort(-counts, kind="stable")
    lanes = active = len(blocks)
    words = np.zeros((max(len(b[2]) for b in blocks) // 2 + 8, lanes), dtype=np.uint16)
    for lane, number in enumerate(order.tolist()):
        coded = np.frombuffer(blocks[number][2], dtype=">u2")
        words[:len(coded), lane] = coded
    bounds = frequencies.bounds()
    sizes = np.diff(bounds)
    place_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _WIDEST)
    code, read = np.zeros(lanes, np.uint64), np.full(lanes, 4)
    for i in range(4):
        code = (code << _WORD) | words[i]
    ids = np.zeros((int(counts.max()), lanes), dtype=np.int32)
    left = np.searchsorted(-counts[order], -np.arange(len(ids)), side="left")
    for step in range(len(ids)):
        if left[step] < active:
            active = int(left[step])
            model.keep(active)
            low, width, code, read = low[:active], width[:active], code[:active], read[:active]
        second_odds, either_odds = model.predict()
        place = ((code - low) // (width >> np.uint64(_ODDS_BITS))).astype(np.int64)
        second, either = place < second_odds, place < either_odds
        now = np.where(second, model.guess[0], model.guess[1])
        start = np.where(second, 0, np.where(either, second_odds, either_odds))
        end = np.where(second, second_odds, np.where(either, either_odds, 1 << _ODDS_BITS))
        low, width = _narrowed(low, width, start, end)
        other = np.flatnonzero(~either)
        share = width[other] >> np.uint64(_FREQUENCY_BITS)
        unit = np.minimum((code[other] - low[other]) // share, np.uint64((1 << _FREQUENCY_BITS) - 1))
        place = place_of[unit.astype(np.int64)]
        now[other] = frequencies.ids[place]
        low[other] += share * bounds[place].astype(np.uint64)
        width[other] = share * sizes[place].astype(np.uint64)
        while len(moving := _moving(low, width)):
            code[moving] = (code[moving] << _WORD) | words[np.minimum(read[moving], len(words) - 1), moving]
            read[moving] += 1
            low[moving] <<= _WORD
            width[moving] <<= _WORD
        model.update(now, second, either)
        ids[step, :active] = now
    columns = np.ascontiguousarray(ids.T).astype(np.uint32)
    found = [np.zeros(0, np.uint32)] * lanes
    for lane, number in enumerate(order.tolist()):
        found[number] = columns[lane, :counts[number]]
        if zlib.crc32(found[number].astype("<u4")) != blocks[number][1]:
            raise ValueError(f"block {number} is damaged: its ids do not match their checksum")
    return np.concatenate(found)
