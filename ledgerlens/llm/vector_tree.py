"""Trees over count vectors (R-trees), joined with themselves to find pairs that may overlap enough.

Points are sets, given by how many of their n-grams fall into each hash group.
The sum of two points' coordinate minima bounds their overlap. A node covers a few
neighbouring points or nodes of one key by its largest coordinates and its
smallest set, so the same bound holds for all pairs below two nodes. The join
starts with each key's root and goes down level by level; it drops two nodes whose
bound rules a link out, or whose points are all known to be of one component.
All keys' trees are joined at once, as NumPy arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 19


@dataclass
class _Level:
    """Nodes in order of their keys: what they cover, and where their children stand in the level below."""

    key: np.ndarray
    size: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    children: np.ndarray


def _above(level: _Level) -> _Level:
    begins = np.flatnonzero(np.concatenate(([True], level.key[1:] != level.key[:-1])))
    per_key = np.diff(np.append(begins, len(level.key)))
    rank = np.arange(len(level.key)) - np.repeat(begins, per_key)
    child = np.flatnonzero(rank % FANOUT == 0)
    return _Level(level.key[child], np.minimum.reduceat(level.size, child), np.maximum.reduceat(level.counts, child, axis=0),
                  np.minimum.reduceat(level.first, child), np.maximum.reduceat(level.last, child), child,
                  np.diff(np.append(child, len(level.key))))


def _room(level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How far the greatest possible overlap of each pair exceeds what a link needs; negative if it can't link."""
    overlap = np.minimum(level.counts[a], level.counts[b]).sum(axis=1, dtype=np.int64)
    return overlap * (100 + percent) - (level.size[a] + level.size[b]) * percent


def possible_pairs(key: np.ndarray, component: np.ndarray, size: np.ndarray, counts: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of points under one key that may link two components, and how much room each has for a link.

    Points come sorted by key.
    """
    none = np.zeros(len(key), dtype=np.int64)
    levels = [_Level(key, size.astype(np.int64), counts, component, component, none, none)]
    while len(levels[-1].key) and (levels[-1].key[1:] == levels[-1].key[:-1]).any():
        levels.append(_above(levels[-1]))
    roots = np.flatnonzero(levels[-1].first < levels[-1].last)
    waiting = [(len(levels) - 1, roots[i:i + PAIRS_AT_ONCE // 64], roots[i:i + PAIRS_AT_ONCE // 64])
               for i in range(0, len(roots), PAIRS_AT_ONCE // 64)]
    found = [(np.zeros(0, np.int64),) * 3]
    while waiting:
        depth, a, b = waiting.pop()
        above, level = levels[depth], levels[depth - 1]
        total = above.children[a] * above.children[b]
        pair = np.repeat(np.arange(len(a)), total)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
        i = above.child[a][pair] + step // above.children[b][pair]
        j = above.child[b][pair] + step % above.children[b][pair]
        several = np.minimum(level.first[i], level.first[j]) < np.maximum(level.last[i], level.last[j])
        keep = np.flatnonzero((i <= j) & several)
        i, j = i[keep], j[keep]
        room = _room(level, i, j, percent)
        i, j, room = i[room >= 0], j[room >= 0], room[room >= 0]
        if depth == 1:
            found.append((i, j, room))
        else:
            part = PAIRS_AT_ONCE // FANOUT**2
            waiting += [(depth - 1, i[s:s + part], j[s:s + part]) for s in range(0, len(i), part)]
    i, j, room = (np.concatenate(column) for column in zip(*found))
    return i, j, room / np.maximum(size[i] + size[j], 1)


def best_of_each(a: np.ndarray, b: np.ndarray, room: np.ndarray, most: int) -> np.ndarray:
    """Which pairs of components are among the ``most`` with most room of either one."""
    pair = np.tile(np.arange(len(a)), 2)
    owner = np.concatenate((a, b))
    order = np.lexsort((-room[pair], owner))
    begins = np.flatnonzero(np.concatenate(([True], owner[order][1:] != owner[order][:-1]))) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    keep = np.zeros(len(a), dtype=bool)
    keep[pair[order[rank < most]]] = True
    return keep
