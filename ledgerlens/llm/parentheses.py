"""A tree as balanced parentheses: nodes are numbered as they open, in depth-first order.

The tree is given by sorted paths: how many steps each path shares with the one
before it, and how many steps it has. Every step that isn't shared opens a node
below the root. The running excess of opening over closing parentheses is a
node's depth. Its minima are kept per block and per power of two of blocks, so
that the end of any subtree is found in logarithmic time; all nodes are searched
at once, as NumPy arrays.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
_SEARCHED_AT_ONCE = 1 << 14


class ParenthesisTree:
    """``opens`` and ``closes`` are the nodes' places among the parentheses, ``last`` each subtree's last node."""

    def __init__(self, shared: np.ndarray, lengths: np.ndarray):
        opened = lengths - shared
        opened[0] += 1  # the root
        closed = np.concatenate(([0], lengths[:-1] - shared[1:]))
        turns = np.stack((closed, opened), axis=1).reshape(-1)
        signs = np.tile(np.array([-1, 1], dtype=np.int8), len(lengths))
        signs = np.concatenate((np.repeat(signs, turns), np.full(int(lengths[-1]) + 1, -1, dtype=np.int8)))
        excess = np.cumsum(signs, dtype=np.int64)
        self.opens = np.flatnonzero(signs > 0)
        self.depth = excess[self.opens] - 1
        #: per path the node it ends at, which an equal path before it may have opened
        self.ends = np.cumsum(opened) - 1
        self.leaf = signs[self.opens + 1] < 0
        self._index(excess)
        self.closes = self._find_close(self.opens, excess[self.opens] - 1)
        self.last = np.arange(len(self.opens)) + (self.closes - self.opens + 1) // 2 - 1

    def __len__(self) -> int:
        return len(self.opens)

    def _index(self, excess: np.ndarray) -> None:
        blocks = 1 << max(0, (-(-len(excess) // BLOCK) - 1).bit_length())
        self.excess = np.full((blocks, BLOCK), np.iinfo(np.int64).max)
        self.excess.reshape(-1)[:len(excess)] = excess
        levels = [self.excess.min(axis=1)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        self.minima = np.concatenate(levels)
        self.level_starts = np.cumsum([0] + [len(level) for level in levels])

    def _in_block(self, block: np.ndarray, after: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place in each block beyond ``after`` where the excess falls to the target, or -1."""
        out = np.empty(len(block), dtype=np.int64)
        places = np.arange(BLOCK)
        for start in range(0, len(block), _SEARCHED_AT_ONCE):
            part = slice(start, start + _SEARCHED_AT_ONCE)
            found = (self.excess[block[part]] <= target[part, None]) & (places > after[part, None])
            first = found.argmax(axis=1)
            out[part] = np.where(found[np.arange(len(first)), first], first, -1)
        return out

    def _find_close(self, opens: np.ndarray, target: np.ndarray) -> np.ndarray:
        block, within = opens // BLOCK, opens % BLOCK
        found = self._in_block(block, within, target)
        out = np.where(found >= 0, block * BLOCK + found, -1)
        open_still = np.flatnonzero(out < 0)
        goal, at = target[open_still], block[open_still] + 1
        level = np.zeros(len(at), dtype=np.int64)
        climbing = np.ones(len(at), dtype=bool)
        while climbing.any():  # to the first range of blocks that falls to the target
            even = climbing & (at % 2 == 0) & (level < len(self.level_starts) - 2)
            missed = climbing & (self.minima[self.level_starts[level] + at] > goal)
            at[missed & even] //= 2
            level[missed & even] += 1
            at[missed & ~even] += 1
            climbing = missed
        while (level > 0).any():  # and down to the block itself
            low = level > 0
            level[low] -= 1
            at[low] *= 2
            right = low & (self.minima[self.level_starts[level] + at] > goal)
            at[right] += 1
        out[open_still] = at * BLOCK + self._in_block(at, np.full(len(at), -1), goal)
        return out

    def node_at(self, path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node that a path passes at a depth."""
        return self._latest(self.ends[path], depth)

    def parents(self) -> np.ndarray:
        """Each node's parent; -1 for the root."""
        found = np.full(len(self), -1)
        if len(self) > 1:
            found[1:] = self._latest(np.arange(1, len(self)), self.depth[1:] - 1)
        return found

    def _latest(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last node of a depth that opened no later than ``node``."""
        order = np.argsort(self.depth, kind="stable")
        keys = self.depth[order] * len(self) + order
        return order[np.searchsorted(keys, depth * len(self) + node, side="right") - 1]

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value over each node's subtree, from its cumulative sums."""
        before = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return before[self.last + 1] - before[:-1]

    def passing(self) -> tuple[np.ndarray, np.ndarray]:
        """Per node the first of the paths that start with it, and the one after the last."""
        return np.searchsorted(self.ends, np.arange(len(self))), np.searchsorted(self.ends, self.last, side="right")


def range_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value of each range, none of which is empty."""
    out = np.empty(len(starts), dtype=values.dtype)
    lengths = ends - starts
    power, least = 1, values
    while True:
        now = np.flatnonzero((lengths >= power) & (lengths < 2 * power))
        out[now] = np.minimum(least[starts[now]], least[ends[now] - power])
        if 2 * power > len(values):
            return out
        least = np.minimum(least[:-power], least[power:])
        power *= 2
