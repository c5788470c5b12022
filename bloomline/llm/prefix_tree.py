"""A prefix tree over ordered sets that finds every set similar to a given one."""

from __future__ import annotations

from collections import deque

import numpy as np


class PrefixTree:
    """Sets of small integers, each in one common order, stored as branches.

    Rows lie in lexicographic order; each keeps only what follows the prefix
    it shares with an earlier row, so a query counts its overlap with a
    shared prefix once for all sets below it.
    """

    def __init__(self, sets: list[np.ndarray]):
        n = len(sets)
        shared = np.zeros(n, np.int64)
        for i in range(1, n):
            m = min(len(sets[i - 1]), len(sets[i]))
            differs = sets[i - 1][:m] != sets[i][:m]
            shared[i] = differs.argmax() if m and differs.any() else m
        parent, level, stack = np.full(n, -1), np.zeros(n, np.int64), []
        for i in range(n):
            # the nearest earlier row on whose own branch this one forks off
            while stack and shared[stack[-1]] > shared[i]:
                stack.pop()
            if stack and shared[i]:
                parent[i], level[i] = stack[-1], level[stack[-1]] + 1
            stack.append(i)
        own = [s[k:] for s, k in zip(sets, shared.tolist())]
        self.values = np.concatenate(own) if n else np.zeros(0, np.int64)
        self.end = np.cumsum([len(x) for x in own])
        self.start = self.end - [len(x) for x in own]
        self.parent, self.fork = parent, np.where(parent >= 0, self.start[parent] + shared - shared[parent], 0)
        self.levels = [np.flatnonzero(level == k) for k in range(level.max(initial=-1) + 1)]
        deepest = np.array([len(s) for s in sets], np.int64)
        for rows in reversed(self.levels[1:]):
            np.maximum.at(deepest, parent[rows], deepest[rows])
        self.reach = deepest - shared  # most that any set below can still add

    def overlaps(self, member: np.ndarray, least: int) -> np.ndarray:
        """Overlap of each set with the query (a mask over the integers); -1 where it stays under ``least``."""
        total = np.concatenate([[0], np.cumsum(member[self.values])])
        before, out = np.zeros(len(self.end), np.int64), np.full(len(self.end), -1)
        open_ = np.zeros(len(self.end), bool)
        for depth, rows in enumerate(self.levels):
            if depth:
                up = self.parent[rows]
                rows, up = rows[open_[up]], up[open_[up]]
                before[rows] = before[up] + total[self.fork[rows]] - total[self.start[up]]
            rows = rows[before[rows] + self.reach[rows] >= least]
            open_[rows] = True
            out[rows] = before[rows] + total[self.end[rows]] - total[self.start[rows]]
        return out


def similar_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set when two link at 100 * intersection >= percent * union.

    ``sets`` hold the values that occur in more than one set; ``sizes``
    count all values. A set leaves the tree once it is in a component, so a
    large group of similar sets takes few passes rather than one per pair.
    """
    n = len(sets)
    flat = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    _, code, counts = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), ">u4")
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))  # common values first: longer shared prefixes
    cut = np.cumsum([len(s) for s in sets])[:-1]
    ordered = [np.sort(s) for s in np.split(rank[code], cut)]
    rest = np.array(sorted(range(n), key=lambda i: ordered[i].tobytes()), np.int64)
    ordered = [s.astype(np.int64) for s in ordered]
    label, member = np.full(n, -1), np.zeros(len(counts) + 1, bool)
    tree, left = None, n
    for first in range(n):
        if label[first] >= 0:
            continue
        queue, label[first], left = deque([first]), first, left - 1
        while queue and left:
            if tree is None or left < len(rest) // 2:
                rest = rest[label[rest] < 0]
                tree = PrefixTree([ordered[i] for i in rest])
            i = queue.popleft()
            member[ordered[i]] = True
            same = tree.overlaps(member, -(-percent * int(sizes[i]) // 100))
            member[ordered[i]] = False
            linked = rest[(same >= 0) & (100 * same >= percent * (sizes[i] + sizes[rest] - same))]
            linked = linked[label[linked] < 0]
            label[linked] = first
            left -= len(linked)
            queue.extend(linked.tolist())
    return label
