"""Suffix trees of word sequences, and how far two places of a sequence agree.

``SuffixTree`` follows Ukkonen's construction, one word after another in linear
time.  A walk round the tree (an Euler tour) passes the leaves in the order of
their suffixes.  The lowest node between two leaves is their common ancestor, and
its depth is the length on which the two suffixes agree.  ``agreement`` finds that
minimum in constant time from a table over the tour.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The tree of ``sequence``, whose entries are integers from 1; an end mark 0 follows them.

    ``rank`` gives the place of each suffix among the sorted ones, the empty one included.
    """

    def __init__(self, sequence: list[int]):
        text = [*sequence, 0]
        self._build(text, max(text) + 1)
        self._tour(len(text), max(text) + 1)

    def _build(self, text: list[int], symbols: int) -> None:
        edges: dict[int, int] = {}  # node * symbols + first symbol: the node below
        begin, end, link, depth = [0], [0], [0], [0]
        suffix = [-1]
        size = len(text)
        node = edge = length = open_suffixes = leaves = 0
        for i, symbol in enumerate(text):
            open_suffixes += 1
            unlinked = 0
            while open_suffixes:
                if not length:
                    edge = i
                key = node * symbols + text[edge]
                below = edges.get(key)
                if below is not None:
                    span = end[below] - begin[below]
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[begin[below] + length] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    middle = len(begin)
                    begin.append(begin[below])
                    end.append(begin[below] + length)
                    link.append(0)
                    depth.append(open_suffixes - 1)
                    suffix.append(-1)
                    edges[key] = middle
                    begin[below] += length
                    edges[middle * symbols + text[begin[below]]] = below
                    key = middle * symbols + symbol
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                elif unlinked:
                    link[unlinked] = node
                    unlinked = 0
                edges[key] = len(begin)
                begin.append(i)
                end.append(size)
                link.append(0)
                depth.append(0)
                suffix.append(leaves)
                leaves += 1
                open_suffixes -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - open_suffixes + 1
        self._edges, self._depth, self._suffix = edges, depth, suffix

    def _tour(self, size: int, symbols: int) -> None:
        count = len(self._edges)
        keys = np.fromiter(self._edges.keys(), np.int64, count)
        nodes = np.fromiter(self._edges.values(), np.int64, count)
        order = np.argsort(keys)
        above = keys[order] // symbols
        # Children last to first, so that the stack gives them first to last.
        first = np.searchsorted(above, np.arange(count + 2)).tolist()
        below = nodes[order].tolist()
        parent = np.zeros(count + 1, np.int64)
        parent[nodes] = keys // symbols
        top = np.asarray(self._depth)[parent].tolist()
        suffix, stack = self._suffix, [0]
        leaves: list[int] = []
        between: list[int] = []
        after_leaf = False
        while stack:
            node = stack.pop()
            if after_leaf:
                between.append(top[node])
                after_leaf = False
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                after_leaf = True
            else:
                stack.extend(below[first[node] : first[node + 1]][::-1])
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self._lowest = [np.array(between, np.int32)]
        step = 1
        while 2 * step <= len(between):
            last = self._lowest[-1]
            self._lowest.append(np.minimum(last[:-step], last[step:]))
            step *= 2
        del self._edges, self._depth, self._suffix

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many entries the suffixes from ``a`` and from ``b`` have in common, pair by pair; ``a`` and ``b`` differ."""
        low = np.minimum(self.rank[a], self.rank[b])
        size = np.abs(self.rank[a] - self.rank[b])
        level = np.frexp(size)[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self._lowest[k]
            out[at] = np.minimum(table[low[at]], table[low[at] + size[at] - (1 << k)])
        return out
