"""A tree of nested k-means clusters and its best-first search, in numpy.

Vectors go down the tree to the leaf of their nearest centres. A search keeps
all clusters seen so far in a priority queue and always opens the most promising one, so it reaches the likeliest leaves first,
wherever they hang in the tree. A cluster promises the inner product of its
centre, and more the wider its vectors scatter and the more there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np

BRANCHES = 8
_ROUNDS = 10


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _means(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Centres of up to ``BRANCHES`` clusters, none of them empty."""
    centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(_ROUNDS):
        which = _nearest(vectors, centres)
        centres = np.array([vectors[which == i].mean(axis=0) for i in np.unique(which)])
    return centres[np.unique(_nearest(vectors, centres))]


@dataclass
class VectorTree:
    """Clusters by number: centre, scatter and children; a cluster without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    scatter: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def _add(self, vectors: np.ndarray, centre: np.ndarray) -> int:
        # The largest of n normal values lies about sqrt(2 ln n) deviations above their mean.
        deviation = np.sqrt(((vectors - centre) ** 2).mean())
        self.centres.append(centre)
        self.scatter.append(float(deviation * np.sqrt(2 * np.log(len(vectors)))))
        self.children.append([])
        return len(self.centres) - 1

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: int, seed: int = 13) -> VectorTree:
        """Split ``sample`` until no leaf holds more than ``leaf_rows`` of it, unless its vectors can't be told apart."""
        tree, rng = cls(), np.random.default_rng(seed)
        todo = [(tree._add(sample, sample.mean(axis=0)), sample)]
        while todo:
            node, vectors = todo.pop()
            centres = _means(vectors, rng) if len(vectors) > leaf_rows else vectors[:1]
            if len(centres) < 2:
                continue
            which = _nearest(vectors, centres)
            for i, centre in enumerate(centres):
                part = vectors[which == i]
                tree.children[node].append(tree._add(part, centre))
                todo.append((tree.children[node][-1], part))
        return tree

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        found, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            children = self.children[node]
            if not children:
                found[rows] = node
            elif len(rows):
                which = _nearest(vectors[rows], np.array([self.centres[c] for c in children]))
                todo += [(c, rows[which == i]) for i, c in enumerate(children)]
        return found

    def best_first(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """The first ``visits`` leaves that a search for large inner products opens, for every query."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        promise = queries @ np.array(self.centres).T + lengths * np.array(self.scatter)
        found = []
        for scores in promise.tolist():
            queue, leaves = [(0.0, 0)], []
            while queue and len(leaves) < visits:
                _, node = heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heappush(queue, (-scores[child], child))
                else:
                    leaves.append(node)
            found.append(leaves)
        return found
