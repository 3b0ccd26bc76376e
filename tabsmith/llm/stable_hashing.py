"""p-stable hashing of vectors: bucket keys and the perturbed buckets worth visiting.

A table has ``projections`` Gaussian directions ``a`` with offsets ``b``; a vector's cell is
``floor((a.x + b) / width)`` per direction.  Near neighbours that miss a query's own bucket
mostly sit one cell over in the directions where the query lies close to a cell wall, so the
buckets are visited in the order of the expected squared distance to those walls.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


def perturbation_sets(projections: int, probes: int) -> list[tuple[int, ...]]:
    """The first ``probes`` sets of wall crossings by expected score, the empty set first.

    A crossing is the rank (0-based) of a wall among the ``2 * projections`` walls of a query
    sorted by distance; ranks ``j`` and ``2 * projections - 1 - j`` are the two walls of one
    direction, so no set holds both.
    """
    m = projections
    j = np.arange(1, m + 1)
    near = j * (j + 1) / (4 * (m + 1) * (m + 2))
    far = 1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2))
    score = np.concatenate([near, far[::-1]])
    out: list[tuple[int, ...]] = [()]
    heap = [(float(score[0]), (0,))]
    while heap and len(out) < probes:
        total, chosen = heapq.heappop(heap)
        if len({min(c, 2 * m - 1 - c) for c in chosen}) == len(chosen):
            out.append(chosen)
        last = chosen[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - float(score[last]) + float(score[last + 1]), (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + float(score[last + 1]), (*chosen, last + 1)))
    return out


@dataclass(frozen=True)
class StableHash:
    """One seeded family of tables over vectors of one dimension."""

    dimension: int
    tables: int
    projections: int
    width: float
    probes: int
    seed: int = 17

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, self.dimension])
        directions = rng.standard_normal((self.dimension, self.tables * self.projections))
        offsets = rng.uniform(0, self.width, self.tables * self.projections)
        mixers = rng.integers(1, 2**62, self.projections, dtype=np.int64) * 2 + 1
        return directions, offsets, mixers

    def _cells(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._parts()
        return ((vectors @ directions + offsets) / self.width).reshape(len(vectors), self.tables, self.projections)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket key of each vector in each table, shape (vectors, tables)."""
        cells = np.floor(self._cells(vectors)).astype(np.int64)
        return (cells * self._parts()[2]).sum(axis=2)

    def probed_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Keys to visit per vector and table, best first, shape (vectors, tables, probes)."""
        at = self._cells(vectors)
        cells = np.floor(at)
        mixers = self._parts()[2]
        home = (cells.astype(np.int64) * mixers).sum(axis=2)
        below = at - cells
        walls = np.concatenate([below, 1 - below], axis=2)
        order = np.argsort(walls, axis=2, kind="stable")
        step = np.concatenate([-mixers, mixers])[order]
        out = np.empty((*home.shape, 0), dtype=np.int64)
        sets = perturbation_sets(self.projections, self.probes)
        out = np.empty((*home.shape, len(sets)), dtype=np.int64)
        for k, chosen in enumerate(sets):
            out[:, :, k] = home + step[:, :, list(chosen)].sum(axis=2)
        return out
