"""Nearest rows for rows with gaps, by the features that both rows have.

Each set of missing features of asking rows and of donors has a tree of its own, and the boxes of
all trees are searched at once: the number of Spark jobs does not depend on how many sets occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.operators.neighbours import search_leaves
from tabsmith.operators.space_tree import SpaceTree, cut_space, tree_size
from tabsmith.session import cut_lineage

VISITS = "x array<double>, leaf long, radius double"


@dataclass
class Forest:
    """Trees by the bits of the features that asking rows lack, then of those that donors lack.

    A tree is cut along the features that both have.  Its leaves count from ``first`` on.
    """

    dims: int
    trees: dict[int, dict[int, SpaceTree]]
    first: dict[int, dict[int, int]]
    rows: dict[int, int]

    def missing(self, x: np.ndarray) -> np.ndarray:
        return np.isnan(x) @ (1 << np.arange(self.dims))

    def starts(self, gaps: int) -> set[int]:
        """For each gap the donors with the most rows that can fill it."""
        able = ([d for d in self.trees[gaps] if not d >> i & 1] for i in range(self.dims) if gaps >> i & 1)
        return {max(some, key=lambda d: (self.rows[d], -d)) for some in able if some}

    def places(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(row, leaf)`` of each donor in every tree that it belongs to."""
        missing = self.missing(x)
        for d in np.unique(missing):
            own = np.flatnonzero(missing == d)
            for gaps, trees in self.trees.items():
                if d in trees:
                    yield own, self.first[gaps][d] + trees[d].leaves(x[own])

    def first_visits(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(row, leaf, radius)`` of one leaf in each tree to start from."""
        missing = self.missing(x)
        for gaps in np.unique(missing):
            own = np.flatnonzero(missing == gaps)
            for d in self.starts(gaps):
                yield own, self.first[gaps][d] + self.trees[gaps][d].leaves(x[own]), np.full(len(own), np.inf)

    def further_visits(self, x: np.ndarray, reach: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All other leaves that can hold a row nearer than ``reach``, which has a distance for each feature."""
        missing = self.missing(x)
        for gaps in np.unique(missing):
            own, starts = np.flatnonzero(missing == gaps), self.starts(gaps)
            for d, tree in self.trees[gaps].items():
                unit = (self.dims / (self.dims - int(gaps | d).bit_count())) ** 0.5
                fills = [i for i in range(self.dims) if (gaps & ~d) >> i & 1]
                radius = np.minimum(reach[own][:, fills].max(axis=1), tree.safe_radius(x[own], k) * unit * (1 + 1e-12))
                row, leaf = tree.within(x[own], radius / unit)
                if d in starts:
                    other = leaf != tree.leaves(x[own])[row]
                    row, leaf = row[other], leaf[other]
                yield own[row], self.first[gaps][d] + leaf, radius[row]


def _plant(points: DataFrame, dims: int) -> Forest:
    """Trees over a bounded sample of the rows of each set of missing features."""
    rows = {r["missing"]: r["count"] for r in points.groupBy("missing").count().collect()}
    sizes = {d: tree_size(n) for d, n in rows.items()}
    shares = {d: min(1.0, sizes[d][1] / n) for d, n in rows.items() if sizes[d][0]}
    samples: dict[int, list] = {d: [] for d in rows}
    for r in points.sampleBy("missing", shares, seed=7).select("missing", "x").collect() if shares else []:
        samples[r["missing"]].append(r["x"])
    forest, leaf, every = Forest(dims, {}, {}, rows), 0, 2**dims - 1
    for gaps in sorted(set(rows) - {0}):
        forest.trees[gaps], forest.first[gaps] = {}, {}
        for d in sorted(rows):
            if gaps & ~d and every & ~gaps & ~d:
                sample = np.array(samples[d], dtype=float).reshape(-1, dims)
                shared = [0 if (gaps | d) >> i & 1 else 1 for i in range(dims)]
                forest.trees[gaps][d] = cut_space(np.where(shared, sample, 0.0), sizes[d][0])
                forest.first[gaps][d] = leaf
                leaf += 2 ** (sizes[d][0] + 1)
    return forest


def _measure(forest: Forest, placed: DataFrame) -> None:
    ends = [end(F.col("x")[i]).cast("double") for end in (F.min, F.max) for i in range(forest.dims)]
    found = placed.groupBy("leaf").agg(F.count(F.lit(1)), *ends).toPandas().to_numpy(dtype=float)
    found = found[found[:, 0].argsort()]
    for gaps, trees in forest.trees.items():
        for d, tree in trees.items():
            first = forest.first[gaps][d]
            own = found[slice(*np.searchsorted(found[:, 0], [first, first + 2 ** (tree.depth + 1)]))]
            tree.fill([(int(r[0]) - first, int(r[1]), r[2:2 + forest.dims], r[2 + forest.dims:]) for r in own], forest.dims)


def nearest_donors(rows: DataFrame, dims: int, k: int) -> DataFrame:
    """``(x, at, found)``: for each row with gaps and gap ``at``, the ``k`` nearest rows that have this feature.

    ``rows`` are ``(cid, x)`` with null, never NaN, for a missing feature.  The distance is the Euclidean one over
    the features that both rows have, times ``sqrt(dims / their number)``; ties go to the smaller
    ``cid``.  ``found`` lists ``(dist, cid, v)``, nearest first, with the row's value ``v``.

    Each row first searches one leaf that it would fall into; the k-th distance found there tells
    which other leaves of all trees can hold a nearer one.
    """
    bits = sum((F.when(F.col("x")[i].isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(dims)), F.lit(0))
    # Of equal rows only the first ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("x").orderBy("cid"))
    kept = rows.withColumn("_n", copy).filter(F.col("_n") <= k).drop("_n").withColumn("missing", bits)
    points = kept.filter(F.col("missing") < 2**dims - 1).persist()
    context = rows.sparkSession.sparkContext
    forest = _plant(points, dims)
    shape = context.broadcast(forest)

    def place(batches):
        for batch in batches:
            for row, leaf in shape.value.places(np.stack(batch["x"].to_numpy())):
                yield batch.iloc[row].assign(leaf=leaf)

    cid = rows.schema["cid"].dataType.simpleString()
    placed = points.select("cid", "x").mapInPandas(place, f"cid {cid}, x array<double>, leaf long").persist()
    _measure(forest, placed)
    boxes = context.broadcast(forest)

    def visits(batches, further: bool):
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch["x"].to_numpy()[start:start + 1024]
                x = np.stack(part)
                if further:
                    reach = np.stack(batch["reach"].to_numpy()[start:start + 1024])
                    found = boxes.value.further_visits(x, reach, k)
                else:
                    found = boxes.value.first_visits(x)
                for row, leaf, radius in found:
                    yield pd.DataFrame({"x": part[row], "leaf": leaf, "radius": radius})

    asked = points.filter("missing > 0").select("x").distinct().persist()
    near = search_leaves(asked.mapInPandas(lambda b: visits(b, False), VISITS).persist(), placed, k, True).persist()
    listed = near.groupBy("x").agg(F.sort_array(F.collect_list(F.struct("dist", "cid", "y"))).alias("near"))

    def kth(i: int) -> Column:
        """The distance of the k-th of these rows that have feature ``i``."""
        return F.get(F.filter("near", lambda d: d["y"][i].isNotNull()), F.lit(k - 1))["dist"]

    reached = asked.join(listed, "x", "left").select("x", F.array(*[F.coalesce(r, F.lit(float("inf"))) for r in map(kth, range(dims))]).alias("reach"))
    more = search_leaves(reached.mapInPandas(lambda b: visits(b, True), VISITS).persist(), placed, k, True)

    cells = near.unionByName(more).select("x", "dist", "cid", F.posexplode("y").alias("at", "v"))
    cells = cells.filter(F.get("x", F.col("at")).isNull() & F.col("v").isNotNull())
    order = Window.partitionBy("x", "at").orderBy("dist", "cid")
    best = cells.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k)
    found = cut_lineage(best.groupBy("x", "at").agg(F.sort_array(F.collect_list(F.struct("dist", "cid", "v"))).alias("found")))
    for used in (points, placed, asked, near):
        used.unpersist()
    return found
