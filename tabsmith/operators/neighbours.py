"""Exact nearest-neighbour joins, and connected components.

Nearest neighbours are searched in the boxes of a tree over all features.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col
from tabsmith.operators.space_tree import measure_boxes, sampled_tree

VISITS_PER_TASK = 8192
POINTS_PER_TASK = 16384


def _vectors(df: DataFrame, key: str, name: str, features: list[str]) -> DataFrame:
    """``(name, x)`` of the rows with a number in every feature."""
    x = [col(f).cast("double").alias(f"_{i}") for i, f in enumerate(features)]
    complete = df.select(col(key).alias(name), *x).dropna(subset=[f"_{i}" for i in range(len(x))])
    return complete.select(name, F.array(*[F.col(f"_{i}") + F.lit(0.0) for i in range(len(x))]).alias("x"))


def nearest_in_block(x: np.ndarray, radius: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int, weight: float = 1.0):
    """``(row of x, row of y, distance)`` of up to ``k`` nearest ``y`` within each radius; ties to smaller ids.

    ``weight`` multiplies squared distances.
    """
    order = np.argsort(ids, kind="stable")
    y = y[order]
    for start in range(0, len(x), 256):
        part = x[start:start + 256]
        total = np.zeros((len(part), len(y)))
        for f in range(x.shape[1]):
            total += (part[:, f, None] - y[None, :, f]) ** 2
        dist = np.sqrt(weight * total)
        limit = radius[start:start + 256]
        if len(y) > k:
            limit = np.minimum(limit, np.partition(dist, k - 1, axis=1)[:, k - 1])
        row, at = np.nonzero(dist <= limit[:, None])
        found = dist[row, at]
        by_distance = np.lexsort((at, found, row))
        row, at, found = row[by_distance], at[by_distance], found[by_distance]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[keep] + start, order[at[keep]], found[keep]


def search_leaves(visits: DataFrame, points: DataFrame, k: int, with_points: bool = False) -> DataFrame:
    """``(x, cid, dist)``: the ``k`` nearest points of each visited leaf within the visit's radius.

    ``with_points`` adds the point itself as ``y``.  A missing feature is null, and all points of a
    leaf lack the same ones; distances over fewer features are scaled up to all of them.

    A crowded leaf is dealt into parts of points and slices of visits, so that no task holds
    more than one of each.
    """
    share = visits.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / VISITS_PER_TASK).alias("slices")).join(
        points.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / POINTS_PER_TASK).alias("parts")), "leaf"
    )
    left = visits.join(F.broadcast(share), "leaf").select(
        "x", "radius", "leaf", F.pmod(F.xxhash64("x"), "slices").alias("slice"),
        F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"),
    )
    right = points.join(F.broadcast(share), "leaf").select(
        "cid", "x", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
        (F.pmod(F.xxhash64("cid"), "parts") + 1).alias("part"),
    )

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or held.empty:
            return pd.DataFrame({name: [] for name in names})
        x, y = np.stack(wanted["x"].to_numpy()), np.stack(held["x"].to_numpy())
        radius, ids = wanted["radius"].to_numpy(), held["cid"].to_numpy()
        gaps, blocks = np.isnan(x), []
        for gap in np.unique(gaps, axis=0):
            own, shared = np.flatnonzero((gaps == gap).all(axis=1)), ~gap & ~np.isnan(y[0])
            found = nearest_in_block(x[own][:, shared], radius[own], y[:, shared], ids, k, x.shape[1] / shared.sum())
            blocks += [(own[row], at, dist) for row, at, dist in found]
        row, at, dist = (np.concatenate(column) for column in zip(*blocks))
        out = pd.DataFrame({"x": wanted["x"].to_numpy()[row], "cid": ids[at], "dist": dist})
        return out.assign(y=held["x"].to_numpy()[at]) if with_points else out

    keys = ["leaf", "slice", "part"]
    schema = f"x array<double>, cid {points.schema['cid'].dataType.simpleString()}, dist double" + ", y array<double>" * with_points
    names = ["x", "cid", "dist", "y"][:3 + with_points]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)


def knn(queries: DataFrame, candidates: DataFrame, qid: str, cid: str, features: list[str], k: int,
        exclude_self: bool = False) -> DataFrame:
    """``(qid, cid, dist, rank)`` of the k nearest candidates of every query, exactly.

    ``features`` must already be on a common scale; with ``exclude_self`` a candidate with the
    query's id is skipped (for neighbours within one table).  Ties in distance go to the smaller
    candidate id.  Rows with a null or NaN feature take no part; with fewer than k candidates a
    query gets all of them, with none no row.

    Equal queries are searched once, and of equal candidates only the first ids can be among the
    nearest, so copies cost nothing.  Each query first searches the leaf of the tree that it falls
    into; the k-th distance found there tells which other leaves can hold a nearer one.
    """
    found = k + 1 if exclude_self else k
    first = Window.partitionBy("x").orderBy("cid")
    points = _vectors(candidates, cid, "cid", features).withColumn("_n", F.row_number().over(first)).filter(
        F.col("_n") <= found).drop("_n").persist()
    asked = _vectors(queries, qid, "qid", features)
    dims = len(features)
    tree = sampled_tree(points, "x", dims, points.count())

    @F.pandas_udf("long")
    def leaf_of(x: pd.Series) -> pd.Series:
        return pd.Series(tree_shape.value.leaves(np.stack(x.to_numpy())) if len(x) else [], dtype="int64")

    context = queries.sparkSession.sparkContext
    tree_shape = context.broadcast(tree)
    placed = points.withColumn("leaf", leaf_of("x")).persist()
    measure_boxes(tree, placed, "x", dims)
    boxes = context.broadcast(tree)

    everywhere = F.lit(float("inf"))
    own = asked.select("x").distinct().select("x", leaf_of("x").alias("leaf"), everywhere.alias("radius")).persist()
    near = search_leaves(own, placed, found).persist()
    by_distance = Window.partitionBy("x").orderBy("dist", "cid")
    reach = near.withColumn("_n", F.row_number().over(by_distance)).filter(F.col("_n") == found).select(
        "x", F.col("dist").alias("radius"))

    def other_leaves(batches):
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                x = np.stack(part["x"].to_numpy())
                known = part["radius"].fillna(np.inf).to_numpy(dtype=float)
                radius = np.minimum(known, boxes.value.safe_radius(x, found))
                row, leaf = boxes.value.within(x, radius)
                other = leaf != part["leaf"].to_numpy()[row]
                row, leaf = row[other], leaf[other]
                yield pd.DataFrame({"x": part["x"].to_numpy()[row], "leaf": leaf, "radius": radius[row]})

    further = own.drop("radius").join(reach, "x", "left").mapInPandas(other_leaves, "x array<double>, leaf long, radius double").persist()
    nearest = near.unionByName(search_leaves(further, placed, found)).withColumn(
        "_n", F.row_number().over(by_distance)).filter(F.col("_n") <= found).groupBy("x").agg(
        F.sort_array(F.collect_list(F.struct("dist", "cid"))).alias("found"))
    answers = asked.join(nearest, "x")
    listed = F.filter("found", lambda c: c["cid"] != F.col("qid")) if exclude_self else F.col("found")
    return answers.select("qid", F.posexplode(F.slice(listed, 1, k)).alias("_at", "_c")).select(
        "qid", "_c.cid", "_c.dist", (F.col("_at") + 1).alias("rank"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: smallest vertex id reachable, by min-label propagation with
    pointer jumping.  ``edges`` are ``(src, dst)`` pairs (both directions are used)."""
    from tabsmith.session import cut_lineage

    e = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().cache()
    labels = cut_lineage(vertices.select(F.col("id"), F.col("id").alias("label")))
    while True:
        proposed = e.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("nl")
        )
        new = labels.join(proposed, "id", "left").select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jumping: adopt the label of your label.
        jumped = new.join(new.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left").select(
            "id", F.least("label", F.coalesce("ll", "label")).alias("label")
        )
        # The jump joins the round's labels with themselves, so the plan would double
        # every round; a checkpoint per round keeps it one round long.
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels, ["id", "label"], "left_anti").limit(1).count()
        labels = jumped
        if not changed:
            return labels.withColumnRenamed("label", "component")
