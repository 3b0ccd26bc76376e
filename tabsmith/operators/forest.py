"""Isolation forest, robust covariance and kernel boundary detectors.

Isolation forest: each tree needs only ``sample_size`` rows.  A row joins
tree t's sample when a seeded hash of (row id, t) falls below a small rate,
so the shuffle moves about 1.5 x sample_size rows per tree whatever n is; the
smallest hashes per tree make the sample exact in size.  Trees are grown per
group with ``applyInPandas``, flattened to node arrays (bounded by trees x
(2 x sample_size - 1) nodes), broadcast, and every row is scored once in
Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col
from tabsmith.operators import linear as lin
from tabsmith.operators.quantiles import exact_quantile

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx, depth):
        i = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return i
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return i
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        feat[i], thr[i] = f, t
        mask = sub[:, f] < t
        left[i] = node(idx[mask], depth + 1)
        right[i] = node(idx[~mask], depth + 1)
        return i

    node(np.arange(len(x)), 0)
    return feat, thr, left, right, size


def isolation_trees(df: DataFrame, key: str, features: list[str], trees: int = 100, sample_size: int = 256, seed: int = 42) -> tuple[list[dict], int]:
    """Grow ``trees`` isolation trees on hashed samples of ``sample_size`` rows."""
    n = df.count()
    size = min(sample_size, n)
    rate = min(1.0, 1.5 * size / max(n, 1) + 1e-9)
    keys = [F.xxhash64(col(key), F.lit(seed), F.lit(t)) for t in range(trees)]
    u = [(F.abs(k) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0) for k in keys]
    member = F.array(*[F.when(u[t] < F.lit(rate), F.struct(F.lit(t).alias("tree"), u[t].alias("h"))) for t in range(trees)])
    picked = df.select(*[col(f).cast("double").alias(f) for f in features], F.explode(F.array_compact(member)).alias("m")).select(
        "m.tree", "m.h", *features
    )
    w = Window.partitionBy("tree").orderBy("h")
    sample = picked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size).drop("_r", "h")
    max_depth = int(math.ceil(math.log2(max(size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + t)
        feat, thr, left, right, sz = _grow(pdf[features].to_numpy(dtype=float), rng, max_depth)
        return pd.DataFrame({"tree": t, "node": np.arange(len(feat)), "feature": feat, "threshold": thr,
                             "left": left, "right": right, "size": sz})

    nodes = sample.groupBy("tree").applyInPandas(
        grow, "tree int, node int, feature int, threshold double, left int, right int, size int"
    ).toPandas()
    out = []
    for t, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        out.append({k: g[k].to_numpy() for k in ("feature", "threshold", "left", "right", "size")})
    return out, size


def isolation_scores(df: DataFrame, key: str, features: list[str], trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """``(key, score)`` with score = 2^(-mean path length / c(sample size)); higher is more anomalous."""
    forest, size = isolation_trees(df, key, features, trees, sample_size, seed)
    bc = df.sparkSession.sparkContext.broadcast(forest)
    c_n = average_path(size)

    def score(batches):
        fr = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            depth_sum = np.zeros(len(x))
            for tr in fr:
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = tr["feature"][node] >= 0
                while active.any():
                    idx = np.where(active)[0]
                    f = tr["feature"][node[idx]]
                    go_left = x[idx, f] < tr["threshold"][node[idx]]
                    node[idx] = np.where(go_left, tr["left"][node[idx]], tr["right"][node[idx]])
                    depth[idx] += 1
                    active = tr["feature"][node] >= 0
                leaf_size = tr["size"][node]
                depth_sum += depth + np.array([average_path(s) for s in leaf_size])
            mean_depth = depth_sum / len(fr)
            yield pd.DataFrame({key: pdf[key], "score": np.power(2.0, -mean_depth / c_n)})

    return df.select(col(key), *[col(f).cast("double").alias(f) for f in features]).mapInPandas(score, f"{key} long, score double")


def robust_distances(df: DataFrame, key: str, features: list[str], steps: int = 10, support: float = 0.5) -> DataFrame:
    """``(key, score)``: Mahalanobis distance under a covariance re-fitted on the closest
    ``support`` share of rows (concentration steps; each step is one Gram aggregate)."""
    data = df.select(col(key), *[col(f).cast("double").alias(f) for f in features]).cache()
    subset = data
    prev = None
    for _ in range(steps):
        g = lin.gram(subset, features)
        cov = g.cross / max(g.n - 1, 1) + 1e-9 * np.eye(len(features))
        inv = np.linalg.inv(cov)
        d2 = F.lit(0.0)
        for i, a in enumerate(features):
            for j, b in enumerate(features):
                if inv[i, j] != 0:
                    d2 = d2 + F.lit(float(inv[i, j])) * (col(a) - F.lit(float(g.means[i]))) * (col(b) - F.lit(float(g.means[j])))
        scored = data.withColumn("score", F.sqrt(F.greatest(d2, F.lit(0.0))))
        cut = exact_quantile(scored, "score", support)
        if prev is not None and abs(cut - prev) <= 1e-9 * max(abs(prev), 1.0):
            break
        prev = cut
        subset = scored.filter(F.col("score") <= F.lit(cut)).drop("score")
    return scored.select(key, "score")


def kernel_boundary_scores(df: DataFrame, key: str, features: list[str], waves: int = 2048, seed: int = 42) -> DataFrame:
    """``(key, score)``: one minus the mean RBF similarity (gamma = 1/p) of a row to all rows;
    large outside the data's support.

    The kernel is written as a product of ``waves`` random cosine features, so the mean over
    all rows is one vector of that length, summed per partition.
    """
    z = lin.standardized(df, lin.standardize_params(df, features), [key]).cache()
    rng = np.random.default_rng(seed)
    slopes = rng.normal(scale=math.sqrt(2.0 / len(features)), size=(len(features), waves))
    shifts = rng.uniform(0, 2 * math.pi, waves)

    def cosines(pdf):
        x = pdf[features].to_numpy(dtype=float)
        for s in range(0, len(x), 1024):
            yield np.cos(x[s:s + 1024] @ slopes + shifts)

    def add_up(batches):
        total, n = np.zeros(waves), 0
        for pdf in batches:
            total += sum((c.sum(axis=0) for c in cosines(pdf)), np.zeros(waves))
            n += len(pdf)
        yield pd.DataFrame({"wave": np.arange(waves), "total": total, "n": n})

    sums = z.mapInPandas(add_up, "wave int, total double, n long").groupBy("wave").agg(F.sum("total").alias("t"), F.sum("n").alias("n"))
    means = np.array([r["t"] / max(r["n"], 1) for r in sums.orderBy("wave").collect()])

    def score(batches):
        for pdf in batches:
            near = [2.0 * (c @ means) / waves for c in cosines(pdf)]
            yield pd.DataFrame({key: pdf[key], "score": 1.0 - np.concatenate(near) if near else np.zeros(0)})

    return z.mapInPandas(score, f"{key} long, score double")
