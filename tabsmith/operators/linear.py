"""Linear models from one pass of moments.

The *Gram* block reads the data twice (means, then centred cross-products)
and brings back a p x p matrix; every solve, penalty or eigen-decomposition
then happens on that small summary, so the cost in rows is two aggregates
whatever the model.  Predictions and attributions are plain column
expressions with the fitted numbers as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.columns import col


@dataclass
class Gram:
    n: int
    means: np.ndarray  # features then target (if any)
    cross: np.ndarray  # centred cross-products, same order
    names: list[str]


def gram(df: DataFrame, columns: list[str]) -> Gram:
    """Count, means and centred cross-products of ``columns`` (rows must be complete)."""
    xs = [col(c).cast("double") for c in columns]
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    n = first["n"]
    means = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(len(columns))])
    cs = [x - F.lit(float(m)) for x, m in zip(xs, means)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    r = df.agg(*[F.sum(cs[i] * cs[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cross = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        v = r[f"c{i}_{j}"] or 0.0
        cross[i, j] = cross[j, i] = v
    return Gram(n=n, means=means, cross=cross, names=list(columns))


def ridge_from_gram(g: Gram, penalty: float) -> tuple[float, np.ndarray]:
    """Coefficients minimising SSE + penalty * |beta|^2 with an unpenalised intercept.

    The last column of the Gram is the target."""
    p = len(g.names) - 1
    xtx = g.cross[:p, :p] + penalty * np.eye(p)
    xty = g.cross[:p, p]
    beta = np.linalg.solve(xtx, xty) if penalty > 0 else np.linalg.lstsq(xtx, xty, rcond=None)[0]
    intercept = g.means[p] - beta @ g.means[:p]
    return float(intercept), beta


def linear_expr(intercept: float, beta: np.ndarray, features: list[str]) -> Column:
    out = F.lit(float(intercept))
    for b, f in zip(beta, features):
        out = out + F.lit(float(b)) * col(f).cast("double")
    return out


def standardize_params(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each feature (std 0 or undefined becomes 1)."""
    r = df.agg(
        *[F.avg(col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    out = {}
    for i, f in enumerate(features):
        s = r[f"s_{i}"]
        out[f] = (r[f"m_{i}"] or 0.0, s if s else 1.0)
    return out


def standardized(df: DataFrame, params: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    return df.select(
        *[col(k) for k in keep],
        *[((col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, (m, s) in params.items()],
    )


def class_moments(df: DataFrame, cls: str, features: list[str]) -> list[dict]:
    """Per class: count, mean and population variance of each feature (k x p numbers)."""
    rows = df.groupBy(col(cls).alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.var_pop(col(f).cast("double")).alias(f"v_{i}") for i, f in enumerate(features)],
    ).collect()
    return sorted(
        (
            {
                "cls": r["_c"],
                "n": r["_n"],
                "mean": [r[f"m_{i}"] for i in range(len(features))],
                "var": [r[f"v_{i}"] or 0.0 for i in range(len(features))],
            }
            for r in rows
        ),
        key=lambda d: d["cls"],
    )


def nearest_centroid_expr(stats: list[dict], features: list[str]) -> Column:
    """Class of the nearest class mean; ties go to the smaller class (classes sorted)."""
    dists = []
    for s in stats:
        d = F.lit(0.0)
        for m, f in zip(s["mean"], features):
            d = d + (col(f).cast("double") - F.lit(m)) ** 2
        dists.append(F.struct(d.alias("d"), F.lit(s["cls"]).alias("c")))
    return F.array_min(F.array(*dists))["c"]


def gaussian_nb_exprs(stats: list[dict], features: list[str], smoothing: float) -> tuple[Column, dict]:
    """Joint log-likelihood column per class and the argmax class expression."""
    total = sum(s["n"] for s in stats)
    jll = {}
    for s in stats:
        expr = F.lit(float(np.log(s["n"] / total)))
        for m, v, f in zip(s["mean"], s["var"], features):
            var = v + smoothing
            expr = expr - F.lit(0.5 * float(np.log(2 * np.pi * var))) - (col(f).cast("double") - F.lit(m)) ** 2 / F.lit(2 * var)
        jll[s["cls"]] = expr
    best = F.array_max(F.array(*[F.struct(e.alias("j"), F.lit(c).alias("c")) for c, e in jll.items()]))
    return best, jll


def pca(g: Gram, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Leading ``k`` eigenvectors of the covariance (largest loading made positive) and
    the share of variance each explains."""
    cov = g.cross / max(g.n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :k].copy()
    for j in range(k):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    explained = vals[:k] / vals.sum() if vals.sum() > 0 else np.zeros(k)
    return comps, explained


def class_grams(df: DataFrame, cls: str, features: list[str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Per class: count, mean and centred cross-products of ``features``.

    Two grouped aggregates; the second centres each row by its class mean, looked up
    from a literal map (classes are few, so the map is a handful of numbers).  Returns
    ``(classes, counts[k], means[k, p], cross[k, p, p])`` with classes sorted.
    """
    stats = class_moments(df, cls, features)
    classes = [s["cls"] for s in stats]
    counts = np.array([s["n"] for s in stats], dtype=float)
    means = np.array([[m if m is not None else 0.0 for m in s["mean"]] for s in stats])
    p = len(features)
    lookup = F.create_map(*[x for c, m in zip(classes, means) for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in m]))])
    mu = F.element_at(lookup, col(cls))
    cs = [col(f).cast("double") - mu[i] for i, f in enumerate(features)]
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    rows = df.groupBy(col(cls).alias("_c")).agg(*[F.sum(cs[i] * cs[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()
    cross = np.zeros((len(classes), p, p))
    index = {c: k for k, c in enumerate(classes)}
    for r in rows:
        k = index[r["_c"]]
        for i, j in pairs:
            v = r[f"c{i}_{j}"] or 0.0
            cross[k, i, j] = cross[k, j, i] = v
    return classes, counts, means, cross


def discriminant_scores(
    classes: list, counts: np.ndarray, means: np.ndarray, covs: np.ndarray, features: list[str]
) -> dict:
    """Gaussian log-likelihood plus log prior of each class as a column expression.

    ``covs`` holds one covariance per class (equal matrices give linear discriminant
    analysis, separate ones quadratic).  Each covariance is inverted once through its
    eigen-decomposition; the score is ``log prior - log|S|/2 - |W'(x - mean)|^2 / 2``
    with ``W = U / sqrt(eigenvalues)``, so a row costs p linear forms per class.
    """
    priors = counts / counts.sum()
    xs = [col(f).cast("double") for f in features]
    out = {}
    for c, prior, mu, cov in zip(classes, priors, means, covs):
        vals, vecs = np.linalg.eigh(cov)
        w = vecs / np.sqrt(vals)
        expr = F.lit(float(np.log(prior) - 0.5 * np.sum(np.log(vals))))
        for k in range(len(features)):
            z = F.lit(float(-(mu @ w[:, k])))
            for x, wk in zip(xs, w[:, k]):
                if wk != 0.0:
                    z = z + F.lit(float(wk)) * x
            expr = expr - F.lit(0.5) * z * z
        out[c] = expr
    return out
