import numpy as np
import pytest
from pyspark.sql import functions as F
from tabsmith.operators.forest import kernel_boundary_scores
from tabsmith.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("held", [50, 1_000_000])
def test_quantiles_equal_numpy_however_often_they_narrow(spark, held):
    rng = np.random.default_rng(3)
    smooth = rng.lognormal(size=30_000)
    # A third of the rows share one value, which lies at one of the wanted ranks.
    tied = np.where(rng.random(30_000) < 0.34, 1.0, rng.normal(size=30_000))
    df = spark.createDataFrame([(float(a), float(b), None) for a, b in zip(smooth, tied)], "a double, b double, nothing double").cache()
    got = exact_quantiles(df, {c: F.col(c) for c in df.columns}, SHARES, held_values=held)
    assert got["a"] == pytest.approx(list(np.quantile(smooth, SHARES)), rel=1e-9)
    assert got["b"] == pytest.approx(list(np.quantile(tied, SHARES)), rel=1e-9)
    assert got["nothing"] is None


def test_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([], "a double")
    assert exact_quantiles(empty, {"a": F.col("a")}, [0.5]) == {"a": None}
    assert exact_quantiles(empty, {}, [0.5]) == {}


def brute_silhouette(x, labels):
    scores = []
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == other].mean() for other in set(labels) if other != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_kernel_boundary_is_near_the_mean_similarity_to_all_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 2))
    x[0] = 9.0
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, x double, y double")
    got = {r["id"]: r["score"] for r in kernel_boundary_scores(df, "id", ["x", "y"]).collect()}
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    exact = 1 - np.exp(-0.5 * ((z[:, None] - z[None]) ** 2).sum(axis=2)).mean(axis=1)
    assert max(abs(got[i] - exact[i]) for i in range(600)) < 0.08
    assert max(got, key=got.get) == 0
