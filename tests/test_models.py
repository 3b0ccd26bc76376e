import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tabsmith.operators import evaluation as ev
from tabsmith.plans import models as jobs


def _train_matrix(spark, folder):
    lst = ev.random_split(spark.read.parquet(f"{folder}/listings.parquet"), "listing_id")
    rows = lst.filter("split = 'train'").dropna(subset=["price", *jobs.FIT_FEATURES]).select(*jobs.FIT_FEATURES, "price").toPandas()
    return rows[jobs.FIT_FEATURES].to_numpy(float), rows["price"].to_numpy(float)


def test_linear_fits_equal_numpy(spark, sf001):
    x, y = _train_matrix(spark, sf001)
    fits = {(r["model"], r["term"]): r["coefficient"] for r in jobs.linear_fits(spark, sf001).collect()}
    xc, yc = x - x.mean(0), y - y.mean()
    for model, pen in [("linear", 0.0), ("ridge", 1.0), ("glm_gaussian_l2", 0.1 * len(y))]:
        beta = np.linalg.solve(xc.T @ xc + pen * np.eye(x.shape[1]), xc.T @ yc)
        for f, b in zip(jobs.FIT_FEATURES, beta):
            assert fits[(model, f)] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert fits[(model, "intercept")] == pytest.approx(y.mean() - beta @ x.mean(0), rel=1e-6)


def test_attributions_add_up(spark, sf001):
    att = jobs.linear_attributions(spark, sf001)
    fits = {r["term"]: r["coefficient"] for r in jobs.linear_fits(spark, sf001).filter("model = 'linear'").collect()}
    per_row = att.groupBy("listing_id").agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"),
                                            *[F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f) for f in jobs.FIT_FEATURES]).collect()
    assert per_row
    for r in per_row:
        pred = fits["intercept"] + sum(fits[f] * r[f] for f in jobs.FIT_FEATURES)
        assert r["b"] + r["s"] == pytest.approx(pred, rel=1e-6)


def test_pca_uncorrelated_and_explained(spark, sf001):
    rows = jobs.pca_projection(spark, sf001).toPandas()
    assert abs(np.corrcoef(rows["pc1"], rows["pc2"])[0, 1]) < 1e-6
    assert 0 < rows["explained_2"].iloc[0] <= rows["explained_1"].iloc[0] <= 1


def test_nearest_centroid_nb_equals_numpy(spark, sf001):
    data = jobs._churn_split(spark, sf001).toPandas()
    tr, te = data[data.split == "train"], data[data.split == "test"]
    feats = jobs.CHURN_FEATURES
    classes = sorted(tr.churned.unique())
    means = {c: tr[tr.churned == c][feats].to_numpy(float).mean(0) for c in classes}
    eps = 1e-9 * tr[feats].to_numpy(float).var(0).max()
    var = {c: tr[tr.churned == c][feats].to_numpy(float).var(0) + eps for c in classes}
    prior = {c: (tr.churned == c).mean() for c in classes}
    got = {r["account_id"]: r for r in jobs.nearest_centroid_nb(spark, sf001).collect()}
    for _, row in te.iterrows():
        x = row[feats].to_numpy(float)
        cen = min(classes, key=lambda c: (np.sum((x - means[c]) ** 2), c))
        jll = {c: np.log(prior[c]) - 0.5 * np.sum(np.log(2 * np.pi * var[c])) - np.sum((x - means[c]) ** 2 / (2 * var[c])) for c in classes}
        best = max(classes, key=lambda c: jll[c])
        p_yes = np.exp(jll["yes"] - max(jll.values())) / sum(np.exp(v - max(jll.values())) for v in jll.values())
        g = got[row.account_id]
        assert g["centroid_pred"] == cen and g["nb_pred"] == best
        assert g["nb_prob_yes"] == pytest.approx(p_yes, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("job, sql", [(jobs.knn_predict, jobs.KNN_PREDICT_SQL), (jobs.knn_classify, jobs.KNN_CLASSIFY_SQL)])
def test_knn_matches_brute_force(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_knn_on_odd_rows(spark, odd):
    assert_matches_sql(jobs.knn_classify(spark, odd), jobs.KNN_CLASSIFY_SQL, odd)


def _gaussian_log_posteriors(x, means, covs, priors):
    """Brute-force class log scores: log prior + log N(x; mean, cov), up to a shared constant."""
    out = []
    for mu, cov, prior in zip(means, covs, priors):
        d = x - mu
        inv = np.linalg.inv(cov)
        out.append(np.log(prior) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, inv, d))
    return np.stack(out, axis=1)
