"""Model jobs with exact answers: least squares, attributions, centroids, naive Bayes,
principal components and nearest neighbours, with reference SQL."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import col, conform
from tabsmith.operators import evaluation as ev
from tabsmith.operators import linear as lin
from tabsmith.operators.importance import complete_rows
from tabsmith.operators.neighbours import knn
from tabsmith.sources.tables import read_table

_U = "(('0x' || substr(md5('42:' || {id}::VARCHAR), 1, 8))::UBIGINT / 4294967296.0)"

# ------------------------------------------------------------------ linear fits

FIT_FEATURES = ["area_m2", "rooms", "floor", "year_built"]
LINEAR_FITS_COLUMNS = "model string, term string, coefficient double"


def _fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lst = ev.random_split(read_table(spark, data_dir, "listings"), "listing_id")
    return complete_rows(lst.filter(F.col("split") == "train"), ["price", *FIT_FEATURES])


def fit_linear_family(train: DataFrame, features: list[str], target: str) -> dict[str, tuple[float, np.ndarray]]:
    """Least squares, ridge (penalty 1) and the Gaussian GLM with penalty 0.1 n, from one Gram."""
    g = lin.gram(train, [*features, target])
    return {
        "linear": lin.ridge_from_gram(g, 0.0),
        "ridge": lin.ridge_from_gram(g, 1.0),
        "glm_gaussian_l2": lin.ridge_from_gram(g, 0.1 * g.n),
    }


def linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of price on listing features for three linear models, on the training split."""
    fits = fit_linear_family(_fit_rows(spark, data_dir), FIT_FEATURES, "price")
    rows = []
    for model, (b0, beta) in fits.items():
        rows.append((model, "intercept", float(b0)))
        rows += [(model, f, float(b)) for f, b in zip(FIT_FEATURES, beta)]
    return spark.createDataFrame(rows, LINEAR_FITS_COLUMNS)


LINEAR_ATTRIBUTIONS_COLUMNS = "listing_id bigint, feature string, value double, phi double, base_value double"


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the least-squares price model for every held-out listing."""
    train = _fit_rows(spark, data_dir)
    g = lin.gram(train, [*FIT_FEATURES, "price"])
    b0, beta = lin.ridge_from_gram(g, 0.0)
    means = g.means[: len(FIT_FEATURES)]
    base = float(b0 + beta @ means)
    lst = ev.random_split(read_table(spark, data_dir, "listings"), "listing_id")
    test = complete_rows(lst.filter(F.col("split") == "test"), FIT_FEATURES)
    items = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                col(f).cast("double").alias("value"),
                (F.lit(float(b)) * (col(f).cast("double") - F.lit(float(m)))).alias("phi"),
            )
            for f, b, m in zip(FIT_FEATURES, beta, means)
        ]
    )
    out = test.select("listing_id", F.explode(items).alias("a")).select("listing_id", "a.*", F.lit(base).alias("base_value"))
    return conform(out, LINEAR_ATTRIBUTIONS_COLUMNS)


# ---------------------------------------------------- centroids and naive Bayes

CHURN_FEATURES = ["tenure_months", "support_calls", "monthly_fee", "rating"]


def _churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = read_table(spark, data_dir, "accounts")
    split = ev.stratified_split(acc.select("account_id", "churned"), "account_id", "churned").select("account_id", "split")
    return complete_rows(acc.join(split, "account_id"), ["churned", *CHURN_FEATURES])


NEAREST_CENTROID_NB_COLUMNS = "account_id bigint, centroid_pred string, nb_pred string, nb_prob_yes double"


def nearest_centroid_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out churn predictions by nearest class mean and by Gaussian naive Bayes."""
    data = _churn_split(spark, data_dir).cache()
    train = data.filter(F.col("split") == "train")
    stats = lin.class_moments(train, "churned", CHURN_FEATURES)
    overall = train.agg(*[F.var_pop(col(f).cast("double")).alias(f) for f in CHURN_FEATURES]).first()
    smoothing = 1e-9 * max((overall[f] or 0.0) for f in CHURN_FEATURES)
    best, jll = lin.gaussian_nb_exprs(stats, CHURN_FEATURES, smoothing)
    classes = list(jll)
    top = F.greatest(*jll.values()) if len(classes) > 1 else list(jll.values())[0]
    denom = F.lit(0.0)
    for e in jll.values():
        denom = denom + F.exp(e - top)
    prob_yes = F.exp(jll["yes"] - top) / denom if "yes" in jll else F.lit(0.0)
    test = data.filter(F.col("split") == "test")
    out = test.select(
        "account_id",
        lin.nearest_centroid_expr(stats, CHURN_FEATURES).alias("centroid_pred"),
        best["c"].alias("nb_pred"),
        prob_yes.alias("nb_prob_yes"),
    )
    return conform(out, NEAREST_CENTROID_NB_COLUMNS)


# ---------------------------------------------------------------------- PCA

PCA_FEATURES = ["lat", "lon", "area_m2", "rooms"]
PCA_COLUMNS = "listing_id bigint, pc1 double, pc2 double, explained_1 double, explained_2 double"


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading principal components of standardised listing features for every complete row."""
    lst = complete_rows(read_table(spark, data_dir, "listings"), PCA_FEATURES)
    params = lin.standardize_params(lst, PCA_FEATURES)
    z = lin.standardized(lst, params, ["listing_id"]).cache()
    g = lin.gram(z, PCA_FEATURES)
    comps, explained = lin.pca(g, 2)
    pcs = []
    for j in range(2):
        e = F.lit(0.0)
        for i, f in enumerate(PCA_FEATURES):
            e = e + F.lit(float(comps[i, j])) * (col(f) - F.lit(float(g.means[i])))
        pcs.append(e.alias(f"pc{j + 1}"))
    out = z.select("listing_id", *pcs, F.lit(float(explained[0])).alias("explained_1"), F.lit(float(explained[1])).alias("explained_2"))
    return conform(out, PCA_COLUMNS)


# ---------------------------------------------------------------- neighbours

KNN_FEATURES = ["area_m2", "rooms", "lat", "lon"]
KNN_PREDICT_COLUMNS = "listing_id bigint, prediction double, n_neighbours int"

KNN_PREDICT_SQL = f"""
WITH d AS (SELECT *, {_U.format(id='listing_id')} < 0.2 AS is_test FROM listings
           WHERE price IS NOT NULL AND area_m2 IS NOT NULL AND rooms IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
s AS (SELECT avg(area_m2) ma, stddev_pop(area_m2) sa, avg(rooms) mr, stddev_pop(rooms) sr, avg(lat) mt, stddev_pop(lat) st,
             avg(lon) mo, stddev_pop(lon) so FROM d WHERE NOT is_test),
z AS (SELECT listing_id, is_test, price, (area_m2 - ma) / sa AS a, (rooms - mr) / sr AS r, (lat - mt) / st AS t, (lon - mo) / so AS o FROM d, s),
p AS (SELECT q.listing_id AS qid, c.listing_id AS cid, c.price,
             sqrt((q.a - c.a) ^ 2 + (q.r - c.r) ^ 2 + (q.t - c.t) ^ 2 + (q.o - c.o) ^ 2) AS dist
      FROM z q JOIN z c ON q.is_test AND NOT c.is_test)
SELECT qid AS listing_id, avg(price) AS prediction, count(*)::INTEGER AS n_neighbours
FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, cid) AS rk FROM p) WHERE rk <= 5 GROUP BY qid
"""


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of each held-out listing as the mean over its 5 nearest training listings."""
    lst = ev.random_split(complete_rows(read_table(spark, data_dir, "listings"), ["price", *KNN_FEATURES]), "listing_id")
    train = lst.filter(F.col("split") == "train")
    params = lin.standardize_params(train, KNN_FEATURES)
    ztrain = lin.standardized(train, params, ["listing_id", "price"]).cache()
    ztest = lin.standardized(lst.filter(F.col("split") == "test"), params, ["listing_id"])
    nb = knn(ztest, ztrain, "listing_id", "listing_id", KNN_FEATURES, 5)
    prices = ztrain.select(F.col("listing_id").alias("cid"), "price")
    out = nb.join(prices, "cid").groupBy(F.col("qid").alias("listing_id")).agg(
        F.avg("price").alias("prediction"), F.count(F.lit(1)).alias("n_neighbours")
    )
    return conform(out, KNN_PREDICT_COLUMNS)


KNN_CLASSIFY_COLUMNS = "account_id bigint, prediction string, share_yes double"

KNN_CLASSIFY_SQL = f"""
WITH b AS (SELECT *, {_U.format(id='account_id')} AS u FROM accounts WHERE churned IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY churned ORDER BY u, account_id) AS rk, count(*) OVER (PARTITION BY churned) AS nc FROM b),
d AS (SELECT *, rk <= ceil(0.2 * nc) AS is_test FROM r
      WHERE tenure_months IS NOT NULL AND support_calls IS NOT NULL AND monthly_fee IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT avg(tenure_months) m1, stddev_pop(tenure_months) s1, avg(support_calls) m2, stddev_pop(support_calls) s2,
             avg(monthly_fee) m3, stddev_pop(monthly_fee) s3, avg(rating) m4, stddev_pop(rating) s4 FROM d WHERE NOT is_test),
z AS (SELECT account_id, is_test, churned, (tenure_months - m1) / s1 AS f1, (support_calls - m2) / s2 AS f2,
             (monthly_fee - m3) / s3 AS f3, (rating - m4) / s4 AS f4 FROM d, s),
p AS (SELECT q.account_id AS qid, c.account_id AS cid, c.churned,
             sqrt((q.f1 - c.f1) ^ 2 + (q.f2 - c.f2) ^ 2 + (q.f3 - c.f3) ^ 2 + (q.f4 - c.f4) ^ 2) AS dist
      FROM z q JOIN z c ON q.is_test AND NOT c.is_test),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, cid) AS k FROM p) WHERE k <= 5),
v AS (SELECT qid, churned, count(*) AS n FROM nb GROUP BY ALL)
SELECT qid AS account_id,
       (SELECT churned FROM v v2 WHERE v2.qid = v.qid ORDER BY n DESC, churned ASC LIMIT 1) AS prediction,
       coalesce(sum(n) FILTER (WHERE churned = 'yes'), 0) / sum(n) AS share_yes
FROM v GROUP BY qid
"""


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn class of each held-out account by majority vote of its 5 nearest training accounts."""
    data = _churn_split(spark, data_dir)
    train = data.filter(F.col("split") == "train")
    params = lin.standardize_params(train, CHURN_FEATURES)
    ztrain = lin.standardized(train, params, ["account_id", "churned"]).cache()
    ztest = lin.standardized(data.filter(F.col("split") == "test"), params, ["account_id"])
    nb = knn(ztest, ztrain, "account_id", "account_id", CHURN_FEATURES, 5)
    votes = nb.join(ztrain.select(F.col("account_id").alias("cid"), "churned"), "cid").groupBy("qid", "churned").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = votes.groupBy(F.col("qid").alias("account_id")).agg(
        F.min_by("churned", F.struct(-F.col("n"), F.col("churned"))).alias("prediction"),
        (F.sum(F.when(F.col("churned") == "yes", F.col("n")).otherwise(0)) / F.sum("n")).alias("share_yes"),
    )
    return conform(out, KNN_CLASSIFY_COLUMNS)
