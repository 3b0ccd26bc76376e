"""Feature importance and selection.

Correlation, F and mutual-information scores are one aggregate each over the
complete rows; the forest score is an MLlib random forest; selection combines
them by votes.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col
from tabsmith.operators.quantiles import exact_quantiles

INF = float("inf")


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull()
    return df.filter(cond)


def correlation_scores(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """``(feature, correlation, f_score, rank)``: |r| with the target and r^2/(1-r^2)(n-2)."""
    data = complete_rows(df, [target, *features])
    y = col(target).cast("double")
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.corr(col(f).cast("double"), y).alias("r"),
            F.stddev_samp(col(f).cast("double")).alias("sf"),
            F.stddev_samp(y).alias("sy"),
            F.count(F.lit(1)).alias("n"),
        )
        for f in features
    ]
    s = data.agg(F.array(*items).alias("s")).select(F.inline("s"))
    r = F.when((F.col("sf") > 0) & (F.col("sy") > 0) & (F.col("n") >= 2), F.col("r"))
    r2 = r * r
    f_score = F.when(r.isNull(), F.lit(0.0)).when(r2 >= 1, F.lit(INF)).otherwise(r2 / (1 - r2) * (F.col("n") - 2))
    out = s.select("feature", F.coalesce(F.abs(r), F.lit(0.0)).alias("correlation"), f_score.alias("f_score"))
    w = Window.partitionBy().orderBy(F.col("f_score").desc(), F.col("feature").asc())
    return out.withColumn("rank", F.row_number().over(w))


def anova_scores(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """``(feature, f_score, p_rank)``: one-way ANOVA F of each feature across target classes."""
    data = complete_rows(df, [target, *features])
    t = col(target).cast("string")
    per_class = data.groupBy(t.alias("_cls")).agg(
        F.count(F.lit(1)).alias("n_c"),
        *[F.avg(col(f).cast("double")).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.var_samp(col(f).cast("double")).alias(f"v_{i}") for i, f in enumerate(features)],
    )
    # The per-class table has one row per class; windows over it give the grand means.
    w = Window.partitionBy()
    j = per_class.select(
        "*",
        F.sum("n_c").over(w).alias("n"),
        F.count(F.lit(1)).over(w).alias("k"),
        *[(F.sum(F.col("n_c") * F.col(f"m_{i}")).over(w) / F.sum("n_c").over(w)).alias(f"g_{i}") for i, f in enumerate(features)],
    )
    items = [(f, i) for i, f in enumerate(features)]
    sums = j.agg(
        F.first("n").alias("n"),
        F.first("k").alias("k"),
        *[F.sum(F.col("n_c") * (F.col(f"m_{i}") - F.col(f"g_{i}")) ** 2).alias(f"ssb_{i}") for _, i in items],
        *[F.sum((F.col("n_c") - 1) * F.coalesce(F.col(f"v_{i}"), F.lit(0.0))).alias(f"ssw_{i}") for _, i in items],
    )
    rows = []
    for f, i in items:
        ssb, ssw = F.col(f"ssb_{i}"), F.col(f"ssw_{i}")
        fs = (
            F.when((F.col("k") < 2) | (F.col("n") <= F.col("k")), F.lit(0.0))
            .when((ssw == 0) & (ssb > 0), F.lit(INF))
            .when((ssw == 0) & (ssb == 0), F.lit(0.0))
            .otherwise((ssb / (F.col("k") - 1)) / (ssw / (F.col("n") - F.col("k"))))
        )
        rows.append(F.struct(F.lit(f).alias("feature"), fs.alias("f_score")))
    out = sums.select(F.inline(F.array(*rows)))
    w = Window.partitionBy().orderBy(F.col("f_score").desc(), F.col("feature").asc())
    return out.withColumn("p_rank", F.row_number().over(w))


def decile_edges(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Exact 0.1..0.9 quantiles of each column, tied edges merged."""
    found = exact_quantiles(df, {c: col(c) for c in columns}, [q / 10 for q in range(1, 10)])
    return {c: sorted(set(found[c] or [])) for c in columns}


def binned(x, edges: list[float]):
    """Right-closed bin index: the number of edges strictly below ``x``."""
    if not edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: x > e))


def mutual_info_scores(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """``(feature, mutual_info)`` from decile-binned contingency counts, natural log."""
    data = complete_rows(df, [target, *features])
    edges = decile_edges(data, [target, *features])
    by = binned(col(target).cast("double"), edges[target])
    items = [
        F.struct(F.lit(f).alias("feature"), binned(col(f).cast("double"), edges[f]).alias("bx"))
        for f in features
    ]
    cells = (
        data.select(by.alias("by"), F.explode(F.array(*items)).alias("c"))
        .select("c.*", "by")
        .groupBy("feature", "bx", "by")
        .agg(F.count(F.lit(1)).alias("n_xy"))
    )
    wf = Window.partitionBy("feature")
    cells = (
        cells.withColumn("n", F.sum("n_xy").over(wf))
        .withColumn("n_x", F.sum("n_xy").over(Window.partitionBy("feature", "bx")))
        .withColumn("n_y", F.sum("n_xy").over(Window.partitionBy("feature", "by")))
    )
    p = F.col("n_xy") / F.col("n")
    term = p * F.log(F.col("n_xy") * F.col("n") / (F.col("n_x") * F.col("n_y")))
    return cells.groupBy("feature").agg(F.sum(term).alias("mutual_info"))


def forest_importance(
    df: DataFrame, target: str, features: list[str], classification: bool = False, trees: int = 100,
    seed: int = 42, max_depth: int = 12,
) -> DataFrame:
    """``(feature, rf_importance)``: normalised impurity importance of an MLlib forest."""
    data = complete_rows(df, [target, *features]).select(
        *[col(f).cast("double").alias(f) for f in features], col(target).alias("_y")
    )
    if classification:
        from pyspark.ml.feature import StringIndexer

        data = StringIndexer(inputCol="_y", outputCol="_label", stringOrderType="alphabetAsc").fit(data).transform(
            data.withColumn("_y", F.col("_y").cast("string"))
        )
        est = RandomForestClassifier(labelCol="_label", numTrees=trees, seed=seed, maxDepth=max_depth)
    else:
        data = data.withColumn("_label", F.col("_y").cast("double"))
        est = RandomForestRegressor(labelCol="_label", numTrees=trees, seed=seed, maxDepth=max_depth)
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    model = est.fit(vec)
    imp = model.featureImportances.toArray().tolist()
    return df.sparkSession.createDataFrame(
        [(f, float(v)) for f, v in zip(features, imp)], "feature string, rf_importance double"
    )


def composite(corr: DataFrame, mi: DataFrame, rf: DataFrame) -> DataFrame:
    """Each score divided by its maximum (an infinite F normalises to 1, others to 0), averaged."""
    j = corr.select("feature", "correlation", "f_score").join(mi, "feature", "left").join(rf, "feature", "left")
    w = Window.partitionBy()

    def norm(c: str):
        mx = F.max(c).over(w)
        return F.when(mx == F.lit(INF), F.when(F.col(c) == F.lit(INF), 1.0).otherwise(0.0)).when(
            mx > 0, F.col(c) / mx
        ).otherwise(0.0)

    out = j.select(
        "feature",
        "correlation",
        "mutual_info",
        "f_score",
        "rf_importance",
        norm("correlation").alias("correlation_norm"),
        norm("mutual_info").alias("mutual_info_norm"),
        norm("f_score").alias("f_score_norm"),
        norm("rf_importance").alias("rf_importance_norm"),
    )
    score = (
        F.col("correlation_norm") + F.col("mutual_info_norm") + F.col("f_score_norm") + F.col("rf_importance_norm")
    ) / 4
    return out.withColumn("composite_score", F.round(score, 4))


def recursive_elimination(df: DataFrame, target: str, features: list[str], keep: int, trees: int = 50, seed: int = 42,
                          classification: bool = False) -> list[str]:
    """Refit a forest and drop the least important feature until ``keep`` remain."""
    data = complete_rows(df, [target, *features]).cache()
    current = list(features)
    while len(current) > keep:
        imp = {r["feature"]: r["rf_importance"] for r in forest_importance(data, target, current, classification, trees, seed).collect()}
        weakest = min(current, key=lambda f: (imp[f], f))
        current.remove(weakest)
    data.unpersist()
    return current
