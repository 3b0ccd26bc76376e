"""Splits, supervised metrics and ensembles of logged predictions.

Metrics read a long prediction table ``(model, row_id, actual, predicted,
score)`` so one ``groupBy("model")`` scores every model at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col
from tabsmith.functions.hashing import hash_fraction

# Floor on |actual| in the regression MAPE, as a fraction.
MAPE_EPSILON = 2.22e-16


# ----------------------------------------------------------------------- splits


def random_split(df: DataFrame, id_col: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``u`` (hash fraction of the id) and ``split`` ('test' when u < share)."""
    u = hash_fraction(col(id_col), seed)
    return df.withColumn("u", u).withColumn("split", F.when(F.col("u") < test_share, "test").otherwise("train"))


def stratified_split(
    df: DataFrame, id_col: str, class_col: str, test_share: float = 0.2, seed: int = 42, buckets: int = 4096
) -> DataFrame:
    """Per class, the ``ceil(share * n_c)`` rows with the smallest ``(u, id)`` are 'test'.

    Exact without a window over a whole class: a per-class histogram of ``u``
    (``buckets`` cells) locates the cell holding the cut, and only the rows of
    that one cell per class are ranked.
    """
    base = df.filter(col(class_col).isNotNull()).withColumn("u", hash_fraction(col(id_col), seed))
    base = base.withColumn("_b", F.least(F.floor(F.col("u") * buckets).cast("int"), F.lit(buckets - 1)))
    hist = base.groupBy(col(class_col).alias("_c"), "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_c").orderBy("_b")
    hist = (
        hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_tot", F.sum("_n").over(Window.partitionBy("_c")))
        .withColumn("_k", F.ceil(F.col("_tot") * F.lit(test_share)))
    )
    cut = hist.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k"))).select(
        "_c", F.col("_b").alias("_cut_b"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    j = base.join(F.broadcast(cut), base[class_col] == cut["_c"], "left")
    inner = j.filter(F.col("_b") == F.col("_cut_b"))
    inner = inner.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_c", "_b").orderBy("u", col(id_col)))
    ).withColumn("split", F.when(F.col("_r") <= F.col("_need"), "test").otherwise("train"))
    outer = j.filter((F.col("_b") != F.col("_cut_b")) | F.col("_cut_b").isNull()).withColumn(
        "split", F.when(F.col("_b") < F.col("_cut_b"), "test").otherwise("train")
    )
    drop = ["_b", "_c", "_cut_b", "_need", "_r"]
    return inner.drop(*drop).unionByName(outer.drop(*[d for d in drop if d != "_r"]))


# ---------------------------------------------------------------------- metrics


def regression_metrics(pred: DataFrame, n_features: int = 1) -> DataFrame:
    """Per model: n, r2, adjusted_r2, mae, mse, rmse, mape (fraction), 6 dp."""
    a, p = F.col("actual").cast("double"), F.col("predicted").cast("double")
    e = a - p
    s = pred.filter(p.isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e) / F.greatest(F.abs(a), F.lit(MAPE_EPSILON))).alias("mape"),
    )
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    denom = F.greatest(F.col("n") - n_features - 1, F.lit(1))
    adj = 1 - (1 - r2) * (F.col("n") - 1) / denom
    return s.select(
        "model",
        "n",
        F.round(r2, 6).alias("r2"),
        F.round(adj, 6).alias("adjusted_r2"),
        F.round("mae", 6).alias("mae"),
        F.round("mse", 6).alias("mse"),
        F.round(F.sqrt("mse"), 6).alias("rmse"),
        F.round("mape", 6).alias("mape"),
    )


def confusion_counts(pred: DataFrame) -> DataFrame:
    """``(model, actual, predicted, count)`` over each model's class grid, zero cells included."""
    p = pred.filter(F.col("predicted").isNotNull())
    counts = p.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    # The class list of a classifier is bounded by its number of classes.
    classes = p.groupBy("model").agg(
        F.array_sort(F.array_union(F.collect_set("actual"), F.collect_set("predicted"))).alias("_cls")
    )
    grid = classes.select("model", F.explode("_cls").alias("actual"), "_cls").select(
        "model", "actual", F.explode("_cls").alias("predicted")
    )
    return grid.join(counts, ["model", "actual", "predicted"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long")
    )


def per_class_scores(pred: DataFrame) -> DataFrame:
    """``(model, cls, precision, recall, f1_score, support, n, binary)`` for each class of each model."""
    cm = confusion_counts(pred)
    tp = cm.filter(F.col("actual") == F.col("predicted")).select("model", F.col("actual").alias("cls"), F.col("count").alias("tp"))
    by_pred = cm.groupBy("model", F.col("predicted").alias("cls")).agg(F.sum("count").alias("n_pred"))
    by_act = cm.groupBy("model", F.col("actual").alias("cls")).agg(F.sum("count").alias("support"))
    j = tp.join(by_pred, ["model", "cls"]).join(by_act, ["model", "cls"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    j = j.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    wm = Window.partitionBy("model")
    return (
        j.withColumn("f1_score", f1)
        .withColumn("n", F.sum("support").over(wm))
        .withColumn("n_classes", F.count(F.lit(1)).over(wm))
        .withColumn("binary", (F.col("n_classes") <= 2) & F.bool_and(F.col("cls").isin(0.0, 1.0)).over(wm))
    )


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Per model: n, accuracy and precision, recall, F1 (class 1 if binary, else support-weighted)."""
    pc = per_class_scores(pred)
    w = F.col("support") / F.col("n")
    summary = pc.groupBy("model").agg(
        F.first("n").alias("n"),
        F.first("binary").alias("binary"),
        (F.sum("tp") / F.first("n")).alias("accuracy"),
        F.sum(F.when(F.col("cls") == 1.0, F.col("precision"))).alias("p1"),
        F.sum(F.when(F.col("cls") == 1.0, F.col("recall"))).alias("r1"),
        F.sum(F.when(F.col("cls") == 1.0, F.col("f1_score"))).alias("f1"),
        F.sum(w * F.col("precision")).alias("pw"),
        F.sum(w * F.col("recall")).alias("rw"),
        F.sum(w * F.col("f1_score")).alias("fw"),
    )
    b = F.col("binary")
    return summary.select(
        "model",
        F.col("n").cast("long").alias("n"),
        F.round("accuracy", 6).alias("accuracy"),
        F.round(F.when(b, F.coalesce("p1", F.lit(0.0))).otherwise(F.col("pw")), 6).alias("precision"),
        F.round(F.when(b, F.coalesce("r1", F.lit(0.0))).otherwise(F.col("rw")), 6).alias("recall"),
        F.round(F.when(b, F.coalesce("f1", F.lit(0.0))).otherwise(F.col("fw")), 6).alias("f1_score"),
    )


def class_report(pred: DataFrame) -> DataFrame:
    """Per model and class: precision, recall, F1 and support, plus macro and weighted averages."""
    pc = per_class_scores(pred)
    per = pc.select(
        "model", F.col("cls").cast("string").alias("label"), "precision", "recall", "f1_score", F.col("support").cast("long").alias("support")
    )
    w = F.col("support") / F.col("n")
    agg = pc.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        F.sum(w * F.col("precision")).alias("wp"), F.sum(w * F.col("recall")).alias("wr"), F.sum(w * F.col("f1_score")).alias("wf"),
        F.first("n").cast("long").alias("support"),
    )
    macro = agg.select("model", F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1_score"), "support")
    weighted = agg.select("model", F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1_score"), "support")
    out = per.unionByName(macro).unionByName(weighted)
    return out.select("model", "label", *[F.round(c, 6).alias(c) for c in ["precision", "recall", "f1_score"]], "support")


def roc_auc(pred: DataFrame) -> DataFrame:
    """Per model: AUC of the class probabilities (ties count one half); one-vs-rest
    weighted by support for more than two classes; null when a class lacks
    positives or negatives."""
    s = pred.filter(F.col("score").isNotNull())
    k = s.groupBy("model").agg(F.max(F.size("score")).alias("k"))
    long = s.join(k, "model").select(
        "model", "k", "actual", F.posexplode("score").alias("cls", "p")
    ).filter((F.col("k") > 2) | (F.col("cls") == 1))
    long = long.withColumn("pos", (F.col("actual") == F.col("cls").cast("double")).cast("int"))
    cells = long.groupBy("model", "k", "cls", "p").agg(
        F.sum("pos").alias("n_pos"), F.sum(1 - F.col("pos")).alias("n_neg")
    )
    w = Window.partitionBy("model", "cls").orderBy("p")
    cells = cells.withColumn(
        "neg_below", F.coalesce(F.sum("n_neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    per_class = cells.groupBy("model", "k", "cls").agg(
        F.sum(F.col("n_pos") * (F.col("neg_below") + 0.5 * F.col("n_neg"))).alias("num"),
        F.sum("n_pos").alias("P"),
        F.sum("n_neg").alias("N"),
    )
    auc_c = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N")))
    per_class = per_class.withColumn("auc", auc_c)
    out = per_class.groupBy("model", "k").agg(
        F.bool_and(F.col("auc").isNotNull()).alias("ok"),
        F.sum(F.col("auc") * F.col("P")).alias("wsum"),
        F.sum("P").alias("total"),
        F.count(F.lit(1)).alias("n_cls"),
    )
    value = F.when(F.col("ok") & (F.col("n_cls") == F.when(F.col("k") > 2, F.col("k")).otherwise(1)), F.col("wsum") / F.col("total"))
    return out.select("model", F.round(value, 6).alias("auc_roc"))


# ---------------------------------------------------------------------- voting


def family_of(model: Column, families: list[str]) -> Column:
    expr = F.lit(None).cast("string")
    for fam in reversed(families):
        expr = F.when(model.startswith(fam), F.lit(fam.rstrip("_"))).otherwise(expr)
    return expr


def hard_vote(pred: DataFrame) -> DataFrame:
    """Most frequent predicted class per row, ties to the smallest; n_votes and actual."""
    p = pred.filter(F.col("predicted").isNotNull())
    return p.groupBy("row_id").agg(
        F.min("actual").alias("actual"),
        F.mode("predicted", True).alias("prediction"),
        F.count("predicted").cast("int").alias("n_votes"),
    )


def soft_vote(pred: DataFrame) -> DataFrame:
    """Element-wise mean of the score arrays per (family, variant, row_id) and its argmax."""
    s = pred.filter(F.col("score").isNotNull())
    cells = s.select("family", "variant", "row_id", F.posexplode("score").alias("pos", "p"))
    means = cells.groupBy("family", "variant", "row_id", "pos").agg(F.avg("p").alias("m"))
    return means.groupBy("family", "variant", "row_id").agg(
        F.max_by("pos", F.struct(F.col("m"), -F.col("pos"))).cast("double").alias("prediction"),
        F.max("m").alias("probability"),
    )


def mean_vote(pred: DataFrame) -> DataFrame:
    p = pred.filter(F.col("predicted").isNotNull())
    return p.groupBy("row_id").agg(
        F.min("actual").alias("actual"),
        F.avg("predicted").alias("prediction"),
        F.count("predicted").cast("int").alias("n_models"),
    )


def grand_ranking(pred: DataFrame) -> DataFrame:
    """Per model: task, metric (f1_score or r2), score, rows used and rank within the task."""
    models = pred.groupBy("model").agg(F.first("task").alias("task"))
    reg = regression_metrics(pred.filter(F.col("task") == "regression")).select(
        "model", F.lit("r2").alias("metric"), F.col("r2").alias("score"), F.col("n").alias("n_rows")
    )
    cls = classification_metrics(pred.filter(F.col("task") == "classification")).select(
        "model", F.lit("f1_score").alias("metric"), F.col("f1_score").alias("score"), F.col("n").alias("n_rows")
    )
    scores = reg.unionByName(cls)
    metric_of = F.when(F.col("task") == "regression", "r2").otherwise("f1_score")
    j = models.join(scores, "model", "left").select(
        "task", "model", metric_of.alias("metric"), "score", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
    w = Window.partitionBy("task").orderBy(F.col("score").desc_nulls_last(), F.col("model").asc())
    return j.withColumn("rank", F.row_number().over(w))


def family_votes(pred: DataFrame) -> DataFrame:
    """Votes over all models of each family, as predictions of the models vote_hard, vote_soft
    and vote_mean: ``(family, task, model, row_id, actual, predicted)``.

    Every row of a family appears for each of its votes; without a vote ``predicted`` is null.
    Ties go to the smallest class.
    """
    keys = ["family", "task", "row_id"]
    cells = pred.select(*keys, F.posexplode("score").alias("cls", "p")).groupBy(*keys, "cls").agg(F.round(F.avg("p"), 9).alias("p"))
    soft = cells.groupBy(*keys).agg(F.max_by("cls", F.struct(F.col("p"), -F.col("cls"))).cast("double").alias("vote_soft"))
    rows = pred.groupBy(*keys).agg(
        F.min("actual").alias("actual"), F.mode("predicted", True).alias("vote_hard"), F.avg("predicted").alias("vote_mean")
    ).join(soft, keys, "left")

    def votes(*names):
        return F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("predicted")) for n in names])

    chosen = F.when(F.col("task") == "regression", votes("vote_mean")).otherwise(votes("vote_hard", "vote_soft"))
    return rows.select(*keys, "actual", F.explode(chosen).alias("v")).select("family", "task", "v.model", "row_id", "actual", "v.predicted")


def family_ranking(pred: DataFrame) -> DataFrame:
    """Logged models and votes per family: ``(family, phase, model, metric, score)``; a failed one has no score."""
    pred = pred.withColumn("family", F.substring_index("model", "_", 1))
    columns = ["family", "task", "model", "row_id", "actual", "predicted"]
    both = pred.select(*columns, F.lit("individual").alias("phase")).unionByName(
        family_votes(pred).withColumn("phase", F.lit("ensemble"))
    )
    named = both.withColumn("model", F.concat_ws("/", "family", "phase", "model"))
    part = F.split("model", "/", 3)
    return grand_ranking(named).select(part[0].alias("family"), part[1].alias("phase"), part[2].alias("model"), "metric", "score")


def phase_summary(ranking: DataFrame) -> DataFrame:
    """Per family and phase: models, failures, the best, the quartiles of scores and whether the phase won."""
    best = F.min_by("model", F.when(F.col("score").isNotNull(), F.struct(-F.col("score"), F.col("model"))))
    out = ranking.groupBy("family", "phase").agg(
        F.first("metric").alias("metric"),
        F.count(F.lit(1)).alias("n_models"),
        F.count_if(F.col("score").isNull()).alias("n_failed"),
        best.alias("best_model"),
        F.max("score").alias("best_score"),
        # A family has few models, so the exact quartiles of their scores are cheap.
        *[F.percentile("score", q).alias(name) for name, q in (("q1_score", 0.25), ("median_score", 0.5), ("q3_score", 0.75))],
    )
    order = Window.partitionBy("family").orderBy(F.col("best_score").desc_nulls_last(), F.col("phase").desc())
    return out.withColumn("won", F.col("best_score").isNotNull() & (F.row_number().over(order) == 1))


def monthly_scores(pred: DataFrame, when: str) -> DataFrame:
    """Per model and calendar month of ``when``: rows, failed rows, the month's score and its change.

    Classifiers are scored by F1, of class 1 if they know only the classes 0 and 1 and else
    weighted by support; other models by R squared.  ``previous`` is the latest earlier score.
    """
    rows = pred.withColumn("month", F.trunc(when, "month"))
    a, p = F.col("actual"), F.when(F.col("actual").isNotNull(), F.col("predicted"))
    base = rows.groupBy("model", "month").agg(
        F.first("task").alias("task"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted").isNull()).alias("n_failed"),
        F.sum((a - p) ** 2).alias("sse"),
        (F.var_pop(F.when(p.isNotNull(), a)) * F.count(p)).alias("sst"),
        (F.min(F.when(p.isNotNull(), a)) < F.max(F.when(p.isNotNull(), a))).alias("varied"),
        F.bool_and(a.isin(0.0, 1.0) & F.coalesce(F.col("predicted").isin(0.0, 1.0), F.lit(True))).alias("binary"),
    )
    # A row counts once for its actual class and once for the predicted one.
    sides = F.array(F.struct(a.alias("cls"), F.lit(1).alias("is_actual")), F.struct(p.alias("cls"), F.lit(0).alias("is_actual")))
    seen = rows.filter((F.col("task") == "classification") & p.isNotNull()).select("model", "month", (a == p).cast("int").alias("hit"), F.explode(sides).alias("s"))
    per_class = seen.groupBy("model", "month", "s.cls").agg(
        F.sum("s.is_actual").alias("support"), (F.sum("hit") / F.count(F.lit(1))).alias("f1")
    )
    f1 = per_class.groupBy("model", "month").agg(
        F.coalesce(F.max(F.when(F.col("cls") == 1, F.col("f1"))), F.lit(0.0)).alias("f1_of_one"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1_weighted"),
    )
    # One row per model and month, so a model's history is short.
    model = Window.partitionBy("model")
    is_class = F.col("task") == "classification"
    found = F.when(is_class, F.when(F.col("binary"), F.when(F.col("f1_weighted").isNotNull(), F.col("f1_of_one"))).otherwise(F.col("f1_weighted"))).when(
        F.col("varied"), 1 - F.col("sse") / F.col("sst")
    )
    scored = base.join(f1, ["model", "month"], "left").withColumn("binary", F.bool_and("binary").over(model)).withColumn("score", F.round(found, 6))
    earlier = model.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return scored.withColumn("previous", F.last("score", ignorenulls=True).over(earlier)).select(
        "model", "month", "n_rows", "n_failed", F.when(is_class, "f1_score").otherwise("r2").alias("metric"),
        "score", "previous", (F.col("score") - F.col("previous")).alias("change"),
    )
