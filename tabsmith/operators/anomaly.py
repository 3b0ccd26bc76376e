"""Anomaly detectors.  Each returns ``(row_id, method, is_anomaly, score)``.

The rule-based detectors (IQR fences, z-scores, modified z-scores) need only
per-feature statistics, fetched with one or two aggregates and then applied
as a single projection over every row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.columns import col
from tabsmith.operators.cleaning import collect_by_column, numeric_summary
from tabsmith.operators.importance import complete_rows
from tabsmith.operators.quantiles import exact_quantile, exact_quantiles

# Settings of the rule-based detectors, in reporting order.
EXACT_METHODS = ["iqr_1.5", "iqr_2.0", "zscore_3.0", "zscore_2.5", "modified_zscore"]
MODIFIED_Z_FACTOR = 0.6745


def _max_or_zero(exprs: list[Column]) -> Column:
    if not exprs:
        return F.lit(0.0)
    return F.coalesce(F.greatest(*exprs, F.lit(0.0)), F.lit(0.0)) if len(exprs) > 0 else F.lit(0.0)


def rule_scores(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Scores of every rule-based setting for each complete row, in wide form.

    Columns: key, score_<method> and flag_<method> for the methods of
    ``EXACT_METHODS`` (dots become underscores).
    """
    data = complete_rows(df, features)
    stats = collect_by_column(numeric_summary(data, features))
    deviations = {f: F.abs(col(f).cast("double") - F.lit(stats[f]["median"])) for f in features}
    mads = exact_quantiles(data, deviations, [0.5], {f: stats[f]["n"] for f in features})
    out = [col(key)]
    for m in (1.5, 2.0):
        dist = []
        outside = []
        for f in features:
            x = col(f).cast("double")
            q1, q3 = stats[f]["q1"], stats[f]["q3"]
            iqr = q3 - q1
            lo, hi = q1 - m * iqr, q3 + m * iqr
            d = F.when(x < lo, F.lit(lo) - x).when(x > hi, x - F.lit(hi)).otherwise(F.lit(0.0))
            dist.append(d / F.lit(iqr) if iqr > 0 else d)
            outside.append((x < F.lit(lo)) | (x > F.lit(hi)))
        name = f"iqr_{m}".replace(".", "_")
        out.append(_max_or_zero(dist).alias(f"score_{name}"))
        any_out = F.lit(False)
        for o in outside:
            any_out = any_out | o
        out.append(any_out.cast("int").alias(f"flag_{name}"))
    zs = []
    for f in features:
        sd = stats[f]["std_pop"]
        x = col(f).cast("double")
        zs.append(F.abs((x - F.lit(stats[f]["mean"])) / F.lit(sd)) if sd and sd > 0 else F.lit(0.0))
    z = _max_or_zero(zs)
    for t in (3.0, 2.5):
        name = f"zscore_{t}".replace(".", "_")
        out.append(z.alias(f"score_{name}"))
        out.append((z > t).cast("int").alias(f"flag_{name}"))
    mzs = []
    for f in features:
        mad = mads[f][0] if mads[f] else None
        if mad is None or mad == 0:
            continue
        x = col(f).cast("double")
        mzs.append(F.abs(F.lit(MODIFIED_Z_FACTOR) * (x - F.lit(stats[f]["median"])) / F.lit(mad)))
    mz = _max_or_zero(mzs)
    out.append(mz.alias("score_modified_zscore"))
    out.append((mz > 3.5).cast("int").alias("flag_modified_zscore"))
    return data.select(*out)


def to_long(wide: DataFrame, key: str, methods: list[str] = EXACT_METHODS) -> DataFrame:
    """Wide detector output to ``(key, method, is_anomaly, score)``."""
    items = [
        F.struct(
            F.lit(m).alias("method"),
            F.col("flag_" + m.replace(".", "_")).alias("is_anomaly"),
            F.col("score_" + m.replace(".", "_")).alias("score"),
        )
        for m in methods
    ]
    return wide.select(col(key), F.explode(F.array(*items)).alias("a")).select(key, "a.*")


def consensus(long: DataFrame, key: str, n_methods: int) -> DataFrame:
    """Rows flagged by at least ``max(1, n_methods // 2)`` settings, with votes and method names."""
    threshold = max(1, n_methods // 2)
    return (
        long.filter(F.col("is_anomaly") == 1)
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("int").alias("votes"), F.array_sort(F.collect_list("method")).alias("methods"))
        .filter(F.col("votes") >= threshold)
    )


def comparison(long: DataFrame, n_rows: int) -> DataFrame:
    """Per method: anomalies flagged and their share of rows (2 dp)."""
    return long.groupBy("method").agg(
        F.sum("is_anomaly").cast("long").alias("n_anomalies"),
    ).withColumn("pct_anomalies", F.round(100.0 * F.col("n_anomalies") / F.lit(max(n_rows, 1)), 2)).withColumn(
        "error", F.lit(None).cast("string")
    )


def compare_detectors(detectors: dict[str, Callable[[], DataFrame]], n_rows: int) -> list[tuple]:
    """``(method, n_anomalies, pct_anomalies, error)`` of each detector, fewest anomalies first.

    A detector returns rows with ``is_anomaly``.  One that fails keeps a row with its error and no
    counts, and comes last.
    """
    found = []
    for method, detect in detectors.items():
        try:
            flagged = detect().filter(F.col("is_anomaly") == 1).count()
            found.append((method, flagged, round(100.0 * flagged / max(n_rows, 1), 2), None))
        except Exception as problem:
            found.append((method, None, None, f"{type(problem).__name__}: {str(problem)[:300]}"))
    return sorted(found, key=lambda row: (row[1] is None, row[1] or 0, row[0]))


def percentile_flags(scores: DataFrame, share: float, method: str, key: str) -> DataFrame:
    """Flag rows whose score lies above the ``1 - share`` quantile of scores."""
    cut = exact_quantile(scores, "score", 1 - share)
    return scores.select(
        col(key), F.lit(method).alias("method"), (F.col("score") > F.lit(cut)).cast("int").alias("is_anomaly"), "score"
    )
